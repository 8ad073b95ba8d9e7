"""Raw candle CSV files, named ``<symbol>_M<minutes>_<days>d.csv``, each with a header of its own.

Spark's CSV reader applies one header to all files. Here files are split as plain lines, each
file's header is turned into column positions, and those are joined back to its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.numbers import parse_number
from wickwork.functions.times import MINUTE
from wickwork.operators.candles import BAR_KEY, OHLCV, SERIES
from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import POS, SortedRows, rank_within, sort_rows
from wickwork.session import materialize
from wickwork.sources import files
from wickwork.sources.candle_store import repartition_by_series

# Header names: the time column in order of priority, then open, high, low, close and volume.
TIME_HEADERS = ("from", "datetime", "timestamp", "time")
VALUE_HEADERS = ("abertura", "maxima", "minima", "fechamento", "volume")

_FILE_NAME_PATTERN = r"(?s)\A(.+)_M([0-9]+)_[0-9]+d\.csv\z"
_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"
)
_UTC_OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}"

_EXPORT_HEADERS = dict(
    zip(("ts", *OHLCV, *SERIES), (TIME_HEADERS[0], *VALUE_HEADERS, *SERIES))
)
_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvScan:
    """Parsed rows of valid files, sorted by file and time (``in_order``), and the ``rejected`` files with reasons."""

    in_order: SortedRows
    rejected: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The parsed rows with their ``row_no``."""
        return self.with_row_numbers(self.in_order.rows).select(
            "file_name", "line_no", "row_no", *BAR_KEY, *OHLCV
        )

    def with_row_numbers(self, df: DataFrame) -> DataFrame:
        """Replace the position column of rows derived from ``in_order`` with a zero-based ``row_no`` per file."""
        file_offsets = lookup_table(
            self.in_order.rows.groupBy("file_name").agg(F.min(POS).alias("row_no"))
        )
        return (
            df.join(file_offsets, "file_name", "left")
            .withColumn("row_no", F.col(POS) - F.col("row_no"))
            .drop(POS)
        )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path or URL component."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file in ``folder`` as ``file_name``, ``line_no`` and ``line``. Large files are split."""
    if not files.glob_paths(spark, folder, "*.csv"):
        raise FileNotFoundError(f"There are no raw candle files in {folder}.")
    lines = spark.read.text(folder, pathGlobFilter="*.csv").select(
        percent_decode(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered = rank_within(
        lines, ["file_name"], ["split_start", "read_order"], "line_no"
    )
    return numbered.select("file_name", (F.col("line_no") + 1).alias("line_no"), "line")


def scan_csv_lines(lines: DataFrame) -> CsvScan:
    """Parse raw lines by header name and sort the rows by file and timestamp.

    Malformed timestamps and numbers become null and their rows are kept. Null timestamps sort last.
    """
    layouts = lookup_table(_infer_file_layouts(lines))

    def extract_field(name: str) -> Column:
        return F.trim(F.get("fields", F.col(f"{name}_at")))

    parsed = (
        lines.where(F.col("line") != "")
        .join(layouts.where(F.col("reason").isNull()), "file_name")
        .where(F.col("line_no") > F.col("header_line_no"))
        .withColumn("fields", F.split("line", ","))
        .withColumns({name: extract_field(name) for name in ("ts", *OHLCV)})
        .withColumns(
            {
                "ts": _parse_time(F.col("ts")),
                **{name: parse_number(F.col(name)) for name in OHLCV},
            }
        )
        .select("file_name", "line_no", *BAR_KEY, *OHLCV)
    )
    # A range sort reads its input twice, so materialize first to avoid parsing the lines again.
    sorted_rows = sort_rows(
        materialize(parsed), ["file_name"], [F.asc_nulls_last("ts"), "line_no"]
    )
    return CsvScan(
        sorted_rows,
        layouts.where(F.col("reason").isNotNull()).select("file_name", "reason"),
    )


def export_csv(bars: DataFrame, folder: str) -> None:
    """Write bars to a new directory, partitioned by series, with the standard raw header plus the series columns.

    Timestamps include fractional seconds only when nonzero. Line breaks and ``%`` in a symbol are
    percent-encoded, so every bar is one line and large files remain splittable.
    """
    utc_ts = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("ts"),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    symbol = F.col("symbol")
    for char in "%\r\n":
        symbol = F.replace(symbol, F.lit(char), F.lit(f"%{ord(char):02X}"))
    formatted = {
        "ts": F.concat(utc_ts.cast("string"), F.lit("+00:00")),
        "symbol": symbol,
    }
    columns = (
        formatted.get(name, F.col(name)).alias(header)
        for name, header in _EXPORT_HEADERS.items()
    )
    output_df = repartition_by_series(bars.repartitionByRange(*BAR_KEY)).select(
        "series", *columns
    )
    output_df.write.partitionBy("series").options(**_EXPORT_OPTIONS).csv(folder)


def is_export(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains :func:`export_csv` output rather than raw files."""
    return bool(files.glob_paths(spark, folder, "series=*"))


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read bars written by :func:`export_csv`."""
    schema = f"from STRING, {', '.join(f'{name} DOUBLE' for name in VALUE_HEADERS)}, symbol STRING, size_s INT"
    df = (
        spark.read.options(**_EXPORT_OPTIONS)
        .schema(schema)
        .csv(folder)
        .fillna({"symbol": ""})
    )
    bars = df.select(
        *(F.col(_EXPORT_HEADERS[name]).alias(name) for name in (*BAR_KEY, *OHLCV))
    )
    return bars.withColumns(
        {"ts": F.col("ts").cast("timestamp"), "symbol": percent_decode(F.col("symbol"))}
    )


def _infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's series, column indices and rejection ``reason`` (null for valid files)."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.transform(
            F.split(F.min_by("line", "line_no"), ","), lambda name: F.trim(name)
        ).alias("header"),
    )

    def get_column_index(header: str) -> Column:
        return (F.nullif(F.array_position("header", header), F.lit(0)) - 1).cast("int")

    minutes = F.regexp_extract("file_name", _FILE_NAME_PATTERN, 2).try_cast("int")
    layouts = headers.withColumns(
        {
            "symbol": F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1),
            "size_s": F.try_multiply(minutes, F.lit(MINUTE)),
            "ts_at": F.coalesce(*map(get_column_index, TIME_HEADERS)),
            **{
                f"{name}_at": get_column_index(header)
                for name, header in zip(OHLCV, VALUE_HEADERS)
            },
        }
    )
    missing = F.array_except(F.lit(list(VALUE_HEADERS)), "header")
    reason = (
        F.when(F.col("size_s").isNull(), "name is not <symbol>_M<minutes>_<days>d.csv")
        .when(F.col("ts_at").isNull(), "no time column")
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")),
        )
    )
    index_cols = (f"{name}_at" for name in ("ts", *OHLCV))
    return layouts.select(
        "file_name", "header_line_no", *SERIES, *index_cols, reason.alias("reason")
    )


def _parse_time(text: Column) -> Column:
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    )
    return with_offset.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")
