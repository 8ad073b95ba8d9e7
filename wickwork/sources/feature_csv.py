"""CSV feature snapshots for consumers that expect one export per raw file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.candles import OHLCV
from wickwork.operators.indicators import AVERAGES, DERIVED
from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import rank_within
from wickwork.session import materialize
from wickwork.sources import files
from wickwork.sources.candle_csv import VALUE_HEADERS, percent_decode
from wickwork.sources.versions import VersionStore

# Maps each column to the header that downstream consumers expect.
_HEADERS = {
    "ts": "timestamp",
    **dict(zip(OHLCV, VALUE_HEADERS)),
    "buy_pressure": "pressao_compradora",
    "sell_pressure": "pressao_vendedora",
    **{name: name.upper() for name in AVERAGES},
    "resistance": "resistencia",
    "support": "suporte",
    "dist_resistance": "dist_resistencia",
    "dist_support": "dist_suporte",
    "close_diff": "var_fechamento",
    "rsi_14": "RSI_14",
    "vol_mean_5": "vol_media_5",
    "vol_mean_20": "vol_media_20",
    "next_close": "fechamento_futuro",
    "hour": "hora_num",
    "minute": "minuto",
    "weekday": "dia_semana",
    "ret": "retorno",
    "volatility": "volatilidade",
}
_COLUMNS = ("ts", *OHLCV, *DERIVED)
_TYPES = {"ts": "TIMESTAMP", "hour": "INT", "minute": "INT", "weekday": "INT"}
_OPTIONS = {
    "header": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}


class FeatureExports(VersionStore):
    """Versioned exports. Raw file ``X.csv`` maps to directory ``X_transformed_<version>.csv`` of ordered part files."""

    def write(self, features: DataFrame, version: str | None = None) -> str:
        """Export feature rows with a ``file_name`` and ``row_no``, and return the version. Large files are split."""
        version = version or self.next_name()
        with self.create(version) as folder:
            export_name = F.regexp_replace(
                "file_name", r"\.csv\z", f"_transformed_{version}.csv"
            )
            sorted_df = features.withColumn("export", export_name).sort(
                "export", "row_no"
            )
            output_df = sorted_df.select(
                "export",
                *(F.col(column).alias(_HEADERS[column]) for column in _COLUMNS),
            )
            output_df.write.partitionBy("export").options(**_OPTIONS).csv(folder)
            for path in files.glob_paths(self.spark, folder, "export=*"):
                # Spark escapes invalid path characters, but not a leading "." or "_", which would hide the directory.
                folder_name = re.sub(
                    "^[._]",
                    lambda match: f"%{ord(match[0]):X}",
                    path.rpartition("/export=")[2],
                )
                files.rename(self.spark, path, f"{folder}/{folder_name}")
        return version

    def read(self, version: str | None = None) -> DataFrame:
        """Read the given version (default: latest), adding ``export_name`` and a zero-based ``row_no``."""
        schema = ", ".join(
            f"{_HEADERS[column]} {_TYPES.get(column, 'DOUBLE')}" for column in _COLUMNS
        )
        reader = self.spark.read.schema(schema).options(
            **_OPTIONS, enforceSchema=False, recursiveFileLookup=True
        )
        folder_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
        lines = reader.csv(self.locate(version)[1]).select(
            percent_decode(percent_decode(folder_name)).alias("export_name"),
            F.col("_metadata.file_name").alias("part"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            *(F.col(_HEADERS[column]).alias(column) for column in _COLUMNS),
        )
        return _with_row_numbers(materialize(lines)).select(
            "export_name", "row_no", *_COLUMNS
        )


def _with_row_numbers(lines: DataFrame) -> DataFrame:
    """Add ``row_no``. A task reads each input split sequentially, so only the splits need sorting."""
    split_keys = ["export_name", "part", "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.min("read_order").alias("first_read")
    )
    offsets = rank_within(
        splits,
        ["export_name"],
        ["part", "split_start"],
        "first_row_no",
        size=F.col("n_lines"),
    )
    row_no = F.col("first_row_no") + (F.col("read_order") - F.col("first_read"))
    return lines.join(lookup_table(offsets), split_keys).withColumn("row_no", row_no)
