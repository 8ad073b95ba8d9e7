"""Storage for closed bars, keyed by series and timestamp and partitioned by series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.candles import BAR_KEY, SERIES
from wickwork.operators.joins import lookup_table
from wickwork.sources.keyed_tables import InsertOnlyTable
from wickwork.sources.versions import VersionStore

_SCHEMA = """
    symbol STRING, size_s INT, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE,
    seq BIGINT, origin STRING"""
_MAX_FOLDER_NAME_LENGTH = 64


def series_folder_name(symbol: Column, size_s: Column) -> Column:
    """Build a short ASCII partition value for a series. Collisions are safe because rows keep the exact symbol."""
    sanitized = F.substring(
        F.regexp_replace(F.upper(symbol), "[^A-Z0-9.-]", "_"),
        1,
        _MAX_FOLDER_NAME_LENGTH,
    )
    return F.format_string("%s_%ds", sanitized, size_s)


class CandleStore(InsertOnlyTable):
    """An insert-only table of bars, each with its ``origin`` and the ``seq`` of its source row."""

    folder_columns = ("version", "series")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, BAR_KEY, clock="ts")
        self.summaries = VersionStore(spark, f"{path}/summaries")

    def add(self, bars: DataFrame, origin: str) -> None:
        """Insert bars that are not already stored, creating the store if needed."""
        self.insert(bars.withColumn("origin", F.lit(origin)))

    def read_series(self, symbol: str, size_s: int) -> DataFrame:
        """Read one series, scanning only its partitions."""
        partition_filter = F.col("series") == series_folder_name(
            F.lit(symbol), F.lit(size_s)
        )
        series_filter = (F.col("symbol") == symbol) & (F.col("size_s") == size_s)
        return self.read(lambda df: df.where(partition_filter & series_filter))

    def summarize(self) -> DataFrame:
        """Return the total bar count, fetched bar count and latest timestamp per series.

        The result is saved to ``summaries``, so the next call reads only the bars added since.
        """
        live_versions = {version.number: version for version in self._live()}
        summarized = (
            self.summaries.notes()["covers"] if self.summaries.folders() else []
        )
        if not set(summarized) <= set(live_versions):
            summarized = []
        new_bars = self._read(
            [
                version
                for number, version in live_versions.items()
                if number not in summarized
            ]
        )
        partials = new_bars.selectExpr(
            *SERIES,
            "1L AS n_bars",
            "bigint(origin = 'fetched') AS n_fetched",
            "ts AS last_ts",
        )
        reader = self.spark.read.schema(partials.schema)
        if summarized:
            partials = partials.unionByName(reader.parquet(self.summaries.locate()[1]))
        totals = partials.groupBy(*SERIES).agg(
            F.sum("n_bars").alias("n_bars"),
            F.sum("n_fetched").alias("n_fetched"),
            F.max("last_ts").alias("last_ts"),
        )
        with self.summaries.create(
            self.summaries.next_name(), covers=list(live_versions)
        ) as folder:
            totals.write.parquet(folder)
        return reader.parquet(folder)

    def _narrowed_to(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        affected_partitions = lookup_table(
            _with_series_folder(rows.select(*SERIES).distinct()).select("series")
        )
        return existing_df.join(affected_partitions, "series", "left_semi")

    def _distribute(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*BAR_KEY)

    def _save(self, rows: DataFrame, folder: str) -> None:
        repartition_by_series(rows).write.partitionBy("series").parquet(folder)


def repartition_by_series(bars: DataFrame) -> DataFrame:
    """Add ``series`` to range-partitioned bars and sort within partitions. Each file covers a narrow time range."""
    return _with_series_folder(bars).sortWithinPartitions("series", *BAR_KEY)


def _with_series_folder(df: DataFrame) -> DataFrame:
    return df.withColumn("series", series_folder_name(F.col("symbol"), F.col("size_s")))
