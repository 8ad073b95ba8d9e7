"""Demultiplex a feed into one typed table per message name."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from wickwork.functions.strict_json import (
    json_value,
    parse_json_column,
    parse_error_reason,
)
from wickwork.operators.joins import union_all
from wickwork.sources import files
from wickwork.sources.keyed_tables import InsertOnlyTable
from wickwork.sources.messages import ENVELOPE_COLUMNS, PAYLOAD_SCHEMAS
from wickwork.sources.tables import SCHEMAS
from wickwork.streaming.job import StreamJob

_CONCURRENT_WRITES = 8
_UNREADABLE = "unreadable"
_ENVELOPE_BYTES = 64
# Each table write uses at most one task, and so one output file, per this many bytes of messages.
_MIN_TASK_BYTES = 2 * 2**20


class FeedTables:
    """Output tables under ``folder``: one per known message name, plus a ``quarantine`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        quarantine_schema = f"{SCHEMAS['feed_messages']}, reason STRING"
        self.quarantine = InsertOnlyTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["seq"]
        )
        self._tables: dict[str, InsertOnlyTable] = {}
        self._envelope = StructType(
            [self.quarantine.schema[name] for name in ENVELOPE_COLUMNS]
        )

    def table(self, name: str) -> InsertOnlyTable:
        """Return the table for a message name: envelope columns followed by one typed column per payload field."""
        if name not in self._tables:
            fields = [
                StructField(column, data_type)
                for column, (_, data_type) in _get_payload_columns(name).items()
            ]
            schema = StructType([*self._envelope, *fields])
            self._tables[name] = InsertOnlyTable(
                self.spark, f"{self.folder}/tables/{name}", schema, ["seq"]
            )
        return self._tables[name]

    def quarantine_counts(self) -> dict[str, int]:
        """Count quarantined messages by reason."""
        return dict(self.quarantine.read().groupBy("reason").count().collect())

    def add(self, messages: DataFrame) -> None:
        """Deduplicate and store a batch of messages, ignoring unknown names and quarantining unparseable payloads.

        The batch is first staged in a temporary folder, partitioned by target table. Each write then reads
        only its own partition, in input splits that Spark limits by size.
        """
        spark = messages.sparkSession
        known_messages = messages.where(F.col("name").isin(*PAYLOAD_SCHEMAS)).distinct()
        target = F.when(F.col("readable"), F.col("name")).otherwise(_UNREADABLE)
        routed = parse_json_column(known_messages, "msg").select(
            *ENVELOPE_COLUMNS, "msg", target.alias("target")
        )
        with files.scratch_folder(spark) as folder:
            routed.sortWithinPartitions("target", "seq").write.partitionBy(
                "target"
            ).parquet(f"{folder}/batch")
            staged = spark.read.schema(routed.schema).parquet(f"{folder}/batch")

            def write_partition(partition: Row) -> None:
                partition_df = staged.where(F.col("target") == partition.target)
                self._insert(
                    partition.target,
                    partition_df.coalesce(
                        math.ceil(partition.n_bytes / _MIN_TASK_BYTES)
                    ),
                )

            n_bytes = F.sum(F.zeroifnull(F.octet_length("msg")) + _ENVELOPE_BYTES)
            partitions = (
                staged.groupBy("target").agg(n_bytes.alias("n_bytes")).collect()
            )
            with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
                list(
                    pool.map(
                        inheritable_thread_target(spark)(write_partition), partitions
                    )
                )

    def _insert(self, target: str, messages: DataFrame) -> None:
        if target == _UNREADABLE:
            self.quarantine.insert(
                messages.withColumn("reason", parse_error_reason("msg"))
            )
            return
        payload_exprs = (
            f"{path} AS `{column}`"
            for column, (path, _) in _get_payload_columns(target).items()
        )
        with_payload = parse_json_column(messages, "msg").withColumn(
            "payload", json_value(PAYLOAD_SCHEMAS[target])
        )
        self.table(target).insert(
            with_payload.selectExpr(*ENVELOPE_COLUMNS, *payload_exprs)
        )

    def summary(self) -> DataFrame:
        """Return stored and quarantined counts per name, plus the feed count and max ``seq`` of stored messages."""
        dfs = [
            self.quarantine.read().select(
                *ENVELOPE_COLUMNS, F.lit(False).alias("stored")
            )
        ]
        folders = [
            folder for name in PAYLOAD_SCHEMAS for folder in self.table(name).folders()
        ]
        if folders:
            dfs.append(
                self.spark.read.schema(self._envelope)
                .parquet(*folders)
                .withColumn("stored", F.lit(True))
            )
        is_stored = F.col("stored")
        return (
            union_all(dfs)
            .groupBy("name")
            .agg(
                F.count_if(is_stored).alias("n_stored"),
                F.count_if(~is_stored).alias("n_quarantined"),
                F.count_distinct(F.when(is_stored, F.col("feed_id"))).alias("n_feeds"),
                F.max(F.when(is_stored, F.col("seq"))).alias("last_seq"),
            )
        )


def demultiplex(messages: DataFrame, folder: str) -> StreamJob:
    """Route a message stream into the :class:`FeedTables` at ``folder``. The job's output is their summary."""
    tables = FeedTables(messages.sparkSession, folder)
    return StreamJob(
        messages,
        lambda batch, _: tables.add(batch),
        tables.summary,
        folder,
        counters=tables.quarantine_counts,
    )


def _get_payload_columns(name: str) -> dict[str, tuple[str, DataType]]:
    """Map each payload column to its path and type. Names that collide with the envelope get a ``payload_`` prefix."""
    payload_type = DataType.fromDDL(PAYLOAD_SCHEMAS[name])
    if not isinstance(payload_type, StructType):
        return {"payload": ("payload", payload_type)}
    return {
        f"payload_{field.name}" if field.name in ENVELOPE_COLUMNS else field.name: (
            f"payload.`{field.name}`",
            field.dataType,
        )
        for field in payload_type
    }
