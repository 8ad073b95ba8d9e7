"""Parquet tables that support inserts or upserts by key.

Each write goes to its own directory and is committed by a numbered manifest listing the live directories.
Only the latest manifest is read, so write cost does not grow with the table's history. Streaming jobs
write often, so whenever ``fan_in`` versions accumulate in the same tier, they are compacted into
one. This keeps reads fast, and each row is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import last_per_key
from wickwork.session import materialize_with_metrics, observe_metrics
from wickwork.sources import files

FAN_IN = 16


class _Version(NamedTuple):
    """A manifest entry for commits ``first`` to ``number``, with their relative path and min/max clock values."""

    number: int
    first: int
    folder: str
    low: int | None
    high: int | None


class KeyedTable:
    """Base class for tables with a schema, a key and a commit history. Concurrent writers are not supported.

    ``clock`` names an integer or timestamp key column that generally increases over time.
    """

    folder_columns: tuple[str, ...] = ("version",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        clock: str | None = None,
        fan_in: int = FAN_IN,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.clock = clock
        self.fan_in = fan_in
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._number = 0
        self._manifest = {"live": [], "notes": {}}

    def head(self) -> int | None:
        """Return the latest commit number, or None if there are no commits."""
        self._refresh()
        return self._number or None

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit."""
        return dict(self._refresh()["notes"])

    def folders(self) -> list[str]:
        """Return the live data directories. Any others are superseded or uncommitted."""
        return [f"{self.path}/{version.folder}" for version in self._live()]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read one row per key. ``key_filter`` runs before deduplication, on all rows with their ``version``."""
        return self._read(self._live(), key_filter)

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose keys appear in ``rows``. Other stored rows are not shuffled."""
        if self.head() is None:
            return self.read()
        lookup_keys = lookup_table(rows.select(*self.keys).distinct())
        return self.read(
            lambda existing_df: existing_df.join(lookup_keys, self.keys, "left_semi")
        )

    def compact(self) -> None:
        """Rewrite the whole table as a single version."""
        if len(live_versions := self._live()) > 1:
            self._add_version(self._read(live_versions), self.notes(), live_versions)

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/manifests/{number:010d}_COMPLETE"

    def _refresh(self) -> dict[str, Any]:
        """Load the latest manifest, using exponential search from the last one seen to avoid a directory listing."""

        def is_missing(offset: int) -> bool:
            return not files.exists(
                self.spark, self._manifest_path(self._number + offset)
            )

        offset = 1
        while not is_missing(offset):
            offset *= 2
        if offset > 1:
            number = (
                self._number
                + bisect(range(offset), False, offset // 2 + 1, key=is_missing)
                - 1
            )
            self._number, self._manifest = number, json.loads(
                files.read_text(self.spark, self._manifest_path(number))
            )
        return self._manifest

    def _live(self) -> list[_Version]:
        """Return the versions not superseded by compaction, oldest first."""
        return [_Version(*fields) for fields in self._refresh()["live"]]

    def _read(
        self,
        versions: list[_Version],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        rows = self._scan(versions)
        rows = key_filter(rows) if key_filter else rows
        return (self._resolve(rows) if len(versions) > 1 else rows).select(
            *self.schema.names
        )

    def _scan(self, versions: list[_Version]) -> DataFrame:
        """Read all rows of ``versions``, including the partition columns."""
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, StringType()) for name in self.folder_columns),
            ]
        )
        if not versions:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{version.folder}" for version in versions)
        )

    def _resolve(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows from multiple versions by key. The default assumes keys are already unique."""
        return rows

    def _clock_is_time(self) -> bool:
        return isinstance(self.schema[self.clock].dataType, TimestampType)

    def _extent(self) -> list[Column]:
        """Return aggregate expressions for the row count and the min and max clock values as integers."""
        clock = (
            F.lit(0)
            if self.clock is None
            else F.unix_micros(self.clock) if self._clock_is_time() else self.clock
        )
        return [F.count("*"), F.min(clock), F.max(clock)]

    def _write(self, rows: DataFrame, notes: dict[str, Any]) -> None:
        self._add_version(rows, notes)
        while len(recent := self._live()[-self.fan_in :]) == self.fan_in:
            if (
                len(
                    {
                        int(math.log(version.number - version.first + 1, self.fan_in))
                        for version in recent
                    }
                )
                > 1
            ):
                break
            self._add_version(self._read(recent), notes, recent)

    def _add_version(
        self,
        rows: DataFrame,
        notes: dict[str, Any],
        superseded: Sequence[_Version] = (),
    ) -> None:
        live_versions = [
            version for version in self._live() if version not in superseded
        ]
        number = self._number + 1
        folder = f"version={number:010d}/attempt=a{uuid.uuid4().hex[:12]}"
        rows, get_metrics = observe_metrics(
            self._distribute(rows.to(self.schema)), *self._extent()
        )
        self._save(rows, f"{self.path}/{folder}")
        count, low, high = get_metrics()
        if count or superseded or number == 1 or notes != self._manifest["notes"]:
            live_versions.append(
                _Version(
                    number,
                    superseded[0].first if superseded else number,
                    folder,
                    low,
                    high,
                )
            )
            files.write_text(
                self.spark,
                self._manifest_path(number),
                json.dumps({"live": live_versions, "notes": notes}),
            )

    def _distribute(self, rows: DataFrame) -> DataFrame:
        return rows

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)


class InsertOnlyTable(KeyedTable):
    """A table with immutable rows and idempotent inserts.

    An insert scans only the versions and keys that overlap the incoming rows' ``clock`` range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        clock: str = "seq",
    ):
        super().__init__(spark, path, schema, keys, clock)

    def insert(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not already in the table. ``rows`` must be unique by key."""
        if self.head() is None:
            self.append(rows)
        else:
            self.insert_where(rows.to(self.schema), F.lit(True))

    def insert_where(
        self, rows: DataFrame, condition: Column, *aggregates: Column
    ) -> list[Any]:
        """:meth:`insert` rows matching ``condition``, and return ``aggregates`` of all ``rows`` from the same pass."""
        rows, (count, low, high, *metrics) = materialize_with_metrics(
            rows, *self._extent(), *aggregates
        )
        if count or self.head() is None:
            self.append(self._without_stored(rows.where(condition), low, high))
        return metrics

    def lacking(self, rows: DataFrame) -> DataFrame | None:
        """Materialize and return the ``rows`` whose keys are not in the table, or None if there are none."""
        rows, (count, low, high) = materialize_with_metrics(rows, *self._extent())
        if count and (new_rows := self._without_stored(rows, low, high)) is not rows:
            rows, [count] = materialize_with_metrics(new_rows, F.count("*"))
        return rows if count else None

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys. The keys must be new; see :meth:`lacking`."""
        self._write(rows, {})

    def _without_stored(
        self, rows: DataFrame, low: int | None, high: int | None
    ) -> DataFrame:
        overlapping = [
            v
            for v in self._live()
            if None not in (low, v.low) and v.low <= high and low <= v.high
        ]
        if not overlapping:
            return rows
        bounds = (
            F.timestamp_micros(F.lit(bound)) if self._clock_is_time() else bound
            for bound in (low, high)
        )
        existing_df = self._narrowed_to(
            self._scan(overlapping).where(F.col(self.clock).between(*bounds)), rows
        )
        return rows.join(existing_df.select(*self.keys), self.keys, "left_anti")

    def _narrowed_to(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Optionally prune ``existing_df``. Overrides must keep every row that could share a key with ``rows``."""
        return existing_df


class UpsertTable(KeyedTable):
    """A merge-on-read table that returns the latest row for each key.

    An upsert writes only the incoming rows, and reads deduplicate by key. ``merge`` overrides the default
    last-write-wins behavior: it must reduce any rows with the table's schema to one per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = FAN_IN,
    ):
        super().__init__(spark, path, schema, keys, fan_in=fan_in)
        self.merge = merge

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert ``rows``, which must be unique by key. The ``notes`` metadata is committed atomically with them."""
        self._write(rows, notes)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return (
            self.merge(rows)
            if self.merge
            else last_per_key(rows, self.keys, F.col("version").cast("bigint"))
        )
