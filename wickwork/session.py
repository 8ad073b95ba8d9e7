"""Spark session configuration and the shared directory for intermediate job results."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

log = logging.getLogger(__name__)

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # By default Spark does not split a skewed partition if the next operator could reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value of a duplicate JSON key instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ITERATIONS_PER_TABLE = 5


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName("wickwork").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_setting(spark: SparkSession, key: str) -> None:
    """Apply a ``SETTINGS`` entry required for correctness to an existing session, warning if the value changes."""
    if spark.conf.get(key) != SETTINGS[key]:
        log.warning(
            "Setting %s to %s for this session, as right results depend on it.",
            key,
            SETTINGS[key],
        )
        spark.conf.set(key, SETTINGS[key])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="wickwork-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """:func:`materialize` the state of a loop after the given ``iteration``.

    A checkpoint inherits Spark's size estimate, which each self-join squares, until big-integer
    arithmetic dominates planning. Writing to Parquet every few iterations resets it to the actual size.
    """
    if iteration % _ITERATIONS_PER_TABLE:
        return materialize(df)
    folder = new_work_folder(df.sparkSession, "round")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], list[Any]]]:
    """Return the observed ``df`` and a function that fetches its ``aggregates`` after a write or checkpoint.

    The aggregates are computed by the same job as the rows, so they need no extra pass.
    """
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    df = df.observe(
        observation,
        *(agg.alias(name) for agg, name in zip(aggregates, names, strict=True)),
    )
    return df, lambda: [observation.get[name] for name in names]


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """:func:`materialize` ``df`` and return it with the values of ``aggregates``."""
    df, get_metrics = observe_metrics(df, *aggregates)
    return materialize(df), get_metrics()
