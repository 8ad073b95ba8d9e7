"""Shared streaming job infrastructure: startup, checkpoint recovery and exactly-once state updates."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import last_per_key
from wickwork.session import materialize, materialize_with_metrics
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable

log = logging.getLogger(__name__)

# Takes new rows and returns the state rows to upsert and the increments for the job's counters.
BatchStep = Callable[[DataFrame], tuple[DataFrame, dict[str, int]]]


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with a micro-batch handler (``handle``) and an output table reader (``read``).

    The checkpoint and tables are stored in ``folder``; a job created with the same folder resumes from them.
    Every ``handle`` is idempotent, so replaying a batch after a restart is safe.
    ``counters`` returns the job's running totals, if any. Order-sensitive jobs quarantine
    out-of-order rows in the ``set_aside`` table.
    """

    source: DataFrame
    handle: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"
    counters: Callable[[], dict[str, Any]] = dict
    set_aside: InsertOnlyTable | None = None

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.source.writeStream.foreachBatch(self.handle)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def keep_latest_per_key(
    updates: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Keep the row with the highest ``seq`` per key in streaming state and upsert it into a table."""
    table = UpsertTable(updates.sparkSession, f"{folder}/table", updates.schema, keys)
    return StreamJob(
        last_per_key(updates, keys),
        lambda batch, _: table.upsert(batch),
        table.read,
        folder,
        "update",
    )


def build_deduplicated_upsert_job(
    source: DataFrame,
    state: UpsertTable,
    compute_updates: BatchStep,
    read: Callable[[], DataFrame],
    folder: str,
) -> StreamJob:
    """Build a job that passes previously unseen rows to ``compute_updates`` and upserts the result into ``state``.

    Rows may arrive in any order. They are deduplicated against a table of all processed ``seq`` values, reading
    only the batch's range. Replayed batches are detected by the batch ID stored with the state.
    """
    seen_seqs = InsertOnlyTable(
        source.sparkSession, f"{folder}/seen", "seq BIGINT", ["seq"]
    )

    def get_counters() -> Counter[str]:
        return Counter(state.notes().get("counters"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = seen_seqs.lacking(batch)
        if new_rows is None:
            return
        if state.notes().get("batch") != batch_id:
            updates, counts = compute_updates(new_rows)
            state.upsert(
                updates, batch=batch_id, counters=get_counters() + Counter(counts)
            )
            if any(counts.values()):
                log.info("Batch %d of %s left out rows: %s.", batch_id, folder, counts)
        seen_seqs.append(new_rows)

    return StreamJob(source, process_batch, read, folder, counters=get_counters)


def set_aside(table: InsertOnlyTable, late_rows: DataFrame) -> int:
    """Quarantine distinct out-of-order rows in ``table`` and return their count."""
    late_rows, [count] = materialize_with_metrics(
        late_rows.select(*table.schema.names).distinct(), F.count("*")
    )
    if count:
        table.insert(late_rows)
        log.warning(
            "%d rows came after later ones of their key; they are kept in %s.",
            count,
            table.path,
        )
    return count


class OrderedState(UpsertTable):
    """A state table updated in ``seq`` order per key, tracking the ``last_seq`` applied to each key."""

    def __init__(
        self, source: DataFrame, folder: str, schema: str, keys: Sequence[str]
    ):
        state_schema = StructType.fromDDL(schema).add("last_seq", "long")
        super().__init__(source.sparkSession, f"{folder}/state", state_schema, keys)
        self.source, self.folder = source, folder

    def job(
        self,
        update_state: Callable[[DataFrame, DataFrame], DataFrame],
        read: Callable[[], DataFrame],
    ) -> StreamJob:
        """Build a job in which ``update_state`` maps new rows and their keys' current state to the next state.

        Keys are independent, so files for different keys may arrive in any order. A row whose ``seq`` is
        below its key's ``last_seq`` is quarantined and counted as ``out_of_order``.
        """
        quarantine = InsertOnlyTable(
            self.spark, f"{self.folder}/out_of_order", self.source.schema, ["seq"]
        )

        def compute_updates(batch: DataFrame) -> tuple[DataFrame, dict[str, int]]:
            current_state = self.read_keys_of(batch)
            n_late = 0
            if self.head():
                current_state = materialize(current_state)
                with_last_seq = batch.join(
                    lookup_table(current_state.select(*self.keys, "last_seq")),
                    self.keys,
                    "left",
                )
                n_late = set_aside(quarantine, with_last_seq.where("seq < last_seq"))
                batch = with_last_seq.where("last_seq IS NULL OR seq > last_seq").drop(
                    "last_seq"
                )
            last_seqs = batch.groupBy(*self.keys).agg(F.max("seq").alias("last_seq"))
            return last_seqs.join(
                update_state(batch, current_state.drop("last_seq")), self.keys, "left"
            ), {"out_of_order": n_late}

        return replace(
            build_deduplicated_upsert_job(
                self.source, self, compute_updates, read, self.folder
            ),
            set_aside=quarantine,
        )
