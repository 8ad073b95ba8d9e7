"""Prepared datasets: the windows, feature rows and label scaler from one preparation run, versioned together."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from wickwork.operators.sequences import (
    Sequences,
    WindowParams,
    fit_scaler,
    with_scaler,
)
from wickwork.sources.versions import VersionStore

_SERIES_SCHEMA = "symbol STRING, size_s INT"
_SCALE_SCHEMA = "n_train BIGINT, n_test BIGINT, mean DOUBLE, scale DOUBLE"
_SCHEMAS = {
    "rows": f"{_SERIES_SCHEMA}, ts TIMESTAMP, pos BIGINT, x ARRAY<FLOAT>",
    "scaler": f"{_SERIES_SCHEMA}, {_SCALE_SCHEMA}, train_end_ts TIMESTAMP",
    "windows": f"""
        {_SERIES_SCHEMA}, end_ts TIMESTAMP, start_ts TIMESTAMP, end_pos BIGINT, window_no BIGINT,
        last_close FLOAT, y_raw FLOAT, y FLOAT, {_SCALE_SCHEMA}, split STRING""",
}


@dataclass(frozen=True)
class PreparedDataset:
    """A stored dataset. ``tensors.with_matrices(dataset.sequences)`` returns each window's matrix and label."""

    version: str
    params: WindowParams
    sequences: Sequences
    scaler: DataFrame


class PreparedDatasetStore(VersionStore):
    """Prepared datasets stored under ``root``. Each feature row is stored once, not once per window."""

    def write(
        self,
        sequences: Sequences,
        params: WindowParams,
        rows_of: str | None = None,
        **notes: Any,
    ) -> str:
        """Fit the label scaler, save it with the windows, and return the new version.

        ``rows_of`` names an existing version with the same feature rows, which are reused instead of rewritten.
        """
        version = self.next_name()
        with self.create(
            version, params=asdict(params), rows_of=rows_of, **notes
        ) as folder:
            if rows_of is None:
                sequences.rows.write.parquet(f"{folder}/rows")
            fit_scaler(sequences.windows).write.parquet(f"{folder}/scaler")
            scaled = with_scaler(sequences, self._part(folder, "scaler"))
            scaled.windows.write.partitionBy("split").parquet(f"{folder}/windows")
        return version

    def read(self, version: str | None = None) -> PreparedDataset:
        """Read the given dataset version (default: latest)."""
        version, folder = self.locate(version)
        metadata = self.notes(version)
        params = WindowParams(**metadata["params"])
        _, rows_folder = self.locate(metadata.get("rows_of") or version)
        sequences = Sequences(
            self._part(rows_folder, "rows"),
            self._part(folder, "windows"),
            params.length,
        )
        return PreparedDataset(version, params, sequences, self._part(folder, "scaler"))

    def _part(self, folder: str, table_name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            f"{folder}/{table_name}"
        )
