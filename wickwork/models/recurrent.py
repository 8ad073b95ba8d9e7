"""Train one LSTM per series, for all series in parallel, using iterative parameter mixing.

Each series' windows are split into shards of bounded size, and an epoch processes them in *rounds* (the
``turn`` column). In a round, each shard starts from its series' weights and Adam moments and trains on its
own windows; Spark then averages the results per series (McDonald, Hall and Mann, 2010). A series of ``n``
shards has about ``sqrt(n)`` rounds of ``sqrt(n)`` shards, so a longer series gets both more sequential steps
and more tasks. Optimizer and early-stopping state are stored in a DataFrame, checkpointed every round.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wickwork.models.network import LstmNetwork
from wickwork.models.training import TrainParams, huber_losses
from wickwork.operators.blocks import explode_block_ids
from wickwork.operators.candles import SERIES
from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import rank_within
from wickwork.operators.sequences import Sequences
from wickwork.operators.tensors import WindowBatch, as_arrow, with_columns
from wickwork.session import materialize
from wickwork.sources import files

# A strip is a run of 128 consecutive windows. A shard holds up to 8 strips from across its series' history.
WINDOWS_PER_STRIP = 128
STRIPS_PER_SHARD = 8

_SHARD_KEY = (*SERIES, "shard")
_MIXING_GROUPS = 256

# Adam's decay rates and the epsilon that prevents division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


@dataclass(frozen=True)
class _Shards:
    """The ``keys`` of all shards, and the windows and feature rows assigned to each."""

    keys: DataFrame
    windows: DataFrame
    rows: DataFrame
    length: int

    @classmethod
    def of(cls, sequences: Sequences) -> _Shards:
        windows = sequences.windows.withColumn(
            "strip", F.expr(f"end_pos div {WINDOWS_PER_STRIP}")
        )
        strips = rank_within(
            windows.select(*SERIES, "strip").distinct(), SERIES, ["strip"], "strip_no"
        )
        counts = lookup_table(
            strips.groupBy(*SERIES).agg(
                F.ceil(F.count("*") / STRIPS_PER_SHARD).alias("n_shards")
            )
        )
        shard_lookup = lookup_table(
            strips.join(counts, list(SERIES)).selectExpr(
                *SERIES,
                "strip",
                "strip_no % n_shards AS shard",
                "strip_no % n_shards % ceil(sqrt(n_shards)) AS turn",
            )
        )
        windows = materialize(
            windows.join(shard_lookup, [*SERIES, "strip"]).drop("strip")
        )
        rows = sequences.rows.withColumn(
            "strip", explode_block_ids("pos", WINDOWS_PER_STRIP, sequences.length - 1)
        )
        rows = materialize(
            rows.join(shard_lookup, [*SERIES, "strip"]).select(
                *_SHARD_KEY, "turn", "pos", "x"
            )
        )
        return cls(
            materialize(windows.select(*_SHARD_KEY, "turn").distinct()),
            windows,
            rows,
            sequences.length,
        )

    def of_turn(self, round_idx: int) -> _Shards:
        """Filter to the shards that train in the given round."""
        filtered_dfs = (
            df.where(F.col("turn") == round_idx)
            for df in (self.keys, self.windows, self.rows)
        )
        return _Shards(*filtered_dfs, self.length)

    def apply(
        self,
        models: DataFrame,
        func: Callable[[pa.Table, WindowBatch, np.ndarray], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to every shard of each series in ``models``, passing that series' ``weights``."""
        window_length = self.length
        weights_lookup = lookup_table(models.select(*SERIES, "weights"))
        shard_weights = self.keys.join(weights_lookup, list(SERIES))

        def process_shard(windows_and_model: pa.Table, rows: pa.Table) -> pa.Table:
            is_model = windows_and_model["weights"].is_valid().to_numpy()
            weights = windows_and_model["weights"][is_model.argmax()].values.to_numpy()
            windows = windows_and_model.drop_columns("weights").filter(~is_model)
            return func(
                windows,
                WindowBatch(rows, windows["end_pos"].to_numpy(), window_length),
                weights,
            )

        series_keys = lookup_table(models.select(*SERIES))
        windows, rows = (
            df.join(series_keys, list(SERIES), "left_semi")
            for df in (self.windows, self.rows)
        )
        # Shards are small but compute-heavy, so partitions must not be coalesced by their size in bytes.
        spark = models.sparkSession
        n_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism,
        )
        # `toDF` gives each side new column IDs, which a cogroup of DataFrames with shared lineage requires.
        left, right = (
            df.toDF(*df.columns).repartition(n_tasks, *_SHARD_KEY).groupBy(*_SHARD_KEY)
            for df in (
                windows.unionByName(shard_weights, allowMissingColumns=True),
                rows,
            )
        )
        return left.cogroup(right).applyInArrow(process_shard, schema)


@dataclass(frozen=True)
class RecurrentForecaster:
    """A fitted ``network``. Per series, ``models`` holds the best ``weights``, their ``n_steps`` and ``val_losses``."""

    family: ClassVar[str] = "lstm"
    network: LstmNetwork
    models: DataFrame

    def score(self, sequences: Sequences) -> DataFrame:
        """Add the prediction ``y_pred`` to each window, dropping series that have no model."""
        network = self.network
        shards = _Shards.of(sequences)

        def predict_shard(
            windows: pa.Table, batch: WindowBatch, weights: np.ndarray
        ) -> pa.Table:
            return with_columns(
                windows, {"y_pred": batch.score(lambda x: network.predict(weights, x))}
            )

        schema = StructType(
            [*shards.windows.schema, StructField("y_pred", DoubleType())]
        ).toNullable()
        return shards.apply(self.models, predict_shard, schema).drop("shard", "turn")

    def history(self) -> DataFrame:
        """Return the validation loss history, with one row per series and completed epoch."""
        return self.models.select(
            "*", F.posexplode("val_losses").alias("index", "val_loss")
        ).selectExpr(
            *SERIES,
            "index + 1 AS epoch",
            "val_loss",
            "index + 1 = best_epoch AS is_best",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models to the directory at ``path``."""
        self.models.write.parquet(f"{path}/weights")
        files.write_text(
            spark, f"{path}/network.json", json.dumps(asdict(self.network))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecurrentForecaster:
        """Load the models written by :meth:`save`."""
        network = LstmNetwork(
            **json.loads(files.read_text(spark, f"{path}/network.json"))
        )
        return cls(network, spark.read.parquet(f"{path}/weights"))


def fit_recurrent(
    sequences: Sequences, network: LstmNetwork, params: TrainParams
) -> RecurrentForecaster:
    """Train one network per series on windows split by ``role``, with per-series early stopping."""
    shards = _Shards.of(sequences.where(F.col("role") != "test"))
    series = shards.keys.select(*SERIES).distinct()
    state = series.selectExpr(
        *SERIES,
        "cast(array() AS array<float>) AS weights",
        "cast(NULL AS array<float>) AS best_weights",
        "cast(array() AS array<double>) AS val_losses",
        "0 AS best_epoch",
        "0F AS n_steps",
    )
    n_rounds = 1 + (shards.keys.agg(F.max("turn")).collect()[0][0] or 0)
    n_weights = len(network.initial_weights())
    val_loss = F.col("val_loss")
    improved = val_loss.isNotNull() & F.forall(
        "val_losses", lambda previous_loss: val_loss < previous_loss
    )
    best_weights = F.when(improved, F.slice("weights", 1, n_weights)).otherwise(
        F.col("best_weights")
    )
    # The first round of an epoch also validates the weights from the previous epoch.
    for iteration in range(params.max_epochs * n_rounds + 1):
        epoch, round_idx = divmod(iteration, n_rounds)
        active = state.where(
            F.size("val_losses") - F.col("best_epoch") < params.patience
        )
        if active.isEmpty():
            break
        state = materialize(
            state.join(
                _run_training_round(shards, active, network, params, epoch, round_idx),
                list(SERIES),
                "left",
            ).select(
                *SERIES,
                F.coalesce("trained", "weights").alias("weights"),
                best_weights.alias("best_weights"),
                F.array_compact(F.array_append("val_losses", val_loss)).alias(
                    "val_losses"
                ),
                F.when(improved, epoch)
                .otherwise(F.col("best_epoch"))
                .alias("best_epoch"),
                F.when(improved, F.try_element_at("weights", F.lit(-1)))
                .otherwise(F.col("n_steps"))
                .alias("n_steps"),
            )
        )
    models = state.selectExpr(
        *SERIES, "best_weights AS weights", "best_epoch", "n_steps", "val_losses"
    )
    return RecurrentForecaster(network, models)


def _run_training_round(
    shards: _Shards,
    models: DataFrame,
    network: LstmNetwork,
    params: TrainParams,
    epoch: int,
    round_idx: int,
) -> DataFrame:
    """Return each series' optimizer state after the round (``trained``) and, in round 0, its ``val_loss`` before it."""

    def train_shard(
        windows: pa.Table, batch: WindowBatch, state: np.ndarray
    ) -> pa.Table:
        adam = (
            _AdamState(state.copy())
            if len(state)
            else _AdamState.starting_at(network.initial_weights())
        )
        labels = windows["y"].to_numpy()
        is_train = windows["role"].to_numpy() == "fit"
        should_train = windows["turn"][0].as_py() == round_idx
        should_validate = epoch > 0 and round_idx == 0
        by_time = np.argsort(batch.starts)
        train_idx = by_time[is_train[by_time] & should_train]
        val_idx = by_time[~is_train[by_time] & should_validate]
        errors = (
            batch.score(lambda x: network.predict(adam.weights, x), val_idx)
            - labels[val_idx]
        )
        rng = np.random.default_rng([network.seed, epoch, windows["shard"][0].as_py()])
        shuffled_idx = rng.permutation(train_idx) if epoch < params.max_epochs else []
        for start in range(0, len(shuffled_idx), params.batch_size):
            batch_idx = shuffled_idx[start : start + params.batch_size]
            gradient = network.gradient(
                adam.weights, batch.matrices(batch_idx), labels[batch_idx], rng
            )
            adam.step(gradient, params.learning_rate)
        sums = {
            "n_fit": [len(train_idx)],
            "n_val": [len(val_idx)],
            "val_sum": [huber_losses(errors).sum()],
        }
        weighted_state = as_arrow(adam.state[None].astype(np.float64) * len(train_idx))
        return pa.table(
            {
                **{name: windows[name][:1] for name in SERIES},
                **sums,
                "weighted": weighted_state,
            }
        )

    def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
        scalar_sums = (
            F.sum(name).alias(name) for name in ("n_fit", "n_val", "val_sum")
        )
        return df.groupBy(*keys).agg(
            *scalar_sums, Summarizer.sum(F.col("weighted")).alias("weighted")
        )

    schema = "symbol STRING, size_s INT, n_fit BIGINT, n_val BIGINT, val_sum DOUBLE, weighted ARRAY<DOUBLE>"
    results = (shards.of_turn(round_idx) if round_idx else shards).apply(
        models, train_shard, schema
    )
    results = results.withColumn("weighted", array_to_vector("weighted"))
    # Aggregate in two stages so that no single task receives the weights from every task of a long series.
    partial_sums = sum_by_key(
        results.withColumn("group", F.spark_partition_id() % _MIXING_GROUPS),
        *SERIES,
        "group",
    )
    avg_state = F.transform(
        vector_to_array("weighted"),
        lambda total: (total / F.col("n_fit")).cast("float"),
    )
    val_loss = F.try_divide("val_sum", "n_val").alias("val_loss")
    return sum_by_key(partial_sums, *SERIES).select(
        *SERIES, val_loss, F.when(F.col("n_fit") > 0, avg_state).alias("trained")
    )


class _AdamState:
    """The weights, first and second moments, and step count, stored as views of one vector that Spark averages."""

    def __init__(self, state: np.ndarray):
        self.state = state
        self.weights, self.momentum, self.variance = np.split(state[:-1], 3)

    @classmethod
    def starting_at(cls, weights: np.ndarray) -> _AdamState:
        return cls(np.append(weights, np.zeros(2 * len(weights) + 1, weights.dtype)))

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.state[-1] += 1
        self.momentum += (1 - _BETA_1) * (gradient - self.momentum)
        self.variance += (1 - _BETA_2) * (gradient * gradient - self.variance)
        denominator = (
            np.sqrt(self.variance / (1 - _BETA_2 ** self.state[-1])) + _EPSILON
        )
        self.weights -= (
            learning_rate
            * self.momentum
            / (1 - _BETA_1 ** self.state[-1])
            / denominator
        )
