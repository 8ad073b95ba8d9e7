"""Training windows over the feature table: which are valid, their labels, the split and the label scaler.

A window's matrix would repeat each feature row ``length`` times. So a window is kept as a pointer
into the numbered rows, and :mod:`wickwork.operators.tensors` expands it only inside a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.operators.blocks import OverlappingBlocks
from wickwork.operators.candles import BAR_KEY, SERIES
from wickwork.operators.indicators import AVERAGES, LABEL, LEVELS, filter_labelled_rows
from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import POS, SortedRows, number_rows, sort_rows, top_n
from wickwork.session import observe_metrics

# The 32 model inputs in order: scaled to their range in the window, standardized in the window,
# and divided by a constant.
RANGE_SCALED = (
    "open",
    "high",
    "low",
    "close",
    "buy_pressure",
    "sell_pressure",
    "close_diff",
    *LEVELS,
    *AVERAGES,
)
STANDARDIZED = ("volume", "vol_mean_5", "vol_mean_20", "ret", "volatility")
FIXED_DIVISORS = {"rsi_14": 1, "hour": 23, "minute": 59, "weekday": 6}
FEATURES = (*RANGE_SCALED, *STANDARDIZED, *FIXED_DIVISORS)


@dataclass(frozen=True)
class WindowParams:
    """Bars per window, the share of windows held out, and how many bars after a window its label lies."""

    length: int = 288
    test_share: float = 0.15
    horizon: int = 2

    def __post_init__(self) -> None:
        if self.length < 1 or self.horizon < 1 or not 0 <= self.test_share < 1:
            raise ValueError(
                f"Need a positive length and horizon and a test share below 1, not {self}."
            )

    def candidates(self, n_labelled: Column) -> Column:
        """How many windows a series' labelled rows would give if all were usable."""
        return F.greatest(n_labelled - (self.length + self.horizon - 2), F.lit(0))


@dataclass(frozen=True)
class Sequences:
    """``rows`` of features (``pos``, ``x``), and ``windows`` that each end at one of them (``end_pos``).

    Newly cut windows also tell how many were kept and dropped in the cutting, before any filter.
    """

    rows: DataFrame
    windows: DataFrame
    length: int
    filtered: bool = False
    n_kept: int | None = None
    n_dropped: int | None = None

    def where(self, condition: Column | str) -> Sequences:
        """Only the windows that meet the condition."""
        return replace(self, windows=self.windows.where(condition), filtered=True)

    def select(self, *columns: Column | str) -> Sequences:
        """The windows with only these columns, so that no others travel to the Python workers."""
        return replace(self, windows=self.windows.select("end_pos", *columns))


def feature_vector() -> Column:
    """The model inputs of a feature row as 32-bit floats; null if one is missing or overflows."""
    floats = F.expr(f"cast(array({', '.join(FEATURES)}) AS array<float>)")
    # NaN is the greatest of all values, and a null element makes a failed search null.
    return F.when(
        (F.array_max(floats) < math.inf)
        & ~F.array_contains(floats, F.lit(-math.inf).cast("float")),
        floats,
    )


def build_sequences(
    features: DataFrame, params: WindowParams = WindowParams(), presorted: bool = False
) -> Sequences:
    """Every run of labelled rows whose features and label are all usable, numbered and split by time.

    Windows have ``start_ts``, ``end_ts``, ``last_close``, the label ``y_raw``, ``window_no`` and
    ``split``. Pass ``presorted`` for rows straight from ``feature_table``; that saves a sort.
    """
    return build_sequences_from_rows(number_labelled_rows(features, presorted), params)


def build_sequences_from_rows(rows: SortedRows, params: WindowParams) -> Sequences:
    """:func:`build_sequences` from :func:`numbered_rows`."""
    ends, counted = observe_metrics(
        _window_ends(rows, params),
        F.zeroifnull(F.sum(params.candidates(F.col("n_rows")))),
    )
    kept = number_rows(_valid_windows(ends, params).dropna(subset=list(SERIES)), SERIES)
    windows, [n_candidates] = kept.rows, counted()
    extents = lookup_table(
        windows.groupBy(*SERIES).agg(
            F.min(POS).alias("_first"), F.count("*").alias("_count")
        )
    )
    in_train = F.col("window_no") < F.floor(F.col("_count") * (1.0 - params.test_share))
    windows = (
        windows.join(extents, list(SERIES))
        .withColumn("window_no", F.col(POS) - F.col("_first"))
        .withColumn("split", F.when(in_train, "train").otherwise("test"))
        .drop(POS, "_first", "_count")
    )
    return Sequences(
        _usable_rows(rows),
        windows,
        params.length,
        n_kept=kept.count,
        n_dropped=n_candidates - kept.count,
    )


def number_labelled_rows(features: DataFrame, presorted: bool = False) -> SortedRows:
    """The labelled rows in order, with their inputs ``x`` and ``label``. Windows of any length can share them."""
    label = finite_or_null(F.col(LABEL).cast("float"))
    rows = filter_labelled_rows(features).select(
        *BAR_KEY, feature_vector().alias("x"), label.alias("label")
    )
    return number_rows(rows, SERIES) if presorted else sort_rows(rows, SERIES, ["ts"])


def _usable_rows(numbered: SortedRows) -> DataFrame:
    return numbered.rows.where(F.col("x").isNotNull()).select(
        *BAR_KEY, F.col(POS).alias("pos"), "x"
    )


def _window_ends(rows: SortedRows, params: WindowParams) -> DataFrame:
    """Each row as the end of a window, which takes ``n_rows`` up to its label; null if the series lacks some."""
    narrow = rows.sliced.withColumns(
        {"bad": F.col("x").isNull(), "last_close": F.col("x")[FEATURES.index("close")]}
    )
    blocks = OverlappingBlocks(
        replace(rows, sliced=narrow.drop("x")),
        before=params.length - 1,
        after=params.horizon - 1,
    )
    so_far = blocks.window.rowsBetween(Window.unboundedPreceding, 0)
    first_pos = F.lag(POS, params.length - 1).over(blocks.window)
    label_pos = F.lead(POS, params.horizon - 1).over(blocks.window)
    ending_here = {
        "start_ts": F.lag("ts", params.length - 1).over(blocks.window),
        "y_raw": F.lead("label", params.horizon - 1).over(blocks.window),
        "rows_since_bad": F.col(POS)
        - F.max(F.when(F.col("bad"), F.col(POS))).over(so_far),
        "n_rows": label_pos - first_pos + 1,
    }
    return blocks.compute([ending_here])


def _valid_windows(ends: DataFrame, params: WindowParams) -> DataFrame:
    return (
        ends.dropna(subset=["start_ts", "y_raw"])
        .where(
            F.col("rows_since_bad").isNull()
            | (F.col("rows_since_bad") >= params.length)
        )
        .select(
            *SERIES,
            F.col("ts").alias("end_ts"),
            "start_ts",
            F.col(POS).alias("end_pos"),
            "last_close",
            "y_raw",
        )
    )


def build_latest_windows(features: DataFrame, length: int) -> Sequences:
    """One window per series, of its newest rows, labelled or not, provided that all of them are usable."""
    vectors = features.select(*BAR_KEY, "close", feature_vector().alias("x"))
    newest = sort_rows(
        top_n(vectors, SERIES, [F.desc("ts")], length, "place"), SERIES, ["ts"]
    )
    windows = newest.rows.groupBy(*SERIES).agg(
        F.max("ts").alias("end_ts"),
        F.max(POS).alias("end_pos"),
        F.max_by("close", POS).alias("last_close"),
        F.count("x").alias("usable"),
    )
    return Sequences(
        _usable_rows(newest),
        windows.where(F.col("usable") == length).drop("usable"),
        length,
    )


def audit_dropped_windows(
    features: DataFrame, params: WindowParams = WindowParams(), presorted: bool = False
) -> DataFrame:
    """Per series, how many bars, labels and windows survive preparation, and the bad rows in the way."""
    labelled = F.col(LABEL).isNotNull()
    counts = features.groupBy(*SERIES).agg(
        F.count("*").alias("n_bars"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(labelled & feature_vector().isNull()).alias("n_bad_rows"),
    )
    kept = (
        _valid_windows(
            _window_ends(number_labelled_rows(features, presorted), params), params
        )
        .groupBy(*SERIES)
        .count()
    )
    return (
        counts.join(kept, list(SERIES), "left")
        .withColumn("n_candidates", params.candidates(F.col("n_labelled")))
        .withColumn("n_kept", F.zeroifnull("count"))
        .withColumn("n_dropped", F.col("n_candidates") - F.col("n_kept"))
        .drop("count")
    )


def fit_scaler(windows: DataFrame) -> DataFrame:
    """Each series' ``mean`` and ``scale``, the population deviation or else 1, of its train labels."""
    in_train = F.col("split") == "train"
    label = F.when(in_train, F.col("y_raw").cast("double"))
    return (
        windows.groupBy(*SERIES)
        .agg(
            F.count_if(in_train).alias("n_train"),
            F.count_if(~in_train).alias("n_test"),
            F.max(F.when(in_train, F.col("end_ts"))).alias("train_end_ts"),
            F.avg(label).alias("mean"),
            F.when(F.min(label) < F.max(label), F.stddev_pop(label))
            .otherwise(1.0)
            .alias("scale"),
        )
        .where(F.col("n_train") > 0)
    )


def with_scaler(sequences: Sequences, scaler: DataFrame) -> Sequences:
    """Give each window its series' scaler columns and the scaled label ``y``; null without a scaler."""
    y = ((F.col("y_raw") - F.col("mean")) / F.col("scale")).cast("float")
    windows = sequences.windows.join(
        lookup_table(scaler.drop("train_end_ts")), list(SERIES), "left"
    )
    return replace(sequences, windows=windows.withColumn("y", y))


def label_histogram(windows: DataFrame, bins: int = 50) -> DataFrame:
    """Equal bins of the raw label for each series and split over its own range, empty bins included."""
    keys = [*SERIES, "split"]
    label = F.col("y_raw").cast("double")
    margin = F.when(F.min(label) == F.max(label), 0.5).otherwise(0.0)
    ranges = windows.groupBy(*keys).agg(
        (F.min(label) - margin).alias("lo"), (F.max(label) + margin).alias("hi")
    )
    lo = F.col("lo")
    width = F.col("hi") - F.col("lo")
    bin_no = F.col("bin")
    label_bin = F.least(
        F.floor(F.try_divide(bins * (label - lo), width)), F.lit(bins - 1)
    ).cast("int")
    return (
        windows.join(lookup_table(ranges), keys)
        .groupBy(*keys, "lo", "hi", label_bin.alias("bin"))
        .count()
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *keys,
            "bin",
            (lo + bin_no * width / bins).alias("bin_low"),
            (lo + (bin_no + 1) * width / bins).alias("bin_high"),
            F.zeroifnull(F.try_element_at("counts", bin_no)).alias("n"),
        )
    )
