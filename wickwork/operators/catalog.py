"""Asset catalog and broker listings: symbols, trading hours, payouts and leverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.functions.times import last_second_before
from wickwork.operators.joins import lookup_table, merge_columns, union_all
from wickwork.operators.ordering import last_per_key

OPTION_KINDS = ("binary", "turbo")
BOARD_KINDS = (*OPTION_KINDS, "digital", "cfd", "forex", "crypto")
# Catalog sources in ascending order of precedence.
CATALOG_SOURCES = ("seed", *OPTION_KINDS, "crypto", "forex", "cfd")
CATALOG_SCHEMA = "symbol STRING, active_id BIGINT, source STRING, seq BIGINT"


def symbol_lookup(assets: DataFrame) -> DataFrame:
    """Build a lookup table that maps each ``active_id`` to its first ``symbol`` in catalog order."""
    return lookup_table(
        assets.groupBy("active_id").agg(
            F.min(F.struct("pos", "symbol"))["symbol"].alias("symbol")
        )
    )


def asset_id_lookup(assets: DataFrame) -> DataFrame:
    """Build a lookup table that maps ``symbol`` to ``active_id``."""
    return lookup_table(assets.select("symbol", "active_id"))


def asset_usage(sources: dict[str, DataFrame], assets: DataFrame) -> DataFrame:
    """Count distinct rows per source and asset id, adding the symbol for ids found in the catalog."""
    return (
        union_all(
            df.select(F.lit(name).alias("source"), "active_id", "seq")
            for name, df in sources.items()
        )
        .where(F.col("active_id").isNotNull())
        .groupBy("source", "active_id")
        .agg(F.count_distinct("seq").alias("n_rows"))
        .join(symbol_lookup(assets), "active_id", "left")
        .select(
            "source",
            "active_id",
            "symbol",
            F.col("symbol").isNotNull().alias("known"),
            "n_rows",
        )
    )


def _listed_symbol() -> Column:
    """Extract the symbol from a listing name: ``front.<symbol>`` for binary and turbo, otherwise the name itself."""
    return F.when(
        F.col("kind").isin(*OPTION_KINDS), F.get(F.split("name", r"\."), 1)
    ).otherwise(F.col("name"))


def seed_catalog(assets: DataFrame) -> DataFrame:
    """Build the initial catalog with the ``CATALOG_SCHEMA`` columns."""
    return assets.select(
        "symbol", "active_id", F.lit("seed").alias("source"), F.col("pos").alias("seq")
    )


def catalog_updates(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the catalog entries to upsert, resolving conflicts by source precedence, then by latest listing."""
    precedence = F.struct(
        F.array_position(F.lit(list(CATALOG_SOURCES)), F.col("source")), "seq"
    )
    candidates = (
        listings.where(F.col("kind").isin(*CATALOG_SOURCES[1:]))
        .select(
            _listed_symbol().alias("symbol"),
            "active_id",
            F.col("kind").alias("source"),
            "seq",
        )
        .dropna(subset=["symbol", "active_id"])
    )
    return (
        last_per_key(candidates, ["symbol"], precedence)
        .join(catalog.select("symbol", precedence.alias("held")), "symbol", "left")
        .where(F.col("held").isNull() | (precedence > F.col("held")))
        .drop("held")
    )


def in_session(schedule: Column | str, ts: Column) -> Column:
    """Check whether ``ts`` falls strictly inside a trading session. Session bounds are in epoch seconds."""
    second_before = last_second_before(ts)
    is_open = F.exists(
        schedule,
        lambda s: (s["open"] <= second_before) & (F.unix_seconds(ts) < s["close"]),
    )
    return F.coalesce(is_open, F.lit(False))


def get_market_status(
    listings: DataFrame, as_of: datetime, kinds: Sequence[str] = BOARD_KINDS
) -> DataFrame:
    """Return whether each asset is open at ``as_of``, using its latest listing of each kind received by then.

    Binary and turbo options use their status flags; all other kinds use their trading schedule.
    """
    is_active = F.when(
        F.col("enabled").isNotNull(),
        F.col("enabled") & ~F.col("is_suspended").eqNullSafe(True),
    )
    is_open = F.when(F.col("kind").isin(*OPTION_KINDS), is_active).otherwise(
        in_session("schedule", F.lit(as_of))
    )
    statuses = listings.where(
        F.col("kind").isin(*kinds) & (F.col("recv_ts") <= F.lit(as_of))
    ).select(
        "kind",
        _listed_symbol().alias("symbol"),
        "active_id",
        is_open.alias("is_open"),
        "seq",
    )
    return last_per_key(statuses.dropna(subset=["symbol"]), ["kind", "symbol"]).drop(
        "seq"
    )


def payout_matrix(listings: DataFrame) -> DataFrame:
    """Return each asset's latest turbo and binary payouts as a fraction of the stake."""
    kinds = ("turbo", "binary")
    dot_pos = F.instr("name", ".")
    payout = (100 - finite_or_null("commission")) / 100

    def get_latest(value: Column | str, kind: str) -> Column:
        return F.max_by(value, F.when(F.col("kind") == kind, F.col("seq")))

    return (
        listings.where(F.col("kind").isin(*kinds) & (dot_pos > 0))
        .groupBy(F.substr("name", dot_pos + 1).alias("symbol"))
        .agg(
            *(
                get_latest("active_id", kind).alias(f"{kind}_active_id")
                for kind in kinds
            ),
            *(get_latest(payout, kind).alias(f"{kind}_payout") for kind in kinds),
        )
    )


def leverage_terms(assets: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the ``symbol``, ``default_leverage`` and ``max_leverage`` of each asset id.

    The maximum comes from the latest margin listing whose name contains the symbol. To avoid a cross
    join, names are exploded into substrings of every symbol length and equi-joined to the symbols.
    """
    symbols = symbol_lookup(assets)
    symbol_lengths = assets.agg(F.collect_set(F.length("symbol"))).collect()[0][0]
    margin_listings = listings.where(F.col("kind") == "marginal-forex").select(
        "name", "max_leverage", "seq"
    )
    max_leverages = (
        last_per_key(margin_listings, ["name"])
        .withColumn("size", F.explode(F.lit(symbol_lengths).cast("array<int>")))
        .where("size <= length(name)")
        .withColumn("start", F.expr("explode(sequence(1, length(name) - size + 1))"))
        .withColumn("symbol", F.substr("name", "start", "size"))
        .join(symbols, "symbol")
        .groupBy("active_id")
        .agg(F.max_by("max_leverage", "seq").alias("max_leverage"))
    )
    default_leverages = (
        listings.where(F.col("kind") == "forex")
        .groupBy("active_id")
        .agg(
            F.max_by(F.try_element_at("default_leverages", F.lit(-1)), "seq").alias(
                "default_leverage"
            )
        )
    )
    return merge_columns(["active_id"], symbols, max_leverages, default_leverages)
