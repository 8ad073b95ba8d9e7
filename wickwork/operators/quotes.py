"""Digital option prices: quote books, strike lists, spot payouts and contract details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.contract_ids import SPOT, parse_contract_id
from wickwork.functions.numbers import finite_or_null, profit_percent
from wickwork.operators.catalog import asset_id_lookup
from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import last_per_key
from wickwork.sources.messages import parse_payloads

BOOK_KEY = ("active_id", "period_s")
_LADDER_KEY = (*BOOK_KEY, "expiry_ms")


def _explode_contract_ids(books: DataFrame) -> DataFrame:
    """Explode books into one row per quote and ``contract_id``, with the quote's index in ``place``."""
    return (
        books.select("*", F.posexplode("quotes").alias("place", "quote"))
        .withColumn("contract_id", F.explode("quote.symbols"))
        .where(F.col("contract_id").isNotNull())
        .withColumns(
            {"ask": finite_or_null("quote.ask"), "bid": finite_or_null("quote.bid")}
        )
        .drop("quotes", "quote")
    )


def quoted_contracts(books: DataFrame) -> DataFrame:
    """Return one row per book and contract, with the ``ask``, ``bid`` and ``profit`` of its last quote."""
    book_columns = [name for name in books.columns if name != "quotes"]
    latest = last_per_key(
        _explode_contract_ids(books), [*book_columns, "contract_id"], "place"
    )
    return latest.drop("place").withColumn("profit", profit_percent("ask"))


def book_bids(books: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each book's finite bids for the given contracts.

    A contract's bid comes from the first quote that has the contract as its first symbol.
    """
    return (
        books.select("seq", "recv_ts", F.posexplode("quotes").alias("place", "quote"))
        .withColumn("contract_id", F.get("quote.symbols", 0))
        .join(
            lookup_table(contracts.select("contract_id").distinct()),
            "contract_id",
            "left_semi",
        )
        .groupBy("seq", "recv_ts", "contract_id")
        .agg(F.min_by(finite_or_null("quote.bid"), "place").alias("bid"))
        .dropna()
    )


def spot_profit(books: DataFrame) -> DataFrame:
    """Return the latest book's first at-the-money contract and its profit, per asset and period."""
    ids = F.flatten(F.array_compact("quotes.symbols"))
    matching_quotes = F.filter(
        "quotes", lambda quote: F.array_contains(quote["symbols"], F.col("contract_id"))
    )
    spot_quotes = books.withColumn(
        "contract_id", F.get(F.filter(ids, lambda id_: id_.contains(SPOT)), 0)
    ).select(
        *BOOK_KEY,
        "seq",
        "contract_id",
        F.try_element_at(matching_quotes, F.lit(-1))["ask"].alias("ask"),
    )
    return (
        last_per_key(spot_quotes, BOOK_KEY)
        .withColumn("profit", profit_percent("ask"))
        .drop("ask")
    )


def contract_table(books: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each quoted contract with the number of books it appears in and the terms parsed from its id."""
    return (
        _explode_contract_ids(books)
        .groupBy("contract_id")
        .agg(F.count_distinct("seq").alias("n_books"))
        .withColumn("terms", parse_contract_id("contract_id"))
        .select(
            "contract_id",
            "n_books",
            F.col("terms").isNotNull().alias("valid"),
            "terms.*",
        )
        .join(asset_id_lookup(assets), "symbol", "left")
        .select(
            "contract_id",
            "n_books",
            "valid",
            "symbol",
            "active_id",
            "expiry",
            "duration",
            "side",
            "strike_micro",
        )
    )


def _complete_strike_lists(messages: DataFrame) -> DataFrame:
    """Return the non-empty strike lists in which every entry has a value and both contract ids."""
    strike_lists = parse_payloads(messages, "strike-list").select(
        "seq",
        "payload.active_id",
        F.col("payload.period").alias("period_s"),
        F.col("payload.expiration").alias("expiry_ms"),
        F.explode(F.array("payload.strike")).alias("entries"),
    )
    is_complete = F.forall(
        "entries",
        lambda entry: entry["value"].isNotNull()
        & entry["call"]["id"].isNotNull()
        & entry["put"]["id"].isNotNull(),
    )
    return strike_lists.where((F.size("entries") > 0) & is_complete)


def _strikes(strike_lists: DataFrame) -> DataFrame:
    entries = strike_lists.select("*", F.posexplode("entries").alias("place", "entry"))
    return entries.groupBy(
        "seq", *_LADDER_KEY, F.col("entry.value").alias("strike_micro")
    ).agg(
        F.expr("string(first(entry.value) * 0.000001BD)").alias("strike"),
        F.max_by("entry.call.id", "place").alias("call_id"),
        F.max_by("entry.put.id", "place").alias("put_id"),
    )


def strike_table(messages: DataFrame) -> DataFrame:
    """Return one row per strike list and strike, with its call and put contract. Incomplete lists are skipped."""
    return _strikes(_complete_strike_lists(messages))


def strike_ladder(messages: DataFrame, books: DataFrame) -> DataFrame:
    """Return the current strikes with both call and put quotes in the latest book, per asset, period and expiry."""
    ladder = _strikes(last_per_key(_complete_strike_lists(messages), _LADDER_KEY))
    contracts = quoted_contracts(
        last_per_key(books.select(*_LADDER_KEY, "seq", "quotes"), _LADDER_KEY)
    )
    for side in ("call", "put"):
        profits = contracts.selectExpr(
            *_LADDER_KEY, f"contract_id AS {side}_id", f"profit AS {side}_profit"
        )
        ladder = ladder.join(profits, [*_LADDER_KEY, f"{side}_id"])
    return ladder.select(
        *_LADDER_KEY,
        "strike_micro",
        "strike",
        "call_id",
        "put_id",
        "call_profit",
        "put_profit",
    )


def spot_payouts(messages: DataFrame) -> DataFrame:
    """Compute the spot call payout for each price message, truncated toward zero to a whole percent."""
    first_spot = F.get(
        F.filter("payload.prices", lambda price: price["strike"] == SPOT), 0
    )
    return (
        parse_payloads(messages, "client-price-generated")
        .select(
            "seq",
            "recv_ts",
            F.col("payload.asset_id").alias("active_id"),
            F.explode(F.array(first_spot["call"]["ask"])).alias("ask"),
        )
        .where(F.col("active_id").isNotNull() & (F.col("ask") != 0))
        .distinct()
        .withColumn("payout", profit_percent("ask").try_cast("bigint"))
    )
