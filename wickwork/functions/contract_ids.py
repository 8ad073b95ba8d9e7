"""Build and parse digital option contract IDs, the join key between orders and quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.times import utc_date, utc_hour, utc_minute

# The at-the-money strike marker, the two ID formats and the regex that parses the symbol-based format.
SPOT = "SPT"
_SYMBOL_ID_FORMAT = "do%s%s%02d%02dPT%dM%sSPT"
_ASSET_ID_FORMAT = "do%sA%sD%02d%02d00T%dM%sSPT"
_CONTRACT_ID_PATTERN = (
    r"(?s)\Ado(.+)([0-9]{12})PT([0-9]{1,4})M([CP])(SPT|[0-9]{1,18})\z"
)


def spot_id_by_symbol(
    symbol: Column, expiry: Column, duration: Column, direction: Column
) -> Column:
    """Build an ID such as ``doABC202506020935PT5MCSPT``, or null for a null symbol or unknown direction."""
    return _format_spot_id(_SYMBOL_ID_FORMAT, symbol, expiry, duration, direction)


def spot_id_by_asset_id(
    active_id: Column, expiry: Column, duration: Column, direction: Column
) -> Column:
    """Build an ID such as ``do76A20250602D093500T5MCSPT``, or null for a null asset ID or unknown direction."""
    return _format_spot_id(_ASSET_ID_FORMAT, active_id, expiry, duration, direction)


def _format_spot_id(
    id_format: str, asset: Column, expiry: Column, duration: Column, direction: Column
) -> Column:
    side = F.when(F.lower(direction) == "call", "C").when(
        F.lower(direction) == "put", "P"
    )
    date_str = F.replace(utc_date(expiry).cast("string"), F.lit("-"))
    contract_id = F.format_string(
        id_format, asset, date_str, utc_hour(expiry), utc_minute(expiry), duration, side
    )
    return F.when(asset.isNotNull() & side.isNotNull(), contract_id)


def parse_contract_id(contract_id: Column | str) -> Column:
    """Parse an ID into a struct of symbol, expiry, duration, side and strike_micro, or null if malformed.

    The regex is anchored at the end, so a symbol may contain ``PT`` or end in digits.
    """
    symbol, expiry_str, duration, side, strike = (
        F.regexp_extract(contract_id, _CONTRACT_ID_PATTERN, group)
        for group in range(1, 6)
    )
    year = F.nullif(F.substring(expiry_str, 1, 4).try_cast("int"), F.lit(0))
    month, day, hour, minute = (
        F.substring(expiry_str, start, 2).try_cast("int") for start in (5, 7, 9, 11)
    )
    expiry = F.try_make_timestamp(
        year, month, day, hour, minute, F.lit(0), F.lit("UTC")
    )
    contract_terms = F.struct(
        symbol.alias("symbol"),
        expiry.alias("expiry"),
        duration.try_cast("int").alias("duration"),
        F.when(side == "C", "call").otherwise("put").alias("side"),
        strike.try_cast("bigint").alias("strike_micro"),
    )
    return F.when(expiry.isNotNull(), contract_terms)
