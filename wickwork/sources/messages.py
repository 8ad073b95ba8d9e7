"""Payload schemas and parsing for messages recorded from a broker connection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.strict_json import (
    NUMBER_OR_TEXT,
    POSITIONAL,
    json_value,
    parse_json_column,
)

ENVELOPE_COLUMNS = (
    "seq",
    "feed_id",
    "recv_ts",
    "name",
    "request_id",
    "microservice_name",
    "status",
)

# The broker's message names and payload fields.
_BAR_SCHEMA = "from BIGINT, open DOUBLE, max DOUBLE, min DOUBLE, volume DOUBLE"
_DEAL_SCHEMA = "user_id BIGINT, direction STRING, amount DOUBLE"
_ORDER_REPLY_SCHEMA = "id BIGINT, message STRING"
_SUBSCRIPTION_SCHEMA = """
    name STRING,
    params STRUCT<routingFilters STRUCT<active_id STRING, asset_id BIGINT, size BIGINT, instrument_type STRING>>"""
PAYLOAD_SCHEMAS = {
    "timeSync": "BIGINT",
    "candle-generated": f"active_id BIGINT, size INT, {_BAR_SCHEMA}, close DOUBLE",
    "candles-generated": f"""
        active_id BIGINT, at BIGINT, ask DOUBLE, bid DOUBLE, value DOUBLE, candles MAP<STRING, STRUCT<{_BAR_SCHEMA}>>""",
    "candles": f"""
        active_id BIGINT, size INT,
        data ARRAY<STRUCT<from BIGINT, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE>> COMMENT '{POSITIONAL}'""",
    "client-price-generated": "asset_id BIGINT, prices ARRAY<STRUCT<strike STRING, call STRUCT<ask DOUBLE>>>",
    "strike-list": """
        active_id BIGINT, period INT, expiration BIGINT,
        strike ARRAY<STRUCT<value BIGINT, call STRUCT<id STRING>, put STRUCT<id STRING>>>""",
    "commission-changed": "instrument_type STRING, active_id BIGINT, commission STRUCT<value DOUBLE>",
    "traders-mood-changed": "asset_id BIGINT, value DOUBLE",
    "top-assets-updated": "instrument_type STRING, data ARRAY<STRUCT<active_id BIGINT, popularity DOUBLE>>",
    "balance-changed": "current_balance STRUCT<id BIGINT, type DOUBLE, amount DOUBLE>",
    "option": _ORDER_REPLY_SCHEMA,
    "digital-option-placed": _ORDER_REPLY_SCHEMA,
    "order-placed-temp": _ORDER_REPLY_SCHEMA,
    "order": "id BIGINT, status STRING, position_id BIGINT",
    "option-opened": "option_id BIGINT, active_id BIGINT, amount DOUBLE",
    "option-closed": "option_id BIGINT, result STRING",
    "socket-option-closed": f"""
        id BIGINT, win STRING, sum DOUBLE COMMENT '{NUMBER_OR_TEXT}', win_amount DOUBLE COMMENT '{NUMBER_OR_TEXT}'""",
    "listInfoData": "ARRAY<STRUCT<id BIGINT, win STRING, game_state BIGINT>>",
    "options": "closed_options ARRAY<STRUCT<id ARRAY<BIGINT>, win STRING, win_amount DOUBLE, amount DOUBLE>>",
    "api_game_betinfo_result": """
        isSuccessful BOOLEAN, result STRUCT<data MAP<STRING, STRUCT<win STRING, profit DOUBLE, deposit DOUBLE>>>""",
    "live-deal": f"instrument_active_id BIGINT, instrument_type STRING, {_DEAL_SCHEMA}",
    "live-deal-binary-option-placed": f"active_id BIGINT, option_type STRING, {_DEAL_SCHEMA}",
    "live-deal-digital-option": f"instrument_active_id BIGINT, expiration_type STRING, {_DEAL_SCHEMA}",
    "alert": "id BIGINT, asset_id BIGINT, instrument_type STRING, type STRING, value DOUBLE, activations BIGINT",
    "delete-alert": "id BIGINT",
    "subscribeMessage": _SUBSCRIPTION_SCHEMA,
    "unsubscribeMessage": _SUBSCRIPTION_SCHEMA,
    "financial-information": "data STRUCT<active STRUCT<id BIGINT, name STRING, description STRING>>",
    "overnight-fee": "active_id BIGINT, fee DOUBLE",
    "technical-indicators": "active_id BIGINT, indicators ARRAY<STRUCT<name STRING, action STRING>>, message STRING",
    "users-availability": "statuses ARRAY<STRUCT<user_id BIGINT, status STRING>>",
}


def parse_payloads(
    messages: DataFrame, *names: str, fields: str | None = None
) -> DataFrame:
    """Return the envelope columns and a typed ``payload`` for parseable messages matching ``names``.

    The payload schema is ``fields``, defaulting to the schema for the first name. Missing or mistyped
    fields become null. Supports batch and streaming input. Deduplication is left to the caller,
    so it can run after filtering and projection.
    """
    parsed = parse_json_column(messages.where(F.col("name").isin(*names)), "msg")
    return parsed.where("readable").select(
        *ENVELOPE_COLUMNS,
        json_value(fields or PAYLOAD_SCHEMAS[names[0]]).alias("payload"),
    )
