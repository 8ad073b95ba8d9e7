"""Parser for raw connection recordings, where each frame is a JSON envelope with a ``msg`` payload.

Spark's JSON readers limit depth and length, and normalize numbers: ``1.0`` becomes ``1``. Recordings
must be lossless, so frames are parsed in Python and payload text is preserved verbatim.
"""

from __future__ import annotations

import json
import re
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

import wickwork

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(wickwork)

_ENVELOPE_SCHEMA = (
    "name STRING, request_id STRING, microservice_name STRING, status INT, msg STRING"
)

# JSON token patterns.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"
_SCALAR_PATTERN = (
    rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_TOKEN_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}(?:([\[\]{{}},:])|({_STRING_PATTERN})|{_SCALAR_PATTERN})"
)
_WHITESPACE_RE = re.compile(_WHITESPACE_PATTERN)
_VALUE_START_TOKENS = '[{"0'


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse ``frame`` into a ``message`` struct, which is null unless the frame is exactly one JSON object.

    Duplicate keys keep the last value. Fields that are missing, null or of the wrong type become null.
    """
    envelope_schema = StructType.fromDDL(_ENVELOPE_SCHEMA)
    arrow_type = to_arrow_type(envelope_schema)

    def parse(batch: pa.Array) -> pa.Array:
        # `int` rejects NaN, Infinity and -Infinity, which are not valid JSON.
        decoder = json.JSONDecoder(parse_constant=int)
        return pa.array(
            [
                _envelope(_parse_object_members(text or "", decoder))
                for text in batch.to_pylist()
            ],
            arrow_type,
        )

    return frames.withColumn(
        "message", F.arrow_udf(parse, envelope_schema)(F.make_valid_utf8("frame"))
    )


def _envelope(members: dict[str, str] | None) -> dict[str, str | int | None] | None:
    if members is None:
        return None

    def get_string(key: str) -> str | None:
        value = members.get(key, "")
        return (
            re.sub("[\ud800-\udfff]", "\ufffd", json.loads(value))
            if value.startswith('"')
            else None
        )

    def get_integer_text(key: str) -> str | None:
        value = members.get(key, "")
        return (
            value.replace("-0", "0") if re.fullmatch(_INTEGER_PATTERN, value) else None
        )

    status = get_integer_text("status")
    msg = members.get("msg")
    return {
        "name": get_string("name"),
        "request_id": get_integer_text("request_id") or get_string("request_id"),
        "microservice_name": get_string("microserviceName"),
        "status": int(status) if status and -(2**31) <= float(status) < 2**31 else None,
        "msg": None if msg == "null" else msg,
    }


def _parse_object_members(
    frame: str, decoder: json.JSONDecoder
) -> dict[str, str] | None:
    """Return the raw JSON of each top-level member, or None if the frame is not a JSON object. Has no depth limit."""
    members = {}
    bracket_stack = []
    allowed = "{"
    expects_key = False
    pos = 0
    while token := _TOKEN_RE.match(frame, pos):
        kind = token[1] or ('"' if token[2] else "0")
        pos = token.end()
        if kind not in allowed:
            break
        if kind in "[{":
            bracket_stack.append("]" if kind == "[" else "}")
        if kind in "[{,":
            expects_key = bracket_stack[-1] == "}"
            allowed = ('"' if expects_key else _VALUE_START_TOKENS) + (
                "" if kind == "," else bracket_stack[-1]
            )
        elif kind == '"' and expects_key:
            allowed = ":"
            expects_key = False
            last_key = token[2]
        elif kind == ":":
            allowed = _VALUE_START_TOKENS
            if len(bracket_stack) == 1:
                key, start = json.loads(last_key), pos
                # Fast path: let the standard decoder consume the value if it is within the decoder's limits.
                with suppress(ValueError, RecursionError):
                    pos = decoder.raw_decode(
                        frame, _WHITESPACE_RE.match(frame, pos).end()
                    )[1]
                    members[key], allowed = frame[start:pos].lstrip(), ",}"
        else:
            if kind in "]}":
                bracket_stack.pop()
            if not bracket_stack:
                return None if frame[pos:].strip(" \t\n\r") else members
            if len(bracket_stack) == 1:
                members[key] = frame[start:pos].lstrip()
            allowed = "," + bracket_stack[-1]
    return None
