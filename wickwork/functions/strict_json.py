"""Strict JSON parsing that validates both syntax and field types.

``from_json`` accepts trailing garbage and coerces numbers to strings. This module requires the input
to be exactly one JSON value and each field to match its declared type. A mismatched field becomes
null without affecting the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from wickwork.functions.numbers import DECIMAL_NUMBER_PATTERN
from wickwork.session import ensure_setting

# DDL field comments used as parsing hints. NUMBER_OR_TEXT marks a DOUBLE that may also be a numeric
# string. POSITIONAL marks structs encoded as JSON arrays in field order.
NUMBER_OR_TEXT = "number or text"
POSITIONAL = "positional"

_PARSED_COLUMN = "_json"
# Spark's parser may reject input at or above these limits.
_MAX_BYTES = 16 * 2**20
_MAX_DEPTH = 1_000
_MAX_DIGITS = 1_000


def parse_json_column(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` once for use by :func:`json_value`, and add a ``readable`` flag for parse success."""
    ensure_setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys")
    # The parser stops after the first value. To detect trailing content, wrap the input as
    # [input, checksum]: the checksum is the second element only if the input is one complete value.
    checksum = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["),
        _replace_lone_surrogates(json_col),
        F.lit(","),
        checksum.cast("string"),
        F.lit("]"),
    )
    # The explode generator prevents the optimizer from inlining the parse into every downstream filter.
    return df.withColumn(
        _PARSED_COLUMN, F.explode(F.array(F.try_parse_json(wrapped_json)))
    ).withColumn(
        "readable",
        F.try_variant_get(_PARSED_COLUMN, "$[1]", "bigint").eqNullSafe(checksum),
    )


def json_value(ddl: str) -> Column:
    """Extract the parsed JSON as the type given by ``ddl``. Structs are never null, but their fields may be."""
    return F.expr(_typed_extract_sql(_PARSED_COLUMN, "$[0]", DataType.fromDDL(ddl)))


def parse_error_reason(json_col: str) -> Column:
    """For a text that is not ``readable``: ``not JSON``, or ``beyond parser limits`` if it may yet be valid."""
    n_open_brackets = F.regexp_count(json_col, F.lit(r"[\[{]"))
    has_long_number = F.col(json_col).rlike(f"[0-9.]{{{_MAX_DIGITS}}}")
    may_exceed_limits = (
        (F.octet_length(json_col) >= _MAX_BYTES)
        | (n_open_brackets >= _MAX_DEPTH)
        | has_long_number
    )
    return F.when(may_exceed_limits, "beyond parser limits").otherwise("not JSON")


def _replace_lone_surrogates(json_col: str) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD. An unpaired surrogate in a key would fail the task."""
    valid_prefix_pattern = (
        r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)"
    )
    sanitized = F.regexp_replace(
        json_col, valid_prefix_pattern + r"\\ud[89a-f][0-9a-f]{2}", "$1\ufffd"
    )
    return F.when(F.contains(json_col, F.lit("\\u")), sanitized).otherwise(
        F.col(json_col)
    )


def _typed_extract_sql(
    source: str, path: str, data_type: DataType, comment: str | None = None
) -> str:
    def extract_as(sql_type: str) -> str:
        return f"try_variant_get({source}, '{path}', '{sql_type}')"

    item = f"{source}_item"
    if isinstance(data_type, StructType):
        fields = []
        for index, field in enumerate(data_type):
            path_segment = f"[{index}]" if comment == POSITIONAL else f".{field.name}"
            fields += [
                f"'{field.name}'",
                _typed_extract_sql(
                    source,
                    path + path_segment,
                    field.dataType,
                    field.metadata.get("comment"),
                ),
            ]
        return f"named_struct({', '.join(fields)})"
    if isinstance(data_type, ArrayType):
        return f"transform({extract_as('array<variant>')}, {item} -> {_typed_extract_sql(item, '$', data_type.elementType, comment)})"
    if isinstance(data_type, MapType):
        value_sql = _typed_extract_sql(item, "$", data_type.valueType)
        return f"transform_values({extract_as('map<string,variant>')}, ({item}_key, {item}) -> {value_sql})"
    if comment == NUMBER_OR_TEXT:
        is_number = rf"{extract_as('string')} RLIKE r'\A{DECIMAL_NUMBER_PATTERN}\z' AND abs({extract_as('double')}) < double('inf')"
        return f"CASE WHEN {is_number} THEN {extract_as('double')} END"
    if isinstance(data_type, DoubleType):
        # to_json quotes strings and infinities, so only finite numbers cast successfully.
        return f"try_cast(to_json({extract_as('variant')}) AS double)"
    if isinstance(data_type, StringType):
        # Only strings can be cast to binary, so other types become null.
        return f"string({extract_as('binary')})"
    expected_type = (
        "BIGINT"
        if isinstance(data_type, IntegralType)
        else data_type.simpleString().upper()
    )
    return f"CASE WHEN schema_of_variant({extract_as('variant')}) = '{expected_type}' THEN {extract_as(data_type.simpleString())} END"
