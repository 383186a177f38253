"""Helpers for parsing JSON payloads in the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    raise_error,
    struct,
    substring_index,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pantrylens.functions import with_non_inlined_column

PAYLOAD_COLUMN = "event_details"

# Values of the payload's "event" key.
SEARCH_EVENT = "search"
VIEW_EVENT = "view_recipe"
SAVE_EVENT = "save_recipe"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maximum number of keys for the fast path, which avoids initializing a JSON parser.
_MAX_SIMPLE_PAYLOAD_KEYS = 8


def with_payload_fields(
    events_df: DataFrame, *keys: str, strict: bool = False
) -> DataFrame:
    """Parse each payload once, adding top-level ``keys`` as string columns and a ``readable`` flag.

    A payload is readable if it is a single well-formed JSON object with no duplicate top-level
    keys; otherwise its fields are null. With ``strict``, a malformed non-null payload fails the job.
    """
    payload = col(PAYLOAD_COLUMN)
    fields_ddl = ", ".join(f"`{key}`: string" for key in keys)
    body = when(col("_plain"), struct(*map(_extract_simple_value, keys))).when(
        _has_valid_checksum(col("_sealed"), payload),
        try_variant_get("_sealed", "$[0]", f"struct<{fields_ddl}>"),
    )
    # The variant parser also rejects duplicate keys in nested objects, so fall back to from_json
    # for rejected payloads that contain a nested object.
    reparsed = from_json(
        _sealed(payload),
        f"array<struct<{fields_ddl}, _seal: long>>",
        _STRICT_JSON_OPTIONS,
    )
    top_level_keys = json_object_keys(payload)
    checksum_matches = get(reparsed, 1)["_seal"] == xxhash64(payload)
    fallback_body = when(checksum_matches, get(reparsed, 0).dropFields("_seal"))
    is_nested = substring_index(payload, "{", 2) != payload
    body = body.when(
        is_nested & (array_distinct(top_level_keys) == top_level_keys), fallback_body
    )
    if strict:
        error_message = concat(lit("Malformed JSON payload: "), payload)
        body = coalesce(body, when(payload.isNotNull(), raise_error(error_message)))
    # Compute the body in a projection to get codegen; inside the generator it would be interpreted.
    parsed_df = (
        events_df.withColumn("_plain", payload.rlike(_plain_pattern()))
        .withColumn("_sealed", when(~col("_plain"), try_parse_json(_sealed(payload))))
        .withColumn("_body", body)
    )
    return (
        with_non_inlined_column(parsed_df, "_body", col("_body"))
        .selectExpr("*", "_body.*", "_body IS NOT NULL AS readable")
        .drop("_plain", "_sealed", "_body")
    )


def parse_string_array(text: Column, label: str) -> Column:
    """Parse a JSON array into an array of strings.

    Nulls are preserved. Any other invalid value raises an error that includes ``label``.
    """
    parsed = try_parse_json(_sealed(text))
    items = when(
        _has_valid_checksum(parsed, text),
        try_variant_get(parsed, "$[0]", "array<string>"),
    )
    error_message = concat(lit(f"Unreadable list in {label}: "), text)
    return when(trim(text) != "null", coalesce(items, raise_error(error_message)))


def may_contain_any(*words: str) -> Column:
    """Build a substring prefilter to skip parsing payloads that cannot contain any of ``words``."""
    condition = col(PAYLOAD_COLUMN).contains("\\")
    for word in words:
        condition = col(PAYLOAD_COLUMN).contains(word) | condition
    return condition


def _plain_pattern() -> str:
    """Build a regex matching a small, flat JSON object of unescaped ASCII strings with unique keys.

    Characters are enumerated individually because Java matches ranges several times slower.
    """
    allowed_chars = "".join(
        rf"\x{code:02x}" for code in range(32, 127) if chr(code) not in '"\\'
    )
    string = f"[{allowed_chars}]*"
    whitespace = r"[ \t\r\n]*"
    members = ""
    for key_index in reversed(range(_MAX_SIMPLE_PAYLOAD_KEYS)):
        unique_lookahead = "".join(rf'(?!\{group + 1}")' for group in range(key_index))
        tail = rf"(?:\}}|,{members})" if members else r"\}"
        members = f'{whitespace}"{unique_lookahead}({string})":{whitespace}"{string}"{whitespace}{tail}'
    return rf"\A\{{{members}\z"


def _extract_simple_value(key: str) -> Column:
    """Extract the value of ``key`` from a fast-path payload by splitting on quotes."""
    key_token, quote = f'"{key}":', '"'
    after_key = substring_index(PAYLOAD_COLUMN, key_token, -1)
    value = substring_index(substring_index(after_key, quote, 2), quote, -1)
    return when(col(PAYLOAD_COLUMN).contains(key_token), value).alias(key)


def _sealed(text: Column) -> Column:
    """Wrap the text in a JSON array with its checksum, so trailing content can be detected.

    Spark stops parsing after the first JSON value. Inside the array, trailing content either causes
    a syntax error or displaces the checksum, and an input cannot forge its own hash.
    """
    checksum = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(',{"_seal":'), checksum, lit("}]"))


def _has_valid_checksum(parsed: Column, text: Column) -> Column:
    return try_variant_get(parsed, "$[1]._seal", "long") == xxhash64(text)
