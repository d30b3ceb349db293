"""Strict parsing of strings that must contain exactly one JSON value.

Spark's parsers stop after the first value, so they accept `{"a": 1} junk` and concatenated records.
These functions parse the input as the first element of an array whose second element holds the input's checksum
(the `seal` field). The checksum is parsed as the second element only if the input is exactly one complete value.

Each expression re-parses its input on every reference. Store it in a column with `with_columns_once` and reuse that.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Spark would reformat numbers, so unquoted tokens are first converted to strings prefixed with this marker. It
# consists of two Unicode noncharacters, which are reserved for internal use.
_BARE_TOKEN_MARKER = "\ufdd0\ufdef"
_UP_TO_BARE_TOKEN = (
    r'\G((?:[^"\dtf-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false)(?=\s*[,}\]])"
)


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    return F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), _checksum(text), F.lit('"}]')
    )


def parse_document(spark: SparkSession, text: Column) -> Column:
    """Parse exactly one JSON value for use with `value_at`; return null for any other input.

    For duplicate object keys, the last value is kept. Spark only supports this through a config, so this function
    enables it on the session that will evaluate the expression.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    parsed = F.array(F.try_parse_json(_wrap_with_checksum(text)))
    return F.get(
        F.filter(
            parsed,
            lambda pair: F.try_variant_get(pair, "$[1].seal", "string")
            == _checksum(text),
        ),
        0,
    )


def value_at(document: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the value at `path` (e.g. `.data.time`) from a parsed document; null if missing or not castable.

    With the variant type, a JSON null is not a SQL null, which distinguishes it from a missing field.
    """
    return F.try_variant_get(document, f"$[0]{path}", data_type)


def is_object_at(document: Column, path: str) -> Column:
    """Return whether a parsed document contains a JSON object at `path`."""
    return value_at(document, path, "map<string,variant>").isNotNull()


def _parse_object(text: Column, data_type: str) -> Column:
    wrapped = F.concat(F.lit('{"pair":'), _wrap_with_checksum(text), F.lit("}"))
    parsed = F.array(
        F.from_json(
            wrapped, f"pair array<{data_type}>, error string", _STRICT_JSON_OPTIONS
        )
    )

    def extract_valid_object(result: Column) -> Column:
        is_valid = result["error"].isNull() & (
            F.get(result["pair"], 1)["seal"] == _checksum(text)
        )
        return F.when(is_valid, result["pair"][0])

    return F.transform(parsed, extract_valid_object)[0]


def parse_fields(text: Column) -> Column:
    """Parse exactly one JSON object into a map of field names to tokens; return null for any other input.

    Use `token_text` and `is_bare_token` to inspect the tokens.
    """
    marked_json = F.array(
        F.regexp_replace(text, _UP_TO_BARE_TOKEN, f'$1"{_BARE_TOKEN_MARKER}$2"')
    )
    return F.transform(
        marked_json, lambda json_text: _parse_object(json_text, "map<string, string>")
    )[0]


def is_bare_token(token: Column) -> Column:
    """Return whether a token is an unquoted number or boolean, as opposed to a string containing one."""
    return token.startswith(_BARE_TOKEN_MARKER)


def token_text(token: Column) -> Column:
    """Return a token's text: the content of a string, a number or boolean verbatim, or the JSON of a nested value."""
    unmarked = F.when(
        token.contains(_BARE_TOKEN_MARKER),
        F.regexp_replace(token, f'"{_BARE_TOKEN_MARKER}([^"]*)"', "$1"),
    ).otherwise(token)
    return F.when(
        is_bare_token(token), F.substr(token, F.lit(len(_BARE_TOKEN_MARKER) + 1))
    ).otherwise(unmarked)


def is_object(text: Column) -> Column:
    """Return whether the input is exactly one JSON object. This is cheaper than parsing its fields."""
    return _parse_object(text, "struct<seal: string>").isNotNull()
