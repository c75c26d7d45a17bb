"""Strict parsers for raw text. Spark's built-in CSV and JSON functions are too permissive to detect malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from reelmart.functions.values import finite, null_if_empty

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Matches a JSON string (content in group 1) or a JSON number that is not used as an object key (group 2).
JSON_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_csv_record(line: Column, num_fields: int) -> Column:
    """Check whether the line consists of exactly ``num_fields`` comma-separated fields."""
    return line.rlike(r"\A" + ",".join([CSV_FIELD_PATTERN] * num_fields) + r"\z")


def split_csv_fields(line: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({CSV_FIELD_PATTERN}),"), 1
    )


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Empty text, and numbers out of range or not in plain notation, become null."""
    if isinstance(data_type, StringType):
        return null_if_empty(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast(data_type)))


def mark_json_scalars(json_text: Column) -> Column:
    """Append ``#`` to every JSON string and object key, and rewrite every number as a string prefixed with ``#``.

    Spark's parser rounds numbers and coerces any value to a string. The markers preserve a number's original digits
    and distinguish strings from all other types. Valid JSON stays valid, and invalid JSON stays invalid.
    """
    return F.regexp_replace(json_text, JSON_SCALAR_PATTERN, '"$1#$2"')


def extract_marked_string(value: Column) -> Column:
    """Return the content of a marked string, or null for any other value."""
    return F.when(value.endswith("#"), F.left(value, F.length(value) - 1))


def extract_marked_number(value: Column) -> Column:
    """Return the text of a marked number or marked string, or null for any other value."""
    return F.coalesce(
        extract_marked_string(value),
        F.when(value.startswith("#"), F.substr(value, F.lit(2))),
    )


def parse_strict_json_object(text: Column, schema: str) -> Column:
    """Parse text with the given ``schema``, returning null unless it is exactly one JSON object.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel holding its hash. The sentinel is the second element only if nothing trails the object.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, _seal: bigint>>", STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        F.array(parsed), lambda items: F.get(items, 1)["_seal"] == sentinel
    )
    return F.get(F.get(validated, 0), 0)
