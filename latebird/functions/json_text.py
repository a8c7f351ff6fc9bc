"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def is_json_object(text: Column) -> Column:
    """Check that the text is exactly one complete JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array with its own hash as a sentinel. The sentinel parses as the second
    element only if nothing follows the object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    second_element = F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return F.coalesce(
        text.rlike(r"\A\s*\{") & (second_element == sentinel), F.lit(False)
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object's numeric fields using ``schema``, returning null if it is malformed.

    Fields with a mismatched type are null. String values are emptied first because Spark cannot
    distinguish a nested object from a string containing its JSON.
    """
    without_strings = F.regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )
    return F.when(
        is_json_object(text), F.from_json(without_strings, schema, _STRICT_JSON_OPTIONS)
    )


def parse_members(members: Column, schema: str) -> Column:
    """Parse a map of JSON strings into an array of ``(name, record)`` structs, in document order.

    Members are parsed independently, so a non-object member does not affect the others.
    """
    return F.transform(
        F.array_distinct(F.map_keys(members)),
        lambda name: F.struct(
            name.alias("name"),
            F.from_json(members[name], schema, _STRICT_JSON_OPTIONS).alias("record"),
        ),
    )
