"""Column expressions for strict JSON parsing and for building JSON fragments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value under RFC 8259.

    Spark stops parsing after the first value and ignores trailing text. No trailing text is valid
    both inside an object and inside an array, so the text is validated in both contexts.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
        return F.from_json(wrapped, "unreadable STRING", _STRICT_JSON_OPTIONS)[
            "unreadable"
        ].isNull()

    return parses_when_wrapped('{"value":', "}") & parses_when_wrapped(
        '{"value":[', "]}"
    )


def is_array_of_objects(text: Column) -> Column:
    """Return whether valid JSON text is an array, possibly empty, containing only objects."""
    objects = parse_strict(text, "ARRAY<STRUCT<name: STRING>>")
    only_objects = F.coalesce(
        F.forall(objects, lambda item: item.isNotNull()), F.lit(False)
    )
    return text.rlike(r"\A\s*+\[") & only_objects


def parse_strict(text: Column, schema: str) -> Column:
    """Parse JSON with the given schema and Spark's non-standard syntax extensions disabled."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def quote_string(text: Column) -> Column:
    """Encode the text as a JSON string literal, preserving nulls."""
    return F.nullif(F.btrim(F.to_json(F.array(text)), F.lit("[]")), F.lit("null"))


def quote_name(name: Column) -> Column:
    """Equivalent to `quote_string`, but faster for text that rarely needs escaping."""
    unescaped = F.concat(F.lit('"'), name, F.lit('"'))
    return F.when(name.rlike(r'["\\\x00-\x1f]'), quote_string(name)).otherwise(
        unescaped
    )


def member(name: str, value: Column) -> Column:
    """Format `"name": value` from a JSON-encoded value, or return null if the value is null."""
    return F.concat(F.lit(f'"{name}": '), value)
