"""Strict parsing of whole files as single JSON values."""

import json

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Long texts are valid JSON; the parser's own limit of 20 million characters isn't.
_PARSER = {"maxStringLen": str(2**31 - 1)}
_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def accept_duplicate_keys(spark: SparkSession) -> None:
    """Let variants keep the last value of a repeated key, as JSON readers commonly do."""
    spark.conf.set(_DUPLICATE_KEYS, "true")


def parse_single_json(text: Column) -> tuple[Column, Column]:
    """Return ``(is_json, parsed)`` for a file's text.

    ``is_json`` is true when the text is valid UTF-8 holding exactly one complete
    JSON value with optional surrounding white space; ``parsed`` is a variant that
    holds this value at ``$[0]``, where its parts can be read without copying the
    whole. The text is wrapped as ``[text,"<mark>"]`` and
    parsed once: the wrapped array must hold exactly the value and the mark, so
    trailing text or a second value is noticed. The mark is the text's own digest,
    which no text can contain on purpose.
    """
    mark = F.md5(text.cast("binary"))
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "variant", _PARSER)
    complete = (F.try_variant_get(wrapped, "$[1]", "string") == mark) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    ok = F.is_valid_utf8(text) & F.coalesce(complete, F.lit(False))
    return ok, wrapped


def top_level_type(text: Column, is_json: Column) -> Column:
    """JSON type name of a valid JSON text, read from its first non-blank character."""
    first = F.left(F.ltrim(text, F.lit(" \t\n\r")), F.lit(1))
    kind = (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )
    return F.when(is_json, kind)


class _Digits(str):
    """A number as the text spells it."""


def written_numbers(text: Column, *keys: str) -> Column:
    """The numbers under ``keys`` in each record of a JSON text, spelt as in the text; NULL for records without one.

    A variant keeps a number's value but not its spelling: 12.50 comes back as
    12.5 and 1e3 as 1000.0. This parses a text again, so give it only the texts
    in which a number follows the last key; a NULL text gives NULL.
    """
    def number(record: object) -> str | None:
        for key in keys:
            record = record.get(key) if isinstance(record, dict) else None
        return str(record) if isinstance(record, _Digits) else None

    @F.arrow_udf("array<string>")
    def spelt(texts: pa.Array) -> pa.Array:
        found = []
        for one in texts.to_pylist():
            try:
                value = None if one is None else json.loads(one, parse_float=_Digits, parse_int=_Digits)
            except ValueError:  # such files are rejected anyway
                value = None
            found.append(None if one is None else [number(record) for record in (value if isinstance(value, list) else [value])])
        return pa.array(found, pa.list_(pa.string()))

    return spelt(F.when(text.rlike(f'"{keys[-1]}"[ \\t\\n\\r]*:[ \\t\\n\\r]*[-0-9]'), text))
