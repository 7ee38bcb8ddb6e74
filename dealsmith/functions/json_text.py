"""Strict checks of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Spark's parser also takes texts in single quotes and numbers such as NaN unless told not to.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_end(text: Column, end: Column, kind: str) -> Column:
    """A text and an end mark parsed as the two elements of an array, null if they are not that.

    Spark's parser stops after the first value, so text behind it would pass unseen.  As the first of
    two elements the value has to end where the text does.  The mark holds the text's own hash, so that
    no text can hold the end of the array itself.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), f"array<{kind}>", STRICT)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else; false for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    mark = F.xxhash64(text).cast("string")
    whole = _once(_with_end(text, mark, "string"), lambda both: (F.size(both) == 2) & (both[1] == mark))
    return F.coalesce(trimmed.startswith("{") & whole, F.lit(False))


def json_object_fields(text: Column) -> Column:
    """The fields of a text that is one JSON object and nothing else, as a map to text; else null."""
    mark = F.xxhash64(text).cast("string")
    end = F.concat(F.lit('{"end":"'), mark, F.lit('"}'))
    return _once(_with_end(text, end, "map<string,string>"), lambda both: F.when((F.size(both) == 2) & (both[1]["end"] == mark), both[0]))
