"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One pair of braces around all else; without single quotes and control characters, which
# not every parser of Spark's takes for errors.
FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}'\x00-\x1f]*\}[ \t\r\n]*\z"


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's parser stops where the value is complete and ignores what follows.  Inside
    brackets a text that goes on after a closing brace is an error or a second element,
    and inside braces so is one that closes a bracket; a text that passes both is whole.
    Most texts have one pair of braces, around everything: for them one parse is enough.
    """
    flat = text.rlike(FLAT_OBJECT)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    fields = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = text.rlike(r"^\s*\{") & (F.size(elements) == 1) & (F.size(fields) == 1)
    return F.coalesce(F.when(flat, F.json_object_keys(text).isNotNull()).otherwise(whole), F.lit(False))
