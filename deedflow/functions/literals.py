"""Decoding of nested Python-literal text held in registry cells.

Registry cells hold text such as ``{'a': "[{'2 bhk': [48.25, '64.96']}]"}``: Python syntax, not
JSON, sometimes with doubled single quotes or ``None``.  Spark's JSON reader accepts single quotes
and returns a nested value as its text under a ``string`` value type, so each layer is decoded
by one ``from_json`` call with a declared schema.  No cell text is ever evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.functions.text import col

STRING_MAP = "map<string,string>"
LIST_OF_STRING_MAPS = "array<map<string,string>>"
STRING_LIST = "array<string>"
LIST_OF_NESTED_MAPS = "array<map<string,map<string,string>>>"
LIST_OF_INVENTORY = "array<map<string,map<string,array<double>>>>"


def python_literal_as_json(c: Column | str) -> Column:
    """Make Python-literal text readable by the JSON reader: ``''`` becomes ``'`` ``None`` null, and numeric keys are quoted."""
    t = F.regexp_replace(col(c), "''", "'")
    t = F.regexp_replace(t, r"\bNone\b", "null")
    return F.regexp_replace(t, r"([{,]\s*)([0-9]+(?:\.[0-9]+)?)(?=\s*:)", "$1'$2'")


def decode(c: Column | str, schema: str) -> Column:
    """Decode one layer of literal text with a declared schema; undecodable text gives null."""
    return F.from_json(col(c), schema)


def repair_number(c: Column | str) -> Column:
    """A listed area as a number, with repeated dots read as one and dots at the end left out: ``45..5`` is 45.5, ``45..`` is 45."""
    single = F.regexp_replace(F.trim(col(c)), r"\.+", ".")
    return F.rtrim(single, F.lit(".")).try_cast("double")
