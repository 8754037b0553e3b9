"""Attributes read out of the free-text deed description: floor, unit, property type, block, areas.

Small Python functions find the phrases in the long text, batch by batch; native column
expressions read labels and numbers out of the phrases.
Word lists are module constants and can be replaced by callers through the keyword arguments.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.areas import AREA_COLUMNS, area_phrases, area_text, phrase_to_sqm
from deedflow.functions.text import (
    ascii_digits, collapse_ws, first_match, per_text, regex_or, single_spaced, strip_chars, strip_ws,
)

# Marathi floor words searched in descriptions, in the order they are tried at one position.
FLOOR_WORDS = ["मजल्यावर", "मजला", "मजल्या", "माळा", "माला", "फ्लोअर", "मजाल्या", "मजलया"]
# Characters of context required before a floor word (and taken after माळा).
FLOOR_CONTEXT = 15

# Words that introduce a unit number; four of them only count with a trailing space.
UNIT_WORDS = ["सदनिका ", "अपार्टमेंट ", "अपार्टमेन्ट ", "फ्लॅट", "दुकाम", "ऑॅफीस", "ऑफीस", "ऑफिस",
              "युनिट ", "शॉप", "प्रिमायसेस", "दुकान", "रूम", "रुम"]

# Property classes and their description keywords, checked in this order.
PROPERTY_TYPE_RULES: list[tuple[str, list[str]]] = [
    ("Apartment", ["अपार्टमेंट", "अपार्टमेन्ट"]),
    ("Row_House", ["रो हाऊस", "रो हाउस"]),
    ("Bunglow", ["बंगलो", "बंगला"]),
    ("Warehouse", ["गोडाऊन"]),
    ("Industrial", ["इंडस्ट्रियल"]),
    ("Office", ["ऑफीस", "ऑॅफीस", "ऑफिस"]),
    ("Shop", ["गाळा", "गाला", "गाळे", "शॉप", "दुकान"]),
    ("Commercial", ["कमर्शियल", "कमर्शिअल"]),
    ("Flat", ["सदनिका", "सदनीका", "सदनिक", "फ्लॅट", "फ़लॅट", "फलॅट", "फ्लेट", "फ्लैट"]),
]
# "Unit" words: Flat when a floor is known, else Unit.
UNIT_TYPE_WORDS = ["युनिट", "यूनिट", "युनीट"]
CHAWL_WORDS = ["चाळ"]
ROOM_WORDS = ["रूम", "रुम"]

# Marker of the block (wing) text in a description.
BLOCK_MARKER = "ब्लॉक नं"


def floor_phrase(text: Column, words: list[str] | None = None, context: int = FLOOR_CONTEXT) -> Column:
    """The raw floor phrase: ``context`` characters before the leftmost floor word, plus the word.

    Quotes are removed and white space runs collapsed first.  When that phrase holds माळा, the
    first माळा of the text with the ``context`` characters after it is taken instead.
    """
    floor_word = re.compile(regex_or(words or FLOOR_WORDS))

    def find(text: str) -> str | None:
        text = single_spaced(text.replace("'", "").replace('"', ""))
        word = floor_word.search(text, context)
        phrase = word and text[word.start() - context : word.end()]
        if phrase and "माळा" in phrase:
            start = text.index("माळा")
            end = start + len("माळा") + context
            return text[start:end] if end <= len(text) else None
        return phrase

    return per_text(find)(text)


def floor_label(phrase: Column) -> Column:
    """Reduce a raw floor phrase to a short label by the first applicable rule."""
    p = collapse_ws(phrase)
    # (1) "माळा नं: <token>"
    numbered = F.when(F.regexp_like(p, F.lit("माळा नं: [^ ]+")),
                      strip_chars(F.regexp_extract(p, "माळा नं: ([^ ]+)", 1), ","))
    # (2) "<n> वा मजला": drop ordinal suffixes, keep the last two tokens
    t = p
    for suffix in (" वा", " था", " रा", " ला"):
        t = F.replace(t, F.lit(suffix), F.lit(""))
    t = F.trim(F.replace(t, F.lit(","), F.lit(" ")))
    storey = strip_chars(F.substring_index(t, " ", -2), ",")
    # (3) "<token> फ्लोअर" with फ्लोअर a whole token
    parts = F.split(p, " ", -1)
    idx = F.array_position(parts, "फ्लोअर")
    english = (F.when(idx == 0, F.lit(None))
               .when(idx == 1, F.when(F.size(parts) == 1, F.lit("फ्लोअर")).otherwise(F.lit("")))
               .otherwise(F.concat_ws(" ", F.element_at(parts, (idx - 1).cast("int")), F.lit("फ्लोअर"))))
    # (4) the comma segment holding "लेवल"
    level = F.element_at(F.filter(F.split(p, ",", -1), lambda s: s.contains("लेवल")), 1)
    return (F.when(p.isNull(), F.lit(None))
            .when(p.contains("माळा नं"), numbered)
            .when(p.contains("मजला") | p.contains("मजल्या"), storey)
            .when(p.contains("फ्लोअर"), english)
            .when(p.contains("लेवल"), strip_chars(level, ","))
            .otherwise(p))


def unit_phrase(text: Column, words: list[str] | None = None) -> Column:
    """From the leftmost unit word to the end of the first ASCII digit run after it."""
    unit_word, digits = re.compile(regex_or(words or UNIT_WORDS)), re.compile("[0-9]+")

    def find(text: str) -> str | None:
        text = single_spaced(text)
        word = unit_word.search(text)
        number = word and digits.search(text, word.end())
        return number and text[word.start() : number.end()]

    return per_text(find)(text)


def unit_number(phrase: Column) -> Column:
    """First digit run (any script) before the phrase's first comma, as a bigint."""
    head = F.substring_index(phrase, ",", 1)
    return ascii_digits(F.regexp_substr(head, F.lit(r"\p{Nd}+"))).try_cast("bigint")


def _property_class(text: str) -> str | None:
    """The first property class that has a keyword in ``text``."""
    for name, words in [*PROPERTY_TYPE_RULES, ("Unit", UNIT_TYPE_WORDS), ("Chawl", CHAWL_WORDS), ("Room", ROOM_WORDS)]:
        for word in words:
            if word in text:
                return name
    return None


def property_type(named: Column, floor_no: Column) -> Column:
    """Property class of a description whose keywords name the class ``named``: a unit with a floor is a flat."""
    has_floor = F.coalesce(strip_ws(floor_no) != "", F.lit(False))
    return F.when((named == "Unit") & has_floor, F.lit("Flat")).otherwise(named)


def unit_label(ptype: Column, number: Column) -> Column:
    """``<type> no. <n>``, the bare number without a type, null without a number."""
    n = number.cast("string")
    return F.when(number.isNull(), F.lit(None)).when(ptype.isNull(), n).otherwise(F.concat(ptype, F.lit(" no. "), n))


def block_text(text: Column, marker: str = BLOCK_MARKER) -> Column:
    """Text after the first block marker and its colons/spaces, up to a comma or line break."""
    raw = first_match(text, rf"{marker}[:\p{{Zs}}\t]*([^,\r\n]*)", 1)
    v = strip_ws(raw)
    return F.when(v != "", v)


def pincode(text: Column) -> Column:
    """First free-standing run of exactly six digits (any script), as a bigint."""
    run = F.regexp_substr(text, F.lit(r"(?<!\p{Nd})\p{Nd}{6}(?!\p{Nd})"))
    return ascii_digits(run).try_cast("bigint")


# ---------------------------------------------------------------------------------------------
# DataFrame steps


def add_floor_unit_type(deeds: DataFrame, text_col: str = "propertydescription") -> DataFrame:
    """Add ``floor_no`` (label), ``unit_number``, ``unit_no`` and ``property_type``."""
    t = F.col(text_col)
    out = deeds.withColumns({
        "floor_phrase": floor_phrase(t),
        "unit_phrase": unit_phrase(t),
        "_named": per_text(_property_class)(t),
    })
    out = out.withColumns({
        "floor_no": floor_label(F.col("floor_phrase")),
        "unit_number": unit_number(F.col("unit_phrase")),
    })
    out = out.withColumn("property_type", property_type(F.col("_named"), F.col("floor_no"))).drop("_named")
    return out.withColumn("unit_no", unit_label(F.col("property_type"), F.col("unit_number")))


def add_area_texts(deeds: DataFrame, text_col: str = "propertydescription") -> DataFrame:
    """Add the six area phrases and, for each, its square-metre value ``<area>_sqmt``."""
    out = deeds.withColumn("_areas", area_phrases(area_text(F.col(text_col))))
    out = out.withColumns({k: F.col("_areas")[k] for k in AREA_COLUMNS}).drop("_areas")
    return out.withColumns({f"{k}_sqmt": phrase_to_sqm(F.col(k)) for k in AREA_COLUMNS})


def add_block(deeds: DataFrame, text_col: str = "propertydescription") -> DataFrame:
    return deeds.withColumn("block_no", block_text(F.col(text_col)))
