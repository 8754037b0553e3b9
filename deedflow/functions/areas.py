"""Area phrases in deed descriptions and their conversion to square metres.

Descriptions state areas as a keyword (carpet, built-up, ...) near a number and a unit, in
Marathi or English, with Indian digit grouping, Devanagari digits and stray spaces or dots.
Extraction returns ``"<number> <unit>"``; conversion turns such text into square metres.  Both are
Python functions over Arrow batches.  Reviewers' area texts are read by native expressions.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.text import TO_ASCII_DIGITS, ascii_digits, col, per_text, single_spaced

SQFT_PER_SQM = 10.764

# Digits with commas between them, and decimals.
NUMBER = r"(\d+(?:,\d+)*(?:\.\d+)?)"

# Area units: the words for "square", then the unit, and the square metres in one of it.
SQUARE_WORDS = {"marathi": ["चौरस", "चौ", "वर्ग"], "english": ["square", "sq"]}
UNIT_WORDS = [
    ("marathi", ["मीटर", "मी"], 1.0),
    ("english", ["meter", "metre", "mtr", "m"], 1.0),
    ("marathi", ["फूट", "फुट", "फू", "फु"], 1 / SQFT_PER_SQM),
    ("english", ["feet", "ft"], 1 / SQFT_PER_SQM),
]

# Words that name each kind of area.
AREA_WORDS: dict[str, list[str]] = {
    "carpet_area": ["कार्पेट", "कारपेट", "चटई"],
    "buildup_area": ["बिल्ट अप", "बांधीव"],
    "saleable_area": ["सेलेबल", "सेलएबल", "saleable"],
    "terrace_area": ["टेरेस", "टेरस", "terrace"],
    "balcony_area": ["बाल्कनी", "बालकनी", "balcony"],
    "other_area": ["एरिया", "क्षेत्र", "area"],
}
AREA_COLUMNS = list(AREA_WORDS)
# Stands in for a foot unit after a number.
FOOT_NOTE = "रेरा कार्पेट"


def _any(words: list[str]) -> str:
    """One of the words; a space in a word may be missing or be dots and hyphens."""
    return "(?:" + "|".join(w.replace(" ", "[ .-]*") for w in words) + ")"


def unit_pattern(*factors: float) -> str:
    """The units worth one of ``factors``; Marathi ones may stand without "square"."""
    return "(?:" + "|".join(f"(?:{_any(SQUARE_WORDS[tongue])}[ .]*){'?' if tongue == 'marathi' else ''}{_any(words)}"
                            for tongue, words, factor in UNIT_WORDS if factor in factors) + ")"


UNIT = unit_pattern(1.0, 1 / SQFT_PER_SQM)
_PLAIN_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"


# Four control characters that Python takes for white space, and all other white space.
_SEPARATOR, _GAP = re.compile(r"[\x1c-\x1f]"), re.compile(r"[^\S\x1c-\x1f]+")
# Every name of a kind starts with one of these.
_STARTS = {kind: [w.split(" ")[0] for w in words] for kind, words in AREA_WORDS.items()}
_AFTER_NAME = {kind: re.compile(rf"{_any(words)}[^\d]{{0,20}}{NUMBER} ?({UNIT})") for kind, words in AREA_WORDS.items()}
_BEFORE_NAME = {kind: re.compile(rf"{NUMBER} ?{UNIT}[^\d]{{0,20}}{_any(words)}") for kind, words in AREA_WORDS.items()}
_AREA = re.compile(rf"{NUMBER} ?({UNIT})")


def _searchable(text: str) -> str:
    text = text.lower()
    return _GAP.sub(" ", text) if not text.isprintable() and _SEPARATOR.search(text) else single_spaced(text)


def area_text(text: Column | str) -> Column:
    """The text areas are searched in: lower-cased, every white space run made one space."""
    return per_text(_searchable)(text)


def _find_area(text: str, kind: str) -> str | None:
    """``"<number> <unit>"`` for one kind of area: its name first, else number and unit first."""
    named = [at for start in _STARTS[kind] if (at := text.find(start)) >= 0]
    if not named:
        return None
    found = _AFTER_NAME[kind].search(text, min(named))
    if not found:
        before = _BEFORE_NAME[kind].search(text)
        found = before and _AREA.match(before[0])
    return found and f"{found[1].translate(TO_ASCII_DIGITS)} {re.sub(r' ?[.] ?', '.', found[2].strip(' '))}"


def _find_areas(text: str) -> list[str | None]:
    named = [_find_area(text, kind) for kind in AREA_COLUMNS[:-1]]
    return [*named, None if any(named) else _find_area(text, AREA_COLUMNS[-1])]


@F.pandas_udf(T.StructType([T.StructField(kind, T.StringType()) for kind in AREA_COLUMNS]))
def area_phrases(texts: pd.Series) -> pd.DataFrame:
    """The six area phrases of an :func:`area_text`; the generic one only when the five named ones miss."""
    missing = [None] * len(AREA_COLUMNS)
    return pd.DataFrame([_find_areas(t) if isinstance(t, str) else missing for t in texts], columns=AREA_COLUMNS, dtype=object)


_METRES = re.compile(rf"(?i){_PLAIN_NUMBER} *{unit_pattern(1.0)}")
_FEET = re.compile(rf"(?i){_PLAIN_NUMBER} *(?:{unit_pattern(1 / SQFT_PER_SQM)}|{FOOT_NOTE})")
_SPLIT_DECIMAL = re.compile(rf"([0-9])\.{_GAP.pattern}([0-9])")


def _square_metres(phrase: str) -> float | None:
    plain = _SPLIT_DECIMAL.sub(r"\1.\2", phrase.replace(",", "").translate(TO_ASCII_DIGITS))
    if metres := _METRES.search(plain):
        return float(metres[1])
    feet = _FEET.search(plain)
    return float(feet[1]) / SQFT_PER_SQM if feet else None


def phrase_to_sqm(phrase: Column | str) -> Column:
    """Square metres of an area phrase: a number before a metre unit, else before a foot unit / 10.764."""
    return per_text(_square_metres, "double")(phrase)


def round2(x: Column) -> Column:
    """Round to 2 decimals, halves to even on the binary value (as NumPy does)."""
    return F.rint(x * 100) / 100


# Land-area units in reviewer text and their factor to square metres, tried in this order.
LAND_UNITS: list[tuple[str, float]] = [
    ("आर.चौ.मीटर", 1.0),
    ("चौ.मीटर", 1.0),
    ("चौ.मी", 1.0),
    ("चौ.फूट", 1.0 / SQFT_PER_SQM),
    ("हेक्टर . आर", 10000.0),
]


def first_number(text: Column | str) -> Column:
    """The text as a number, else the first number in it; a sign counts only at the start.

    Digits may be of any script, and commas between digits are left out.
    """
    plain = F.regexp_replace(ascii_digits(col(text)), "(?<=[0-9]),(?=[0-9])", "")
    whole = F.when(F.regexp_like(plain, F.lit(r"^\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)[eE][-+]?[0-9]+\s*$")), F.trim(plain).try_cast("double"))
    return F.coalesce(whole, F.regexp_substr(plain, F.lit(r"(?:^\s*[-+])?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)")).try_cast("double"))


def land_area_to_sqm(text: Column | str) -> Column:
    """Reviewer area text to square metres, rounded to 2.

    The first listed unit found decides the factor and the number is the text before it; text
    without a unit is read as square metres (its first number when it holds several).
    """
    t = ascii_digits(col(text))
    unit_positions = [(F.locate(u, t), factor, u) for u, factor in LAND_UNITS]
    result = None
    for pos, factor, unit in reversed(unit_positions):
        branch = first_number(F.substring_index(t, unit, 1)) * F.lit(factor)
        result = F.when(pos > 0, branch) if result is None else F.when(pos > 0, branch).otherwise(result)
    plain = first_number(t)
    chosen = F.when(F.greatest(*[p for p, _, _ in unit_positions]) > 0, result).otherwise(plain)
    return round2(chosen)
