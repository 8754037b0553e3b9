"""Text column expressions that behave like Python's string methods on Unicode input.

Spark's ``initcap``, ``trim`` and ``\\d`` are ASCII- or space-oriented; deed text is Marathi with
Latin fragments, Devanagari digits and no-break spaces.  Keys and phrases are handled by native
expressions.  Whole descriptions are searched by small Python functions over Arrow batches
(:func:`per_text`), as Spark's regular expressions take ten times as long for a long Marathi text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: Unicode White_Space plus the ASCII separators 0x1C-0x1F.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_WS_CHARS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
# Letters that have case (upper, lower or title case), as Python's str.title() sees them.
CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Most characters of a deed are of Indian scripts, which have no case; a plain range tells them apart fastest.
_MAY_BE_CASED = r"[A-Za-z]|[^\x00-\x7F\x{900}-\x{DFF}]"
# Latin words apart from each other, as in most names; ``initcap`` gives their title case as a whole.
_PLAIN_WORDS = r"^[A-Za-z ]*[0-9 ]*\z"
_TITLE_SPLIT = rf"(?={_MAY_BE_CASED})(?={CASED})(?<!{CASED})|(?<={_MAY_BE_CASED})(?<={CASED})(?!{CASED})"

# The decimal digits of every script but ASCII, each mapped to its value.
_OTHER_DIGITS = "".join(c for c in map(chr, range(0x80, 0x110000)) if c.isdecimal())
_ASCII_DIGITS = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)
TO_ASCII_DIGITS = str.maketrans(_OTHER_DIGITS, _ASCII_DIGITS)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_text(find: Callable[[str], object], returns: str = "string") -> Callable[[Column | str], Column]:
    """A column function that gives ``find`` of each text; a null text gives null."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([find(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return F.pandas_udf(run, returns)


def single_spaced(text: str) -> str:
    """``text`` with each run of white space as one space."""
    # The space is the only printable white space.
    if text.isprintable() and "  " not in text:
        return text
    return " ".join(f"|{text}|".split())[1:-1]


def title_case(c: Column | str) -> Column:
    """Python ``str.title()``: a cased letter is upper-cased after a non-cased character, else lower-cased.

    Other text than plain words is split where cased letters start and end.  ``initcap`` capitalises
    each run of them; the pieces between, most of a Marathi text, stay as they are.
    """
    c = col(c)
    pieces = F.array_join(F.transform(F.split(c, _TITLE_SPLIT), lambda p: F.when(F.regexp_like(p, F.lit(f"^{CASED}")), F.initcap(p)).otherwise(p)), "")
    return F.when(F.regexp_like(c, F.lit(_PLAIN_WORDS)), F.initcap(c)).otherwise(pieces)


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of white space (Unicode, no-break space included) by one space."""
    return F.regexp_replace(col(c), f"{WS}+", " ")


def strip_ws(c: Column | str) -> Column:
    """Python ``str.strip()``: remove leading and trailing white space of any kind."""
    return F.btrim(col(c), F.lit(_WS_CHARS))


def blank_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(c != "", c)


def ascii_digits(c: Column | str) -> Column:
    """Map decimal digits of Indian and Arabic scripts to ASCII digits."""
    return F.translate(col(c), _OTHER_DIGITS, _ASCII_DIGITS)


def first_digit_run(c: Column | str) -> Column:
    """The first run of decimal digits of any script, as a bigint; null if none."""
    run = F.regexp_substr(col(c), F.lit(r"\p{Nd}+"))
    return ascii_digits(run).try_cast("bigint")


def normalise_key(c: Column | str) -> Column:
    """Title-case and strip; empty text and the text ``Nan`` become null."""
    v = strip_ws(title_case(c))
    return F.when((v != "") & (v != "Nan"), v)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Python ``str.strip(chars)`` for a set of literal characters."""
    cls = "".join("\\" + ch if ch in "\\^]-[" else ch for ch in chars)
    return F.regexp_replace(col(c), f"^[{cls}]+|[{cls}]+$", "")


def regex_or(words: list[str]) -> str:
    """An alternation that matches any of ``words`` literally, in the given order."""
    return "(?:" + "|".join(_quote(w) for w in words) + ")"


def _quote(word: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-/" else ch for ch in word)


def first_match(c: Column | str, pattern: str, group: int = 0) -> Column:
    """Group ``group`` of the leftmost match of ``pattern``; null when nothing matches."""
    c = col(c)
    return F.when(F.regexp_like(c, F.lit(pattern)), F.regexp_extract(c, pattern, group))


def first_integer(c: Column | str) -> Column:
    """The first run of decimal digits of any script as a bigint."""
    return ascii_digits(F.regexp_substr(col(c), F.lit(r"\p{Nd}+"))).try_cast("bigint")
