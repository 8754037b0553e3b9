"""Date column expressions for the two text-typed deed dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.functions.text import col

# A spreadsheet date cell arrives as ISO text; anything else was typed as text.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def render_date_cell(c: Column | str, month_first: bool) -> Column:
    """Render an ISO date cell as ``MM/dd/yyyy`` (month first) or ``dd/MM/yyyy``; other text unchanged."""
    c = col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    fmt = "MM/dd/yyyy" if month_first else "dd/MM/yyyy"
    return F.when(F.regexp_like(c, F.lit(_ISO_DATE)) & parsed.isNotNull(), F.date_format(parsed, fmt)).otherwise(c)


def parse_day_first(c: Column | str) -> Column:
    """Read ``d/M/yyyy`` text (one or two digit day and month), dropping a trailing time; else null."""
    c = col(c)
    day_part = F.regexp_replace(F.trim(c), r"\s+\d{1,2}:\d{2}(:\d{2})?(\.\d+)?(\s*[aApP]\.?[mM]\.?)?$", "")
    shaped = F.regexp_like(day_part, F.lit(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"))
    return F.when(shaped, F.try_to_date(day_part, "d/M/yyyy"))


def quarter_label(d: Column | str) -> Column:
    """``Q<n>-<year>`` of a date; null for a null date."""
    d = col(d)
    return F.when(d.isNotNull(), F.format_string("Q%d-%d", F.quarter(d), F.year(d)))
