"""Parsing of display dates whose format varies by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_SHORT_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# (shape of the whole string, rewrite before parsing, Spark datetime pattern).
# Each shape is checked first, so a pattern never reads more than it should.
DATE_FORMATS: list[tuple[str, str | None, str]] = [
    (rf"^({_FULL_MONTHS}) (\d{{1,2}})(?:st|nd|rd|th)?, (\d{{4}})$", "$1 $2, $3", "MMMM d, yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", None, "M/d/yyyy"),
    (rf"^({_SHORT_MONTHS}) \d{{1,2}}, \d{{4}}$", None, "MMM d, yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", None, "yyyy-MM-dd"),
]


def parse_mixed_date(text: Column | str) -> Column:
    """The date a display string denotes under the first matching format, else null.

    'June 30th, 2024', '6/2/2024', 'Jul 1, 2024' and '2024-07-01' parse;
    empty strings, 'unknown' and impossible days give null.
    """
    c = F.col(text) if isinstance(text, str) else text
    attempts = []
    for shape, rewrite, pattern in DATE_FORMATS:
        value = F.regexp_replace(c, shape, rewrite) if rewrite else c
        parsed = F.call_function("try_to_date", value, F.lit(pattern))
        attempts.append(F.when(c.rlike(shape), parsed))
    return F.coalesce(*attempts)
