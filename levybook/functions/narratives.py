"""Parse merchant settlement details from manually entered ledger narratives."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lpad,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from levybook.functions.dates import date_or_null
from levybook.rules import Rules

LENIENT_DATE_PATTERN = (
    r"(?<![0-9])([0-9]{1,2})[-/]+([0-9]{1,2})[-/]+([0-9]{3,4})(?![0-9])"
)


def merchant_category(narrative_col: str, rules: Rules) -> Column:
    """Map a narrative to a merchant category by case-sensitive prefix; null if none matches."""
    text = col(narrative_col)
    return coalesce(
        *(
            when(text.startswith(channel.prefix), channel.category)
            for channel in rules.merchant_channels
        )
    )


def extract_date_at_position(narrative_col: str, day_position: int) -> Column:
    """Extract the day-month-year date at a fixed position in a narrative, or null.

    Two common typos are corrected first: stray slashes, and 2019 typed as 019. Each field is parsed
    from its start, so extra characters before the next hyphen are ignored.
    """
    text = regexp_replace(translate(narrative_col, "/", ""), "-019", "-2019")
    prefix_pattern = rf"\A[^-]{{{day_position - 1}}}"
    pattern = prefix_pattern + r"([0-9]{2}|[0-9](?=-))[^-]*-([0-9]{2})[^-]*-([0-9]{4})"
    day, month, year = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    return date_or_null(year, month, day)


def extract_first_date(narrative_col: str) -> Column:
    """Parse the first day-month-year match in a narrative as a date; null if missing or invalid.

    Day and month may have one digit, and any run of hyphens and slashes is a separator. A
    three-digit year is assumed to be missing its leading 2.
    """
    day, month, year = (
        regexp_extract(narrative_col, LENIENT_DATE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return date_or_null(lpad(year, 4, "2"), month, day)
