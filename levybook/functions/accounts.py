"""Column functions for account numbers, unit codes and bank verification numbers (BVNs)."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, substring

from levybook.rules import AccountPatterns


def matches_account_patterns(account_col: str, patterns: AccountPatterns) -> Column:
    """Check whether an account number has a currency prefix and one of that currency's suffixes."""
    column = col(account_col)
    conditions = [
        column.startswith(currency)
        & column.rlike(rf"(?:{'|'.join(map(re.escape, suffixes))})\z")
        for currency, suffixes in patterns.items()
        if suffixes
    ]
    return reduce(operator.or_, conditions) if conditions else lit(False)


def extract_branch_code(unit_code_col: str) -> Column:
    """Extract characters 7 to 10 of an organisation unit code: fewer if short, null if none."""
    return nullif(substring(unit_code_col, 7, 4), lit(""))


def is_null_literal(text_col: str) -> Column:
    """Check for the string NULL (case-insensitive), a placeholder typed into mandatory fields."""
    return col(text_col).rlike(r"(?i)\Anull\z")


def has_bvn_format(bvn_col: str) -> Column:
    """Check whether a BVN is exactly eleven ASCII digits; false for null."""
    return coalesce(col(bvn_col).rlike(r"\A[0-9]{11}\z"), lit(False))


def is_valid_bvn(bvn_col: str) -> Column:
    """Check whether a BVN is well formed and not the all-zero placeholder."""
    return has_bvn_format(bvn_col) & (col(bvn_col) != "0" * 11)
