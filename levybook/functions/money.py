"""Monetary aggregates and debit/credit predicates for ledger legs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

CREDIT = "part_tran_type = 'C'"
DEBIT = "part_tran_type = 'D'"
DEBIT_OR_CREDIT = "part_tran_type IN ('C', 'D')"


def total(amount_col: Column | str) -> Column:
    """Sum amounts as an exact decimal; null if there are no non-null values."""
    return F.sum(amount_col).cast(TOTAL)


def sum_or_zero(amount_col: Column | str) -> Column:
    """Sum amounts as an exact decimal; zero if there are no non-null values."""
    return coalesce(F.sum(amount_col), lit(0)).cast(TOTAL)


def sum_side_amount(side: str) -> Column:
    """Sum ``tran_amt`` over the legs on one side, `DEBIT` or `CREDIT`."""
    return sum_or_zero(when(expr(side), col("tran_amt")))


def count_side_legs(side: str) -> Column:
    """Count the legs on one side, `DEBIT` or `CREDIT`."""
    return count_if(expr(side))
