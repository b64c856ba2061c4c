"""Levies collected by card and web merchants and settled in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when
from pyspark.sql.types import DecimalType

from levybook.functions.money import CREDIT, total
from levybook.functions.narratives import extract_date_at_position, merchant_category
from levybook.operators.joins import filter_by_keys
from levybook.sources.bank import Bank
from levybook.sources.schemas import LEG_KEY

# A settled amount is not necessarily an exact multiple of the levy.
FRACTIONAL_COUNT = DecimalType(32, 6)


def get_merchant_credits(bank: Bank) -> DataFrame:
    """Return the posted settlement credits on the merchant account, with their ``category``."""
    rules = bank.rules
    merchant_accounts = bank.core_accounts.where(
        col("foracid") == rules.merchant_account
    )
    settlements = bank.posted_legs.where(CREDIT).where(
        (col("tran_sub_type") == rules.merchant_sub_type)
        & (col("tran_date") >= rules.merchant_since)
    )
    return (
        filter_by_keys(settlements, merchant_accounts, "acid")
        .withColumn("category", merchant_category("tran_particular", rules))
        .where("category IS NOT NULL")
    )


def aggregate_merchant_totals(bank: Bank, run_dates: DataFrame) -> DataFrame:
    """Sum settlements per channel and ``tran_date`` in ``run_dates``; null if there are none."""
    rules = bank.rules
    channels = lit([channel.category for channel in rules.merchant_channels])
    date_channel_grid = run_dates.withColumn("category", explode(channels))
    grouped_credits = get_merchant_credits(bank).groupBy("tran_date", "category")
    volumes = grouped_credits.agg(total("tran_amt").alias("volume_txn"))
    return date_channel_grid.join(volumes, ["tran_date", "category"], "left").select(
        "category",
        (col("volume_txn") / rules.levy).cast(FRACTIONAL_COUNT).alias("count_txn"),
        "volume_txn",
        col("tran_date").alias("week_date"),
    )


def parse_settlement_dates(bank: Bank) -> DataFrame:
    """Parse each merchant credit's settlement date at its channel's fixed narrative position."""
    date_exprs = (
        when(
            col("category") == channel.category,
            extract_date_at_position("tran_particular", channel.day_position),
        )
        for channel in bank.rules.merchant_channels
    )
    credits = get_merchant_credits(bank).select(
        *LEG_KEY, "category", "tran_amt", "tran_particular"
    )
    return credits.withColumn("settlement_date", coalesce(*date_exprs))
