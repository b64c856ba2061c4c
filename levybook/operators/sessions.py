"""Sessionization: grouping consecutive events that are at most an inactivity gap apart.

A session is a row with its keys, ``first_time``, ``last_time``, ``events`` and ``total``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, lit, when

from levybook.functions.dates import day_of, seconds_between
from levybook.functions.money import total


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, amount_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions. ``gap`` must be a positive whole number of seconds.

    Events in the same time bucket of width ``gap`` always share a session. They are pre-aggregated
    by bucket, so a key's window holds one row per bucket regardless of its event count.
    """
    day = day_of(time_col)
    bucket = floor(
        seconds_between(day.cast("timestamp_ntz"), col(time_col)) / gap.total_seconds()
    )
    partial_sessions = df.groupBy(*keys, day.alias("_day"), bucket.alias("_cell")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        count("*").alias("events"),
        total(amount_col).alias("total"),
    )
    return merge_sessions(partial_sessions, keys, gap)


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's partial sessions that are at most ``gap`` apart. They must not overlap."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    within_gap = col("first_time") <= lag("last_time").over(window) + lit(gap)
    return (
        partial_sessions.withColumn("_opens", when(within_gap, 0).otherwise(1))
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
            total("total").alias("total"),
        )
        .drop("_session")
    )
