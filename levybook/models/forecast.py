"""Forecast daily collections by state."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    weekday,
    when,
)

# Weight of the overall daily mean when it is blended with the weekday median.
MEAN_SHARE = 0.05

# Lower bound on a day's time-decayed weight.
MIN_WEIGHT = 1e-6


def forecast_collections(
    daily_counts: DataFrame,
    as_of_date: date,
    horizon_days: int = 7,
    half_life_days: float = 14,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per state for the ``horizon_days`` after ``as_of_date``.

    ``daily_counts`` holds ``collections`` per ``state`` and ``coll_day``. All days through
    ``as_of_date`` are used, with weights that halve every ``half_life_days``. Per-state counts are
    too noisy to show weekly seasonality, so the bank-wide total is forecast and then allocated by
    each state's share. The forecast is mostly the weighted median for the weekday, which is robust
    to one-off spikes such as month end. Weekdays with no history fall back to the overall mean.
    """
    day = col("coll_day")
    age = datediff(lit(as_of_date), day)
    weight = greatest(F.pow(0.5, age / half_life_days), lit(MIN_WEIGHT)).cast(
        "decimal(9,8)"
    )
    history = daily_counts.where(day <= as_of_date)
    daily_totals = (
        history.agg(sequence(F.min(day), lit(as_of_date)).alias("days"))
        .selectExpr("explode(days) AS coll_day")
        .join(history, "coll_day", "left")
        .groupBy("coll_day", weekday(day).alias("weekday"), weight.alias("weight"))
        .agg(expr("coalesce(sum(collections), 0) AS of_day"))
    )
    weekday_window = Window.partitionBy("weekday")
    is_upper_half = 2 * F.sum("weight").over(weekday_window.orderBy("of_day")) >= F.sum(
        "weight"
    ).over(weekday_window)
    weekday_medians = (
        daily_totals.select("weekday", when(is_upper_half, col("of_day")).alias("high"))
        .groupBy("weekday")
        .agg(F.min("high").alias("median"))
    )

    mean = daily_totals.selectExpr(
        "double(sum(weight * of_day)) / sum(weight)"
    ).scalar()
    total_forecast = MEAN_SHARE * mean + (1 - MEAN_SHARE) * coalesce("median", mean)
    share = col("level").cast("double") / F.sum("level").over(
        Window.partitionBy("coll_day")
    )
    forecast_dates = [
        as_of_date + timedelta(days=offset) for offset in range(1, horizon_days + 1)
    ]
    return (
        history.groupBy("state")
        .agg(F.sum(weight * col("collections")).alias("level"))
        .withColumn("coll_day", explode(lit(forecast_dates)))
        .withColumns({"share": share, "weekday": weekday(day)})
        .join(weekday_medians, "weekday", "left")
        .join(daily_counts, ["state", "coll_day"], "left")
        .select(
            "state",
            "coll_day",
            col("collections").alias("actual"),
            (col("share") * total_forecast).alias("forecast"),
        )
        .fillna(0)
    )
