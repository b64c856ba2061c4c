"""Detect bursts of credits that are each below the levy threshold."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from levybook.functions.dates import ONE_DAY, is_date_in, day_of
from levybook.functions.money import AMOUNT, CREDIT, TOTAL
from levybook.operators.joins import collect_distinct_values
from levybook.operators.sessions import merge_sessions, sessionize
from levybook.sources.bank import Bank
from levybook.sources.schemas import DATE, LOCAL_TIME, LONG, TEXT, columns
from levybook.streaming.job import StreamJob
from levybook.streaming.tables import BatchKeys

SMALL_CREDIT_SCHEMA = columns(
    bank_id=TEXT,
    tran_date=DATE,
    tran_id=TEXT,
    part_tran_srl_num=LONG,
    acid=TEXT,
    rcre_time=LOCAL_TIME,
    tran_amt=AMOUNT,
    day=DATE,
)

BURST_SCHEMA = columns(
    acid=TEXT,
    first_time=LOCAL_TIME,
    last_time=LOCAL_TIME,
    events=LONG,
    total=TOTAL,
    day=DATE,
)

PARTIAL_BURST_SCHEMA = StructType(
    [*BURST_SCHEMA, StructField("overnight", BooleanType())]
)


class ReceiptBursts(StreamJob):
    """Alert on bursts of at least ``min_credits`` small credits whose total reaches the threshold.

    A burst is a session in which each credit is within ``gap`` of the previous one, so a late
    credit may merge two bursts. Credits are first sessionized per day into partial bursts. Only
    those near midnight can extend into another day, so only those are merged across days. Each
    micro-batch recomputes only the accounts it contains.
    """

    sources = ("htd",)

    def __init__(
        self,
        bank: Bank,
        root: str,
        gap: timedelta = timedelta(minutes=10),
        min_credits: int = 3,
    ):
        if not timedelta(seconds=1) <= gap <= timedelta(days=1):
            raise ValueError("gap must lie between a second and a day")
        super().__init__(bank, root)
        self.gap = gap
        self.least_credits = min_credits
        self.credits = self._journal("credits", SMALL_CREDIT_SCHEMA, "day", "acid")
        self.pieces = self._change_log("pieces", PARTIAL_BURST_SCHEMA, "day", "acid")
        self.alerts = self._change_log("alerts", BURST_SCHEMA, "day", "acid")

    def select(self, streaming_bank: Bank) -> DataFrame:
        amount = col("tran_amt")
        return (
            streaming_bank.live_legs.where(CREDIT)
            .where((amount > 0) & (amount < self.bank.rules.threshold))
            .join(self.bank.customer_accounts, "acid", "left_semi")
            .withColumn("day", day_of("rcre_time"))
            .selectExpr(*SMALL_CREDIT_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if dates := collect_distinct_values(batch_df, "day"):
            account_keys = BatchKeys(batch_df, "acid")
            self.credits.record(batch_df.distinct(), dates)
            self.pieces.put(
                self._pieces_of(self.credits.recall(account_keys, dates).distinct()),
                dates,
            )
            self._renew_alerts(account_keys, dates)

    def result(self) -> DataFrame:
        return self.alerts.current().withColumnRenamed("events", "credits").drop("day")

    def _alarming(self) -> Column:
        meets_threshold = col("total") >= self.bank.rules.threshold
        return meets_threshold & (col("events") >= self.least_credits)

    def _days_in_reach(self) -> tuple[Column, Column]:
        """Return the earliest and latest dates on which a credit could extend a burst."""
        earliest_date = (col("first_time") - lit(self.gap)).cast("date")
        latest_date = (col("last_time") + lit(self.gap)).cast("date")
        return earliest_date.alias("before"), latest_date.alias("after")

    def _pieces_of(self, credits_df: DataFrame) -> DataFrame:
        """Sessionize whole days, keeping sessions that trigger an alert or may cross midnight."""
        sessions_df = sessionize(
            credits_df, ["acid", "day"], "rcre_time", "tran_amt", self.gap
        )
        earliest_date, latest_date = self._days_in_reach()
        flagged_df = sessions_df.withColumn("overnight", earliest_date < latest_date)
        return flagged_df.where(col("overnight") | self._alarming())

    def _renew_alerts(self, account_keys: BatchKeys, dates: list[date]) -> None:
        """Recompute the accounts' alerts for the old and new start dates of each changed burst."""
        overnight_df, stale_dates = self._overnight_bursts(account_keys, dates)
        bursts_df = (
            self.pieces.recall(account_keys, stale_dates)
            .where("NOT overnight")
            .drop("overnight")
        )
        bursts_df = bursts_df.unionByName(
            overnight_df.where(is_date_in("day", stale_dates))
        )
        self.alerts.put(
            bursts_df.where(self._alarming()),
            stale_dates,
            self.alerts.recall(account_keys, stale_dates),
        )

    def _overnight_bursts(
        self, account_keys: BatchKeys, dates: list[date]
    ) -> tuple[DataFrame, set[date]]:
        """Return the overnight bursts near the changed ``dates``, and the dates with stale alerts.

        A new credit can merge a burst that started on its date or the next into an earlier one, so
        both dates are stale. The scan expands until it fully covers every burst that starts on a
        stale date.
        """
        window_days = 2
        while True:
            scan_dates = {
                day + offset * ONE_DAY
                for day in dates
                for offset in range(-window_days, window_days + 1)
            }
            sessions_df = self.pieces.recall(account_keys, scan_dates).where(
                "overnight"
            )
            merged_df = merge_sessions(sessions_df, ["acid"], self.gap)
            bursts_df = merged_df.withColumn("day", day_of("first_time"))
            spans = bursts_df.select(
                "day", day_of("last_time").alias("last"), *self._days_in_reach()
            )
            spans = spans.distinct().collect()
            stale_dates = {*dates, *(day + ONE_DAY for day in dates)}
            stale_dates.update(
                span.day
                for span in spans
                for day in dates
                if span.day <= day <= span.last
            )
            if all(
                {span.before, span.after} <= scan_dates
                for span in spans
                if span.day in stale_dates
            ):
                return bursts_df, stale_dates
            window_days *= 4
