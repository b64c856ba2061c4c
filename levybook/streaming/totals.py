"""Streaming totals and statuses. Rows are deduplicated across batches by Spark's state store."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from levybook.functions.dates import day_of, hour_start
from levybook.functions.money import CREDIT, TOTAL, total
from levybook.operators.joins import (
    collect_distinct_values,
    filter_by_keys,
    union_by_name,
)
from levybook.reports.states import count_collections
from levybook.sources.bank import Bank
from levybook.sources.schemas import DATE, LEG_KEY, LOCAL_TIME, LONG, TEXT, columns
from levybook.stages.links import RECEIPT_KEY, normalize_log_dates, get_receipt_attempts
from levybook.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """Incrementally maintains a small table of sums per ``key``, partitioned by ``day``.

    Each row stores the ID of the last batch applied to it, so replaying a batch is idempotent.
    """

    day: str
    key: Sequence[str]
    view_schema: StructType

    def __init__(self, bank: Bank, root: str):
        super().__init__(bank, root)
        storage_schema = StructType([*self.view_schema, *columns(batch_id=LONG)])
        self.view = self._table("view", storage_schema, self.day)

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate the selected rows into sums per day and key."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_values(batch_df, self.day)
        existing_df = self.view.read(days)
        if not days or not existing_df.where(col("batch_id") >= batch_id).isEmpty():
            self.view.recover()
            return
        group_cols = [self.day, *self.key]
        metric_fields = (
            field for field in self.view_schema if field.name not in group_cols
        )
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in metric_fields
        )
        totals_df = (
            union_by_name(existing_df, self.summarize(batch_df))
            .groupBy(group_cols)
            .agg(*sums)
        )
        self.view.replace(totals_df.withColumn("batch_id", lit(batch_id)))

    def result(self) -> DataFrame:
        return self.view.read().drop("batch_id")


class HourlyLevy(RunningTotals):
    """Aggregates the levy credited to each levy account by hour of entry."""

    sources = ("htd",)
    day = "entry_day"
    key = ("acid", "hour_start")
    view_schema = columns(
        acid=TEXT,
        hour_start=LOCAL_TIME,
        credits=LONG,
        amount=TOTAL,
        back_dated=LONG,
        entry_day=DATE,
    )

    def select(self, incoming: Bank) -> DataFrame:
        credits_df = filter_by_keys(
            incoming.live_legs.where(CREDIT), self.bank.levy_accounts, "acid"
        )
        hourly_df = credits_df.withColumns(
            {"hour_start": hour_start("rcre_time"), "entry_day": day_of("rcre_time")}
        )
        return hourly_df.select(
            *LEG_KEY, *self.key, "entry_day", "tran_amt"
        ).dropDuplicates(LEG_KEY)

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.groupBy("entry_day", "acid", "hour_start").agg(
            count("*").alias("credits"),
            total("tran_amt").alias("amount"),
            expr("count_if(tran_date < entry_day) AS back_dated"),
        )

    def result(self) -> DataFrame:
        return super().result().drop("entry_day")


class StateTotals(RunningTotals):
    """Aggregates collection counts and levy by day, state and customer segment."""

    sources = ("stamp_duty",)
    day = "coll_day"
    key = ("state",)
    view_schema = columns(
        coll_day=DATE,
        state=TEXT,
        corporate=LONG,
        individual=LONG,
        unknown=LONG,
        collections=LONG,
        levy=LONG,
    )

    def select(self, incoming: Bank) -> DataFrame:
        return normalize_log_dates(
            incoming.collections.where("coll_date IS NOT NULL").distinct()
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        return count_collections(self.bank, df)


class CollectionStatus(StreamJob):
    """Maintains one row per receipt with its attempts, status and first collection details."""

    sources = ("stamp_duty",)
    output_mode = "update"
    view_schema = columns(
        foracid=TEXT,
        tran_date=DATE,
        tran_id=TEXT,
        part_tran_srl_num=LONG,
        attempts=LONG,
        status=TEXT,
        last_attempt=LOCAL_TIME,
        collected_at=LOCAL_TIME,
        chrg_tran_id=TEXT,
    )

    def __init__(self, bank: Bank, root: str):
        super().__init__(bank, root)
        self.view = self._change_log(
            "view", self.view_schema, "tran_date", "tran_id", RECEIPT_KEY
        )

    def select(self, incoming: Bank) -> DataFrame:
        attempts_df = get_receipt_attempts(incoming.log).distinct()
        first_collection = expr(
            "min(struct(coll_date, chrg_tran_id IS NULL AS unnamed, chrg_tran_id))"
            " FILTER (WHERE coll_flg = 'Y' AND coll_date IS NOT NULL)"
        )
        return attempts_df.groupBy(*RECEIPT_KEY).agg(
            count("*").alias("attempts"),
            expr("if(bool_or(coll_flg <=> 'Y'), 'COLLECTED', 'PENDING') AS status"),
            F.max("coll_date").alias("last_attempt"),
            first_collection["coll_date"].alias("collected_at"),
            first_collection["chrg_tran_id"].alias("chrg_tran_id"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.view.put(batch_df, collect_distinct_values(batch_df, "tran_date"))

    def result(self) -> DataFrame:
        return self.view.current()
