"""A deduplicated copy of the ledger on the cluster, merged from overlapping extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from levybook.functions.money import CREDIT, DEBIT, sum_side_amount
from levybook.operators.joins import collect_distinct_values
from levybook.sources.schemas import (
    LEG_JOIN_KEY,
    SOURCE_SCHEMAS,
    blanks_to_null,
    enforce_schema,
)
from levybook.storage.tables import PartitionedTable


class DeduplicatedLedger:
    """Ledger table with one row per leg, partitioned by ``tran_date``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, SOURCE_SCHEMAS["htd"], "tran_date")

    def merge(self, extract: DataFrame) -> None:
        """Validate an extract against the ledger schema and insert its new legs.

        Rows with the same key are duplicates, so existing legs never need updating. A backdated
        leg only requires reading the keys in its date partition, without rewriting the partition.
        """
        legs = blanks_to_null(enforce_schema(extract, "htd"), "htd")
        self.table.insert_new(
            legs, LEG_JOIN_KEY, collect_distinct_values(legs, "tran_date")
        )

    def control_totals(self) -> DataFrame:
        """Count legs, transactions and late legs, and sum debits and credits, per bank and date."""
        return (
            self.table.read()
            .groupBy("bank_id", "tran_date")
            .agg(
                count("*").alias("legs"),
                count_distinct("tran_id").alias("transactions"),
                expr("count_if(CAST(rcre_time AS DATE) > tran_date) AS late_legs"),
                sum_side_amount(DEBIT).alias("debit_total"),
                sum_side_amount(CREDIT).alias("credit_total"),
            )
        )
