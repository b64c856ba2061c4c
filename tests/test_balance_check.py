"""Tests that the balance check scales its partition count with ledger size."""

from levybook.audit.ledger import find_unbalanced_transactions
from tests.support.books import BankDataBuilder
from tests.support.compare import collect_multiset


def test_partition_count_scales_with_ledger_size(spark, tmp_path):
    builder = BankDataBuilder()
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    for i in [*range(25 * num_partitions)] * 2:
        builder.leg(f"T{i}", 1, "D", "1", 10)
        builder.leg(f"T{i}", 2, "C", "2", 11)
    unbalanced_df = find_unbalanced_transactions(
        builder.bank(spark, tmp_path), legs_per_task=100
    )
    assert unbalanced_df.rdd.getNumPartitions() == num_partitions
    assert collect_multiset(
        unbalanced_df, "debit_legs", "credit_legs", "difference"
    ) == {(1, 1, 1): 25 * num_partitions}
