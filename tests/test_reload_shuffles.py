"""Tests for shuffles when updating the detail table with late-arriving rows."""

from levybook.plans.reload import reload_late_rows
from levybook.plans.warehouse import Warehouse
from tests.support.books import DAY, BankDataBuilder
from tests.support.compare import collect_sorted
from tests.support.plans import get_shuffle_keys


def test_reload_compares_detail_rows_without_shuffling_them(spark, tmp_path, writes):
    builder = BankDataBuilder.opened("1", "2")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    builder.levied("T", "2", "1")
    bank = builder.bank(spark, tmp_path)
    assert collect_sorted(reload_late_rows(bank, warehouse, bank)) == [
        (DAY, 0, 1, 1, 0)
    ]
    assert not any("sender_account_name" in keys for keys in get_shuffle_keys(writes))


def test_with_ids_prefilters_ledger_only_for_small_id_sets(spark, tmp_path):
    builder = BankDataBuilder()
    builder.leg("7", 1, "D", "1", 10)
    builder.leg("other", 1, "D", "1", 10)
    bank = builder.bank(spark, tmp_path)
    for count, expected_ids in ((10, ["7"]), (1_000, ["7"]), (100_000, ["7", "other"])):
        ids_df = spark.range(count).selectExpr("string(id) AS tran_id")
        assert collect_sorted(bank.with_ids("htd", ids_df).ledger, "tran_id") == list(
            zip(expected_ids)
        )
