"""Tests for ledger and collection log shuffles when building the filed receipts."""

from levybook.plans.restatement import VersionedFilingStore
from levybook.stages import charges
from tests.support.books import LEVY_ACCOUNT, BankDataBuilder
from tests.support.compare import collect_sorted
from tests.support.plans import get_shuffle_keys


def test_publish_shuffles_charges_log_and_receipts_once(spark, tmp_path, writes):
    builder = BankDataBuilder.opened("1", "2")
    store = VersionedFilingStore(spark, str(tmp_path / "filings"))
    for _ in range(2):
        builder.levied("T", "2", "1")
    store.publish(builder.bank(spark, tmp_path), stop_after="detail")
    assert collect_sorted(
        spark.read.parquet(f"{store.root}/version-1/detail"), "tran_id"
    ) == [("T",)]
    shuffles = get_shuffle_keys(writes)
    assert sum("chrg_tran_id" in keys for keys in shuffles) == 2
    assert shuffles.count({"week_date"}) == 1
    assert not any("pstd_date" in keys for keys in shuffles)


def test_charged_debits_handle_more_amounts_than_buckets(spark, tmp_path):
    builder = BankDataBuilder.opened("1", "2")
    amounts = range(1, charges.AMOUNT_BUCKETS + 2)
    for amount in amounts:
        builder.payment(f"L{amount}", "1", LEVY_ACCOUNT, amount)
        builder.payment(f"T{amount}", "1", "2", amount)
    debits = charges.get_charged_debits(builder.bank(spark, tmp_path))
    assert sorted(row.dr_tran_amt for row in debits.collect()) == list(amounts)
