"""Tests for ledger shuffles in a micro-batch of the detail stream."""

from levybook.streaming.queries import stream_detail_load
from tests.support.books import BankDataBuilder
from tests.support.compare import collect_sorted
from tests.support.plans import get_shuffle_keys


def test_micro_batch_shuffles_charges_only_for_join(spark, tmp_path, writes):
    builder = BankDataBuilder.opened("1", "2")
    for _ in range(3):
        builder.levied("T", "2", "1")
    assert collect_sorted(
        stream_detail_load(spark, builder.write(tmp_path)), "tran_id"
    ) == [("T",)]
    amount_shuffles = [keys for keys in get_shuffle_keys(writes) if "tran_amt" in keys]
    assert amount_shuffles == [{"tran_id", "tran_date", "tran_amt"}] * 2
