"""Tests for the shuffles needed to fetch the ledger legs of levied transactions."""

from levybook.stages.queries import original_legs
from levybook.storage.scratch import materialize
from tests.support.books import BankDataBuilder
from tests.support.compare import collect_sorted
from tests.support.plans import get_shuffle_keys


def test_deduplicates_legs_without_extra_shuffle(spark, tmp_path, writes):
    builder = BankDataBuilder.opened("1", "2")
    builder.payment("not levied", "1", "2")
    for _ in range(3):
        builder.levied("T", "2", "1")
    legs_df = materialize(original_legs(spark, builder.write(tmp_path)))
    assert collect_sorted(legs_df, "tran_id", "part_tran_srl_num") == [
        ("T", 1),
        ("T", 2),
    ]
    assert not any("tran_particular" in keys for keys in get_shuffle_keys(writes))
