"""Tests for the pseudonymised analyst export. All secrets and BVNs are dummy values."""

import hmac

import pytest
from pyspark.sql.functions import col, explode, lit

from levybook.plans.export import Pseudonymiser
from levybook.plans.queries import pseudonymised_detail_export
from tests.support.books import (
    DAY,
    DAY_BEFORE,
    TILL_ACCOUNT,
    BankDataBuilder,
    make_timestamp,
)
from tests.support.compare import collect_multiset, collect_sorted

SECRET = b"made-up"


def token(text, secret=SECRET):
    return hmac.new(secret, text.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", [SECRET, b"k" * 64, b"k" * 65])
def test_tokens_match_hmac_without_leaking_key_in_query_plan(spark, capsys, secret):
    texts = ["", " 01", "Ọ̀dàn"]
    df = spark.range(1).select(explode(lit([*texts, None])).alias("text"))
    df = df.withColumn("token", Pseudonymiser(spark, secret).token(col("text")))
    assert collect_sorted(df) == [
        (None, None),
        *((text, token(text, secret)) for text in texts),
    ]
    df.explain(extended=True)
    assert "0x" not in capsys.readouterr().out


def test_export_uses_consistent_tokens_and_suppresses_small_state_groups(
    spark, tmp_path
):
    builder = BankDataBuilder.opened(*"12345")
    output_dir = str(tmp_path / "output")
    builder.add("pwt_wht_states", sol_id="0001", state="East")
    builder.add("rpt_customer_bvn", customer_id="C-1", bvn="2" * 11)
    builder.add("rpt_customer_bvn", customer_id="C-2", bvn="0" * 11)
    for payee in "12345":
        builder.levied(f"T{payee}", TILL_ACCOUNT, payee)
    one_day_dir = builder.write(tmp_path / "one day")
    for i in range(5):
        builder.levied(f"T{i}", "1", "2", when=make_timestamp(day=DAY_BEFORE))

    export_df = pseudonymised_detail_export(
        spark, builder.write(tmp_path / "two days"), SECRET, output_dir
    )
    assert collect_multiset(export_df, "week_date", *export_df.columns[5:]) == {
        (DAY_BEFORE, None, token("2"), None, token("1"), token("2" * 11)): 5,
        (DAY, "East", token("1"), token("2" * 11), None, None): 1,
        **{(DAY, "East", token(payee), None, None, None): 1 for payee in "2345"},
    }
    reexport_df = pseudonymised_detail_export(
        spark, one_day_dir, b"another", output_dir
    )
    assert set(collect_multiset(reexport_df, "receiver_token")) == {
        (token(payee, b"another"),) for payee in "12345"
    }


def test_tokens_are_written_once_and_never_shuffled(spark, tmp_path, writes):
    builder = BankDataBuilder.opened("1", "2")
    builder.levied("T", "2", "1")
    export_df = pseudonymised_detail_export(spark, builder.write(tmp_path), SECRET)
    assert collect_sorted(export_df, "receiver_token", "sender_token") == [
        (token("1"), token("2"))
    ]
    ((path, plan),) = (write for write in writes if "sha2" in write[1])
    assert "scratch" not in path
    assert "sha2" not in plan.partition("Exchange")[2]
