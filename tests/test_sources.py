"""Tests for loading and validating source tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from levybook import Bank
from levybook.sources.schemas import SOURCE_SCHEMAS, SchemaError
from levybook.sources.validation import validate_sources
from tests.support.books import BankDataBuilder
from tests.support.compare import collect_by_key, collect_sorted


def test_loading_ignores_column_order_case_and_extra_columns(spark, empty_dir):
    source_df = spark.createDataFrame(
        [("East", 7, "0001")], ["STATE", "other", "Sol_Id"]
    )
    branches = (
        Bank.from_parquet(spark, empty_dir).replacing(pwt_wht_states=source_df).branches
    )
    assert (branches.columns, collect_sorted(branches)) == (
        ["sol_id", "state"],
        [("0001", "East")],
    )


def test_empty_strings_become_null_and_whitespace_is_preserved(spark, tmp_path):
    builder = BankDataBuilder()
    builder.add("pwt_wht_states", sol_id="", state=" ")
    assert collect_sorted(builder.bank(spark, tmp_path).branches) == [(None, " ")]


def test_schema_mismatch_raises_before_any_write(spark, empty_dir, tmp_path):
    bank = Bank.from_parquet(spark, empty_dir)
    ledger = (
        bank.raw("htd")
        .drop("acid")
        .withColumn("tran_amt", col("tran_amt").cast("double"))
    )
    with pytest.raises(
        SchemaError, match="htd: tran_amt is double, not .*; acid is missing"
    ):
        validate_sources(bank.replacing(htd=ledger), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_invalid_rows_are_quarantined_with_all_violated_rules(spark, tmp_path):
    builder = BankDataBuilder.opened("1")
    builder.leg("sound", 1, "C", "1", 10)
    builder.leg("broken", 1, "X", "1", 0, pstd_date=None)
    for orgkey in ("twice", "twice", "once"):
        builder.add("crm_accounts", orgkey=orgkey, bank_id="NG")
    quarantine = tmp_path / "quarantine"
    counts = collect_by_key(
        validate_sources(builder.bank(spark, tmp_path), str(quarantine)), "rule"
    )

    assert len(counts) == 11
    assert tuple(counts["crm_repeat"]) == ("crm_repeat", "crm_accounts", 3, 2)
    assert tuple(counts["log_receipt"]) == ("log_receipt", "stamp_duty", 0, 0)
    assert {path.name for path in quarantine.iterdir()} == set(SOURCE_SCHEMAS)
    (leg,) = spark.read.parquet(str(quarantine / "htd")).collect()
    assert (leg.tran_id, leg.broken_rules) == (
        "broken",
        ["leg_side", "leg_amount", "leg_posting"],
    )


def test_existing_quarantine_is_not_overwritten(spark, empty_dir, tmp_path):
    (tmp_path / "htd").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        validate_sources(Bank.from_parquet(spark, empty_dir), str(tmp_path))
