"""Tests for audit queries on handcrafted data. Transactions are named after their expected finding."""

from datetime import date, timedelta

import pytest

from levybook import examples
from levybook.audit import queries
from tests.support.books import (
    DAY,
    DAY_BEFORE,
    LEVY_ACCOUNT,
    MERCHANT_ACCOUNT,
    BankDataBuilder,
    make_acid,
    make_timestamp,
)
from tests.support.compare import collect_sorted


@pytest.fixture
def books():
    return BankDataBuilder.opened("1", "2")


@pytest.fixture
def audit(spark, books, tmp_path):
    return lambda query, *columns: collect_sorted(
        query(spark, books.write(tmp_path)), *columns
    )


def expected_reason_pairs(*reasons):
    return sorted((reason, reason) for reason in reasons)


def test_unpaired_levy_credits(books, audit):
    books.charge("paired", "1")
    books.leg("NO_DEBIT", 1, "C", LEVY_ACCOUNT, 50)
    books.charge("MISMATCH", "404")
    books.leg("LUMP_SUM", 1, "D", "1", 50)
    books.leg("LUMP_SUM", 2, "D", "2", 50)
    books.leg("LUMP_SUM", 3, "C", LEVY_ACCOUNT, 100)
    actual = audit(queries.unpaired_levy_credits, "tran_id", "reason")
    assert actual == expected_reason_pairs("NO_DEBIT", "MISMATCH", "LUMP_SUM")


def test_unmatched_charges(books, audit):
    for tran_id in ("matched", "NOT_FLAGGED", "OTHER_DAY", "NO_LOG"):
        books.charge(tran_id, "1")
    books.attempt("T", "1", "matched")
    books.attempt("T", "1", "NOT_FLAGGED", coll_flg="y")
    books.attempt("T", "1", "NOT_FLAGGED", collected=make_timestamp(day=DAY_BEFORE))
    books.attempt("T", "1", "OTHER_DAY", coll_date=None)
    books.attempt("T", "2", "NO_LOG")
    actual = audit(queries.unmatched_charges, "dr_tran_id", "reason")
    assert actual == expected_reason_pairs("NOT_FLAGGED", "OTHER_DAY", "NO_LOG")


def test_origin_suggestions_use_seven_day_lookback(books, audit):
    week_before = make_timestamp() - timedelta(days=7)
    books.payment("just in time", "2", "1", 10_000, week_before)
    books.payment("too small", "2", "1", "9999.99", make_timestamp("11:00"))
    books.charge("finds it", "1")
    books.charge("too late", "1", make_timestamp("12:00:01"))
    actual = audit(queries.charge_origin_suggestions, "dr_tran_id", "origin_tran_id")
    assert actual == [("finds it", "just in time"), ("too late", None)]


def test_orphan_collections(books, audit):
    books.charge("matched", "1")
    books.charge("UNPAIRED", "1", pstd_flg="N")
    for tran_id in ("matched", "UNPAIRED", "NO_CHARGE", "NO_CHARGE"):
        books.attempt(tran_id, "1", tran_id)
    books.attempt("INCOMPLETE", "1", "")
    actual = audit(queries.orphan_collections, "tran_id", "reason")
    assert actual == expected_reason_pairs("INCOMPLETE", "UNPAIRED", "NO_CHARGE")


def test_dropped_receipts(books, audit):
    books.account("deposit", account_type="TDA")
    books.levied("reported", "2", "1")
    books.levied("NO_LEG", "2", "1", bank_id="XA")
    books.levied("NOT_LIVE", "2", "1", del_flg=None, part_tran_type="D")
    books.levied("NOT_CREDIT", "2", "1", part_tran_type="D")
    books.levied("NO_ACCOUNT", "2", "1", acid="another")
    books.levied("ACCOUNT_TYPE", "404", "deposit")
    books.levied("NO_SENDER", "404", "1")
    assert audit(
        queries.dropped_receipts, "tran_id", "reason"
    ) == expected_reason_pairs(
        "NO_LEG", "NOT_LIVE", "NOT_CREDIT", "NO_ACCOUNT", "ACCOUNT_TYPE", "NO_SENDER"
    )


def test_reconciliation(books, audit):
    books.add("crm_accounts", orgkey="C-1", bank_id="NG")
    books.levied("clean", "2", "1", when=make_timestamp(day=DAY_BEFORE))
    books.levied("without a customer record", "1", "2")
    books.charge("unlogged", "1")
    assert audit(queries.levy_reconciliation) == [
        (DAY_BEFORE, 50, 50, 50, 0, 0, True),
        (DAY, 100, 50, 0, 50, 50, False),
    ]


def test_missed_levies(books, audit):
    books.account("second of 1", customer_id="C-1")
    books.payment("missed", "2", "1", 10_000)
    books.payment("too small", "2", "1", "9999.99")
    books.payment("own transfer", "second of 1", "1")
    books.payment("merchants", "2", MERCHANT_ACCOUNT)
    books.payment("tried", "2", "1")
    books.attempt("tried", None, None, coll_flg="N")
    assert audit(queries.missed_levies) == [(DAY, "missed", 2, "1", "C-1", 10_000)]


def test_all_charges_on_exempt_receipt_are_refundable(books, audit):
    books.levied("too small, and charged twice", "2", "1", 500)
    books.charge("again", "1")
    books.attempt("too small, and charged twice", "1", "again")
    books.add("htd", **books.payment("refund", LEVY_ACCOUNT, "1", 50))
    books.levied("at the threshold", "1", "2", 10_000)
    assert audit(queries.outstanding_refunds) == [("1", 1, 1, 50, 100, 50, 0)]


def test_outstanding_refunds_exclude_missing_and_deleted_charges(books, audit):
    books.levied("T", "2", "1")
    books.attempt("T", "1", "never booked")
    books.charge("deleted", "1", del_flg="Y")
    books.attempt("T", "1", "deleted")
    books.payment("goodwill", LEVY_ACCOUNT, "2", 70)
    assert audit(queries.outstanding_refunds) == [("2", 0, 0, 70, 0, 0, 70)]


def test_uncollected_levy_ageing_buckets(books, audit):
    for age_days in (-1, 7, 8, 30, 31, 31):
        received_at = make_timestamp(
            day=examples.DAY_AFTER_LEDGER_END - timedelta(days=age_days)
        )
        books.attempt("T", "1", None, received_at, coll_flg="N")
    books.attempt("retried", "1", None, coll_flg="N")
    books.attempt("retried", "1", "L")
    assert audit(examples.uncollected_levy_ageing) == [
        ("1", 5, 2, 2, 1, date(2023, 10, 27), 250)
    ]


def test_retry_requires_sufficient_funds_after_last_attempt(books, audit):
    for account_no, amount in [("1", 50), ("2", 49)]:
        books.payment(f"T{account_no}", "404", account_no)
        books.attempt(f"T{account_no}", account_no, None, coll_flg="N")
        books.add(
            "htd",
            **books.payment(
                f"U{account_no}", "404", account_no, amount, make_timestamp("13:00")
            ),
        )
    assert audit(queries.retry_candidates) == [
        ("1", 50, make_timestamp(), 50, make_timestamp("13:00"))
    ]


def test_attempt_with_live_charge_is_not_retried_regardless_of_flag(books, audit):
    for account_no, del_flg in [("1", "N"), ("2", "Y")]:
        books.charge(f"L{account_no}", account_no, del_flg=del_flg)
        books.attempt(f"T{account_no}", account_no, f"L{account_no}", coll_flg="y")
        books.payment(f"U{account_no}", "404", account_no, 900, make_timestamp("13:00"))
    assert audit(queries.retry_candidates) == [
        ("2", 50, make_timestamp(), 900, make_timestamp("13:00"))
    ]


def test_branch_day_without_collections_is_flagged_as_gap(books, audit):
    books.account("3", vision_ouc="NG01BR0003RT")
    for account_no, day in [("1", DAY_BEFORE), ("3", DAY)]:
        for i in range(20):
            books.attempt(f"T{i}", account_no, None, make_timestamp(day=day))
    assert audit(queries.branch_collection_gaps) == [
        ("0001", DAY_BEFORE, 20, 10, False),
        ("0001", DAY, 0, 10, True),
        ("0003", DAY_BEFORE, 0, 10, True),
        ("0003", DAY, 20, 10, False),
    ]


def test_account_master_drift(books, audit):
    books.add("gam", acid="core", foracid="7")
    books.warehouse_account("8", internal_acid=None)
    books.tables["accounts_dly"][0].update(account_name="Other", customer_id="")
    assert audit(queries.account_master_drift, "status", "differences") == [
        ("DIFFERS", "name,customer"),
        ("ONLY_CORE", None),
        ("ONLY_WAREHOUSE", None),
    ]


def test_balance_check_ignores_duplicate_and_deleted_legs(books, audit):
    books.add("htd", **books.payment("balanced", "1", "2", 70))
    books.payment("credit deleted", "1", "2", 30, del_flg="Y")
    actual = audit(queries.unbalanced_transactions)
    assert actual == [("NG", DAY, "credit deleted", 1, 0, 30, 0, -30)]


def test_reported_sender_can_differ_from_largest_payer(books, audit):
    books.account("3")
    books.levied("one payer", "1", "3")
    books.levied("two payers", "1", "3")
    books.leg("two payers", 3, "D", "2", 5)
    actual = audit(queries.ambiguous_senders)
    assert actual == [(DAY, DAY, "two payers", 2, "2", 5, "1", 20_000, False)]


def test_valid_bvn_overridden_by_null_string_is_repairable(books, audit):
    # The BVN is a dummy value.
    for bvn in ("2" * 11, "NULL"):
        books.add("rpt_customer_bvn", customer_id="C-1", bvn=bvn)
    books.levied("to 1", "2", "1")
    books.levied("to 2", "1", "2")
    assert audit(queries.bvn_coverage) == [("NA", 2, 0, 1, 1, 0, 1, 1)]


def test_reference_gaps(books, audit):
    for customer_id in ("D000", "C-1"):
        books.add("crm_accounts", orgkey=customer_id, bank_id="NG")
    books.levied("T", "1", "404")
    assert audit(queries.reference_gaps) == [
        ("account_branch", "0001", 7),
        ("account_crm", "C-2", 1),
        ("leg_core", make_acid("404"), 2),
        ("leg_warehouse", make_acid("404"), 2),
        ("log_account", "404", 1),
    ]


def test_state_report_gaps_reconcile_receipts_to_reported_counts(books, audit):
    for _ in range(2):
        books.add("crm_accounts", orgkey="C-1", bank_id="NG")
    for state in ("East", "East", "West"):
        books.add("pwt_wht_states", sol_id="0001", state=state)
    books.levied("counted six times", "2", "1")
    books.levied("without a record", "1", "2")
    assert audit(queries.state_report_gaps) == [(DAY, 2, 1, 1, 4, 6)]


def test_late_levy_profile_groups_by_entry_delay(books, audit):
    for i, delay_days in enumerate([-1, 0, 0, 3]):
        books.charge(
            f"L{i}", "1", rcre_time=make_timestamp() + timedelta(days=delay_days)
        )
    assert audit(queries.late_levy_profile) == [
        (DAY, 0, 3, 150, 0.75),
        (DAY, 3, 1, 50, 1),
    ]


def test_audit_sample_draws_up_to_25_rows_per_stratum(books, audit):
    for i in range(50):
        books.levied(f"T{i}", "2", "1")
    books.levied("cash", "2", "1", tran_type="C")
    sample = audit(queries.audit_sample, "category", "stratum_size", "weight")
    assert sample == [("CASH", 1, 1), *[("INTRABANK", 50, 2)] * 25]


def test_audit_trail_for_batch_charge_after_failed_attempts(books, audit):
    other_levy_account = "NGN00012508080"
    books.account(other_levy_account, customer_id="D000", account_type="OAB")
    books.levied("T", "2", "1", charged=make_timestamp("15:00"))
    books.leg("L-T", 3, "D", "1", 50, make_timestamp("14:00"))
    books.leg("L-T", 4, "C", other_levy_account, 50)
    books.leg("L-T", 5, "D", "2", 50)
    for flag in ("N", "N", None):
        books.attempt("T", "1", None, coll_flg=flag)
    expected_evidence = (
        [1, 3],
        [LEVY_ACCOUNT, other_levy_account],
        make_timestamp("14:00"),
        make_timestamp("15:00"),
        2,
    )
    assert audit(queries.receipt_audit_trail) == [
        (DAY, "1", DAY, "T", 2, "L-T", 20_000, *expected_evidence)
    ]
