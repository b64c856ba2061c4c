"""Tests for reports and network analyses using hand-built edge cases."""

from datetime import date, timedelta

import pytest

from levybook.network import queries as network
from levybook.reports import queries as reports
from levybook.sketches import queries as sketches
from levybook.streaming import queries as streams
from tests.support.books import (
    CLEARING_ACCOUNT,
    DAY,
    DAY_BEFORE,
    LEVY_ACCOUNT,
    TILL_ACCOUNT,
    BankDataBuilder,
    make_acid,
    make_timestamp,
)
from tests.support.compare import collect_sorted


@pytest.fixture
def books():
    return BankDataBuilder.opened("1", "2", "3")


@pytest.fixture
def report(spark, books, tmp_path):
    return lambda query, *columns: collect_sorted(
        query(spark, books.write(tmp_path)), *columns
    )


def november_date(day):
    return date(2023, 11, day)


def test_remittances_clear_oldest_levy_first(books, report):
    for day in (1, 2, 3):
        books.payment(
            "charges", "1", LEVY_ACCOUNT, 100, make_timestamp(day=november_date(day))
        )
    books.payment(
        "remittance",
        LEVY_ACCOUNT,
        TILL_ACCOUNT,
        100,
        make_timestamp(day=november_date(2)),
    )
    books.payment(
        "remittance",
        LEVY_ACCOUNT,
        TILL_ACCOUNT,
        130,
        make_timestamp(day=november_date(6)),
    )
    assert report(reports.remittance_ageing) == [
        (make_acid(LEVY_ACCOUNT), november_date(1), 100, 0, november_date(2), 1),
        (make_acid(LEVY_ACCOUNT), november_date(2), 100, 0, november_date(6), 4),
        (make_acid(LEVY_ACCOUNT), november_date(3), 100, 70, None, None),
    ]


def test_category_trend_includes_days_without_receipts(books, report):
    for tran_id, day in [("T1", 1), ("T1", 8), ("T2", 8)]:
        books.levied(tran_id, "2", "1", when=make_timestamp(day=november_date(day)))
    assert report(
        reports.category_trend, "week_date", "total", "change_7d", "mean_7d"
    ) == [
        (november_date(1), 1, None, 1),
        *((november_date(day), 0, None, 1 / day) for day in range(2, 8)),
        (november_date(8), 2, 1, 2 / 7),
    ]


def test_customer_year_to_date_levy_resets_each_year(books, report):
    for day in (DAY, date(2023, 12, 31), date(2024, 1, 1)):
        books.levied("T", "2", "1", when=make_timestamp(day=day))
    assert report(
        reports.customer_levy_statement, "month_start", "levy_year_to_date"
    ) == [
        (november_date(1), 50),
        (date(2023, 12, 1), 100),
        (date(2024, 1, 1), 50),
    ]


def test_cohort_without_collections_has_null_delays(books, report):
    books.attempt("T", "1", None, make_timestamp(day=DAY_BEFORE), coll_flg="N")
    for days in (0, 7, 8):
        books.attempt(
            f"T{days}", "1", "L", collected=make_timestamp() + timedelta(days=days)
        )
    assert report(reports.collection_cohorts) == [
        (DAY_BEFORE, 1, 0, 0, 0, None, None),
        (DAY, 3, 3, 1, 2, 7 * 86_400, 8 * 86_400),
    ]


def test_split_transfer_window_is_24_hours_inclusive(books, report):
    start = make_timestamp(day=DAY_BEFORE)
    for payee, end in [("2", make_timestamp()), ("3", make_timestamp("12:00:01"))]:
        for part, (amount, timestamp) in enumerate(
            [(4000, start), (3000, end), (3000, end)]
        ):
            books.payment(f"T{payee}{part}", "1", payee, amount, timestamp)
    assert report(network.split_transfers) == [
        (make_acid("1"), make_acid("2"), 3, 10_000, start, make_timestamp())
    ]


def test_customers_sharing_bvn_resolve_to_one_party(books, report):
    # The bank verification numbers (BVNs) are synthetic test values.
    for customer, bvn in [
        ("1", "2" * 11),
        ("2", "2" * 11),
        ("2", "0" * 11),
        ("3", "0" * 11),
    ]:
        books.add("rpt_customer_bvn", customer_id=f"C-{customer}", bvn=bvn)
    for payer, payee in ["12", "31", "23"]:
        books.levied(f"T{payee}", payer, payee)
    assert report(network.party_levy_totals) == [
        ("C-1", 2, 2, 40_000, 100, 1),
        ("C-3", 1, 1, 20_000, 50, 0),
    ]


@pytest.fixture
def two_states(books):
    """Map accounts 1-3 to East and 4 to West. Customer 1 is corporate and 4 is an individual."""
    books.account("4", vision_ouc="NG01BR0004RT")
    books.add("pwt_wht_states", sol_id="0001", state="East")
    books.add("pwt_wht_states", sol_id="0004", state="West")
    books.add("crm_accounts", orgkey="C-1", bank_id="NG", corp_id="F")
    books.add("crm_accounts", orgkey="C-4", bank_id="NG")
    return books


def test_weekly_return_groups_monday_to_sunday(two_states, report):
    for payee, day in [("1", 13), ("4", 19), ("4", 20)]:
        two_states.levied("T", "2", payee, when=make_timestamp(day=november_date(day)))
    assert report(reports.weekly_state_return) == [
        ("STATE", november_date(13), "East", 1, 0, 1, 50),
        ("STATE", november_date(13), "West", 0, 1, 1, 50),
        ("STATE", november_date(20), "West", 0, 1, 1, 50),
        ("TOTAL", None, None, 1, 2, 3, 150),
        ("WEEK", november_date(13), None, 1, 1, 2, 100),
        ("WEEK", november_date(20), None, 0, 1, 1, 50),
    ]


def test_customers_rank_by_receipt_count_then_amount(two_states, report):
    for i, (payee, amount) in enumerate(zip("12334", [20, 90, 10, 10, 10])):
        two_states.levied(f"T{i}", TILL_ACCOUNT, payee, 1000 * amount)
    assert report(reports.top_levy_customers_by_state) == [
        ("East", 1, "C-3", 2, 20_000, 100),
        ("East", 2, "C-2", 1, 90_000, 50),
        ("East", 3, "C-1", 1, 20_000, 50),
        ("West", 1, "C-4", 1, 10_000, 50),
    ]


def test_flow_matrix_labels_bank_owned_senders_as_external(two_states, report):
    for payer in ("1", "2", "3", TILL_ACCOUNT):
        two_states.levied(f"T{payer}", payer, "4")
    assert report(reports.state_flow_matrix) == [
        ("EXTERNAL", "West", 1, 20_000, 0.25),
        ("East", "West", 3, 60_000, 0.75),
    ]


def test_stream_state_totals_deduplicates_collections(two_states, report):
    for account_no in ("1", "1", "2", "4", "404"):
        two_states.attempt("T", account_no, "L")
    two_states.attempt("failed", "4", None, coll_flg="N")
    assert report(streams.stream_state_totals) == [
        (DAY, "East", 1, 0, 1, 2, 100),
        (DAY, "NA", 0, 0, 1, 1, 50),
        (DAY, "West", 0, 1, 0, 1, 50),
    ]


def test_statement_is_ordered_by_entry_time(books, report):
    books.add("htd", **books.charge("C", "1", make_timestamp("09:00")))
    books.payment("B", LEVY_ACCOUNT, TILL_ACCOUNT, 80, make_timestamp("10:00"))
    books.charge("A", "1", make_timestamp("11:00"))
    books.charge("deleted", "1", del_flg="Y")
    columns = ("line_no", "tran_id", "signed_amount", "balance")
    assert report(reports.levy_account_statement, *columns) == [
        (1, "C", 50, 50),
        (2, "B", -80, -30),
        (3, "A", 50, 20),
    ]


def test_clearing_account_debits_count_as_inflows(books, report):
    books.payment("in 1", CLEARING_ACCOUNT, "1", 70)
    books.payment("in 2", CLEARING_ACCOUNT, "2", 30)
    books.add("htd", **books.payment("out", "1", CLEARING_ACCOUNT, 25))
    flows = report(reports.clearing_account_flows)
    assert flows == [
        (make_acid(CLEARING_ACCOUNT), DAY, CLEARING_ACCOUNT, 2, 1, 100, 25, 75)
    ]


def test_settlement_lag_counts_days_from_settlement_to_booking(books, report):
    books.settlement("S1", "STAMP DUTY POS:16-11-2023", 100)
    books.settlement("S2", "STAMP DUTY POS:16/11/2023", 50)
    books.settlement("S3", "STAMP DUTY WEB without a day", 200)
    columns = ("settlement_date", "lag_days", "credits", "volume")
    assert report(reports.merchant_settlement_lag, *columns) == [
        (None, None, 1, 200),
        (november_date(16), 3, 2, 150),
    ]


def test_threshold_above_all_receipts_has_zero_totals(books, report):
    for i, (payee, amount) in enumerate(
        [("1", 999), ("1", 5000), ("1", 10_000), ("2", 9999)]
    ):
        books.payment(f"T{i}", "3", payee, amount)
    assert report(reports.threshold_scenarios) == [
        (1000, 3, 2, 150),
        (5000, 3, 2, 150),
        (10_000, 1, 1, 50),
        *((threshold, 0, 0, 0) for threshold in (20_000, 50_000, 100_000)),
    ]


def test_approx_quantiles_of_100_amounts(books, report):
    for i in range(1, 101):
        books.levied(f"T{i}", "2", "1", 10_000 + i)
    assert report(sketches.approx_amount_quantiles) == [
        ("INTRABANK", 2, 100, 10_001, 10_050, 10_090, 10_099, 10_100)
    ]
