"""Tests for the daily stages' business rules. Each transaction is named for the case it covers."""

from datetime import date
from decimal import Decimal

import pytest

from levybook import Bank, Rules
from levybook.stages.charges import get_charged_debits, pair_charges
from levybook.stages.customers import select_customer_bvns, build_account_dimension
from levybook.stages.legs import expand_legs
from levybook.stages.links import link_origins
from levybook.stages.merchants import aggregate_merchant_totals
from levybook.stages.receipts import (
    materialize_all_links,
    build_detail_rows,
    build_levied_receipts,
)
from levybook.stages.summaries import state_report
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
from tests.support.compare import collect_multiset, collect_by_key, collect_sorted


@pytest.fixture(scope="module")
def charges_bank(spark, tmp_path_factory):
    builder = BankDataBuilder.opened("1", "2", "3")
    builder.charge("plain", "1")
    builder.charge("deleted", "1", del_flg="Y")
    builder.charge("abroad", "1", bank_id="XA")
    builder.charge("unposted", "1", pstd_flg="N")
    builder.charge("other amount", "1", tran_amt=Decimal(100))
    builder.charge("same leg number", "1", bank_id="XA", part_tran_srl_num=1)
    builder.charge("unknown account", "404")
    builder.payment("refund", LEVY_ACCOUNT, "1", 50)
    builder.add("htd", **builder.charge("repeated credit", "1"))
    for i in (1, 2, 3):
        builder.leg("batch", i, "D", str(i), 50)
        builder.leg("batch", 3 + i, "C", LEVY_ACCOUNT, 50)
    return builder.bank(spark, tmp_path_factory.mktemp("charges"))


def test_pair_charges_matches_only_eligible_legs(charges_bank):
    pair_counts = pair_charges(charges_bank).groupBy("cr_tran_id").count()
    expected = {"plain": 1, "deleted": 1, "abroad": 1, "repeated credit": 2, "batch": 9}
    assert dict(pair_counts.collect()) == expected


def test_charged_debits_equal_distinct_paired_debits(charges_bank):
    debits = get_charged_debits(charges_bank)
    pairs = pair_charges(charges_bank).withColumnRenamed("cr_tran_date", "run_date")
    assert collect_multiset(debits) == collect_multiset(
        pairs.select(debits.columns).distinct()
    )


def test_charge_without_collection_is_kept_with_null_origin(spark, tmp_path):
    builder = BankDataBuilder.opened("logged", "failed", "other day", "unlogged")
    for account_no in ("logged", "failed", "other day", "unlogged"):
        builder.charge(f"L-{account_no}", account_no)
    builder.attempt(
        "T",
        "logged",
        "L-logged",
        make_timestamp("09:00", DAY_BEFORE),
        make_timestamp("23:59"),
    )
    builder.attempt(
        "T",
        "logged",
        "L-logged",
        make_timestamp("10:00", DAY_BEFORE),
        make_timestamp("00:00"),
    )
    builder.attempt("T", "failed", "L-failed", coll_flg="N")
    builder.attempt(
        "T", "other day", "L-other day", collected=make_timestamp(day=DAY_BEFORE)
    )
    bank = builder.bank(spark, tmp_path)
    assert collect_sorted(link_origins(get_charged_debits(bank), bank.collections)) == [
        (DAY, None, None, None, None, make_acid("failed")),
        (DAY, None, None, None, None, make_acid("other day")),
        (DAY, None, None, None, None, make_acid("unlogged")),
        (DAY, "logged", "T", DAY_BEFORE, 2, make_acid("logged")),
    ]


@pytest.fixture(scope="module")
def receipts_dir(tmp_path_factory):
    builder = BankDataBuilder.opened("0001", "0009", "0010")
    builder.account("no customer", customer_id="")
    builder.account("deposit", account_type="TDA")
    builder.account("other book", le_book="02")
    for customer, bvn in [
        ("C-0001", "22000000001"),
        ("C-0001", "NULL"),
        ("D000", "22000000002"),
    ]:
        builder.add("rpt_customer_bvn", customer_id=customer, bvn=bvn)
    builder.levied("plain", "0009", "0001", "12345.67")
    builder.levied("back", "0001", "0009")
    builder.levied(
        "older",
        "0009",
        "0001",
        when=make_timestamp(day=date(2023, 1, 2)),
        charged=make_timestamp(),
    )
    builder.levied("two payers", "0009", "0001")
    builder.leg("two payers", 3, "D", "0010", 1)
    builder.levied("clearing and customer", CLEARING_ACCOUNT, "0001")
    builder.leg("clearing and customer", 3, "D", "no customer", 1)
    builder.levied(
        "cash",
        TILL_ACCOUNT,
        "0001",
        tran_type="C",
        pstd_user_id="CDCI",
        tran_particular="WEB",
    )
    builder.levied(
        "pos",
        CLEARING_ACCOUNT,
        "0001",
        pstd_user_id="CDCI",
        tran_particular="pos kiosk",
    )
    builder.levied(
        "web", "0009", "0001", pstd_user_id="CDCI", tran_particular="WEB shop"
    )
    builder.levied("unlogged second payee", "0009", "0001")
    builder.leg("unlogged second payee", 3, "C", "0001", 1)
    for _ in range(2):
        builder.levied("all repeated", "0009", "0001")
    builder.charge("again", "0001")
    builder.attempt("all repeated", "0001", "again")
    builder.levied("dropped: deleted", "0009", "0001", del_flg="Y")
    builder.levied("dropped: unknown if deleted", "0009", "0001", del_flg="")
    builder.levied("dropped: abroad", "0009", "0001", bank_id="XA")
    builder.levied("dropped: deposit", "0009", "deposit")
    builder.levied("dropped: other book", "0009", "other book")
    builder.levied("dropped: no local payer", "other book", "0001")
    return builder.write(tmp_path_factory.mktemp("receipts"))


@pytest.fixture(scope="module")
def detail(spark, receipts_dir):
    bank = Bank.from_parquet(spark, receipts_dir)
    return collect_by_key(
        build_detail_rows(bank, build_levied_receipts(bank), "category"), "tran_id"
    )


def test_detail_row_has_all_expected_values(detail):
    assert detail["plain"].asDict() == {
        "week_date": DAY,
        "receiving_bank_account_number": "0001",
        "receiving_bank_account_name": "Holder of 0001",
        "receiving_bvn": "NULL",
        "sender_account_number": "0009",
        "sender_account_name": "Holder of 0009",
        "sender_bvn": None,
        "payment_type": 2,
        "date_of_transaction": DAY,
        "amount": Decimal("12345.67"),
        "account_type": 2,
        "account_class": 3,
        "country": "NG",
        "le_book": "01",
        "tran_id": "plain",
        "part_tran_srl_num": 2,
        "category": "INTRABANK",
    }


def test_detail_keeps_only_undeleted_receipts_on_levied_local_accounts_with_sender(
    detail,
):
    assert not [tran_id for tran_id in detail if tran_id.startswith("dropped")]
    assert {"unlogged second payee", "all repeated"} <= detail.keys()


def test_receipt_is_reported_under_charge_date(detail):
    assert detail["older"].week_date == DAY
    assert detail["older"].date_of_transaction == date(2023, 1, 2)


def test_sender_is_max_account_number_regardless_of_amount(detail):
    assert detail["two payers"].sender_account_number == "0010"


def test_only_sender_bvn_skips_literal_null_string(detail):
    assert (detail["plain"].receiving_bvn, detail["back"].sender_bvn) == (
        "NULL",
        "22000000001",
    )


@pytest.mark.parametrize(
    "name, payer", [("cash", TILL_ACCOUNT), ("clearing and customer", "no customer")]
)
def test_non_customer_sender_keeps_only_account_name(detail, name, payer):
    row = detail[name]
    assert (row.sender_account_number, row.sender_bvn) == (None, None)
    assert row.sender_account_name == f"Holder of {payer}"


def test_category_precedence_is_cash_then_card_then_interbank(detail):
    categories = [
        detail[tran_id].category for tran_id in ("cash", "pos", "clearing and customer")
    ]
    assert categories == ["CASH", "WEB", "INTERBANK"]


def test_rules_are_configurable(spark, receipts_dir):
    rules = Rules(pos_category="POS", account_type_codes={"SBA": 2, "TDA": 4})
    receipts = collect_by_key(
        build_levied_receipts(Bank.from_parquet(spark, receipts_dir, rules)), "tran_id"
    )
    assert (receipts["pos"].category, receipts["web"].category) == ("POS", "WEB")
    assert receipts["dropped: deposit"].account_type == 4


def test_expand_legs_deduplicates_repeated_legs_and_links(spark, receipts_dir):
    bank = Bank.from_parquet(spark, receipts_dir)
    legs = expand_legs(bank, materialize_all_links(bank)).where(
        "tran_id = 'all repeated'"
    )
    assert collect_sorted(legs, "part_tran_srl_num", "foracid") == [
        (1, "0009"),
        (2, "0001"),
    ]


def test_select_customer_bvns(spark):
    bvns_by_customer = {
        "a": ["1", "NULL", "null"],
        "b": ["Null"],
        "c": ["1", "N/A", " NULL"],
    }
    rows = [
        (customer, bvn) for customer, bvns in bvns_by_customer.items() for bvn in bvns
    ]
    result = select_customer_bvns(spark.createDataFrame(rows, ["customer_id", "bvn"]))
    assert collect_sorted(result) == [
        ("a", "1", "null"),
        ("b", None, "Null"),
        ("c", "N/A", "N/A"),
    ]


@pytest.fixture(scope="module")
def states_bank(spark, tmp_path_factory):
    builder = BankDataBuilder()
    for account_no in "12345":
        builder.account(account_no, vision_ouc=f"NG01BR000{account_no}RT")
    for account_no, corp_id in [
        ("1", "FIRM"),
        ("1", None),
        ("2", ""),
        ("3", None),
        ("4", "FIRM"),
    ]:
        builder.add(
            "crm_accounts", orgkey=f"C-{account_no}", bank_id="NG", corp_id=corp_id
        )
    builder.add("crm_accounts", orgkey="C-5", bank_id="XA")
    for branch, state in [
        ("1", "East"),
        ("1", "East"),
        ("1", "West"),
        ("2", ""),
        ("3", "NA"),
    ]:
        builder.add("pwt_wht_states", sol_id=f"000{branch}", state=state)
    return builder.bank(spark, tmp_path_factory.mktemp("states"))


def test_state_report_counts_receipt_per_matching_crm_and_branch_row(
    spark, states_bank
):
    receipts = [(DAY, account_no) for account_no in "12345"]
    detail = spark.createDataFrame(
        receipts, ["week_date", "receiving_bank_account_number"]
    )
    assert collect_sorted(state_report(states_bank, detail)) == [
        (DAY, "East", 2, 2, 4, 200),
        (DAY, "NA", 1, 2, 3, 150),
        (DAY, "West", 1, 1, 2, 100),
    ]


def test_account_dimension_has_one_state_and_segment_per_account(states_bank):
    assert collect_sorted(
        build_account_dimension(states_bank), "account_no", "state", "segment"
    ) == [
        ("1", "West", "CORPORATE"),
        ("2", "NA", "INDIVIDUAL"),
        ("3", "NA", "INDIVIDUAL"),
        ("4", "NA", "CORPORATE"),
        ("5", "NA", "UNKNOWN"),
    ]


def test_merchant_totals_cover_every_date_and_allow_fractional_counts(spark, tmp_path):
    builder = BankDataBuilder.opened()
    before_cutoff = date(2019, 9, 17)
    builder.add(
        "htd", **builder.settlement("repeated", "STAMP DUTY POS:", "62.51", del_flg="Y")
    )
    builder.settlement("by a customer", "STAMP DUTY WEB", 50, tran_sub_type="CI")
    builder.settlement("unposted", "STAMP DUTY WEB", 50, pstd_flg="N")
    builder.settlement(
        "too early", "STAMP DUTY WEB", 50, make_timestamp(day=before_cutoff)
    )
    bank = builder.bank(spark, tmp_path)
    assert collect_sorted(aggregate_merchant_totals(bank, bank.business_dates)) == [
        ("POS_MERCHANT", None, None, before_cutoff),
        ("POS_MERCHANT", Decimal("2.5004"), Decimal("125.02"), DAY),
        ("WEB_MERCHANT", None, None, before_cutoff),
        ("WEB_MERCHANT", None, None, DAY),
    ]
