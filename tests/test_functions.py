"""Tests for column functions. All narratives and numbers are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from levybook import Rules
from levybook.functions import accounts, codes, dates, narratives

RULES = Rules()


@pytest.fixture
def check(spark):
    """Provide a function that asserts a column's expected value for each input ``a`` or ``(a, b)``."""

    def assert_column_values(column, expected):
        inputs = [
            case if isinstance(case, tuple) else (case, None) for case in expected
        ]
        results = (
            spark.createDataFrame(inputs, "a string, b string").select(column).collect()
        )
        assert {case: row[0] for case, row in zip(expected, results)} == expected

    return assert_column_values


def make_timestamps_df(spark, *timestamps):
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "time string"
    )
    return df.select(col("time").cast("timestamp_ntz"))


def test_account_patterns_require_currency_prefix_and_matching_suffix(check):
    expected = {
        "NGN00002509558": True,
        "NGN2509558": True,
        "USD771220433": True,
        "GBP771220433": False,
        "ngn00002509558": False,
        "NGN000025095580": False,
        "NGN00002509558 ": False,
        "NGN00002509558\n": False,
        None: None,
    }
    check(accounts.matches_account_patterns("a", RULES.interbank_accounts), expected)


def test_empty_pattern_list_matches_nothing(check):
    check(accounts.matches_account_patterns("a", {"NGN": ()}), {"NGN1": False})


def test_extract_branch_code(check):
    expected = {"NG01BR0087RT": "0087", "NG01BR00": "00", "NG01BR": None, None: None}
    check(accounts.extract_branch_code("a"), expected)


def test_valid_bvn_is_eleven_ascii_digits_and_not_all_zeros(check):
    invalid_bvns = [
        "00000000000",
        "2200000000",
        "22000000001\n",
        " 2200000001",
        "١" * 11,
        "N/A",
        None,
    ]
    check(
        accounts.is_valid_bvn("a"),
        {"22000000001": True} | dict.fromkeys(invalid_bvns, False),
    )


def test_payment_type(check):
    expected = {
        ("CDCI", "POS kiosk"): 1,
        ("CDCI", "webshop"): 1,
        ("CDCI", " POS"): 3,
        ("CDCI", "ATM\nPOS"): 3,
        ("CDCI", None): 3,
        ("cdci", "POS"): 2,
        (None, "POS"): 2,
    }
    check(codes.payment_type("a", "b", RULES), expected)


def test_foreign_currency_takes_precedence_over_account_type(check):
    expected = {
        ("CAA", "NGN"): 1,
        ("ODA", "NGN"): 1,
        ("SBA", None): 2,
        ("SBA", "USD"): 3,
        ("CAA", "ngn"): 3,
        ("TDA", "NGN"): None,
    }
    check(codes.account_type_code("a", "b", RULES), expected)


def test_merchant_category_requires_exact_prefix(check):
    expected = {
        "STAMP DUTY POS:1": "POS_MERCHANT",
        "STAMP DUTY WEB": "WEB_MERCHANT",
        "STAMP DUTY POS 1": None,
        "Stamp Duty WEB": None,
        None: None,
    }
    check(narratives.merchant_category("a", RULES), expected)


def test_extract_date_at_position(check):
    expected = {
        "STAMP DUTY WEB: 18-09-2019": date(2019, 9, 18),
        "STAMP DUTY WEB: 18/-09-019": date(2019, 9, 18),
        "STAMP DUTY WEB: 8-09-2019 late": date(2019, 9, 8),
        "STAMP DUTY WEB: 18th-099-20199": date(2019, 9, 18),
        "STAMP DUTY WEB: 29-02-2024": date(2024, 2, 29),
        "STAMP DUTY WEB: 10-10-1582": date(1582, 10, 10),
        "STAMP DUTY WEB: 29-02-2023": None,
        "STAMP DUTY WEB: 18-9-2019": None,
        "STAMP DUTY WEB: 18/09/2019": None,
        "STAMP DUTY WEB: 01-01-0000": None,
        "STAMP DUTY WEB-18-09-2019": None,
        "STAMP DUTY WEB": None,
        None: None,
    }
    check(narratives.extract_date_at_position("a", 17), expected)


def test_extract_first_date(check):
    expected = {
        "for 18/11/2023": date(2023, 11, 18),
        "1-9-019 and 2-9-2019": date(2019, 9, 1),
        "18/-09--2019.": date(2019, 9, 18),
        "31-11-2023 or 30-11-2023": None,
        "118-11-2023": None,
        "18-11-20234": None,
        None: None,
    }
    check(narratives.extract_first_date("a"), expected)


@pytest.mark.parametrize(
    "given", ["2023-11-19", "19-NOV-2023", "19nov2023", datetime(2023, 11, 19, 8)]
)
def test_parse_run_date_accepts_supported_formats(given):
    assert dates.parse_run_date(given) == date(2023, 11, 19)


def test_parse_run_date_defaults_to_yesterday():
    assert dates.parse_run_date() == date.today() - timedelta(days=1)


def test_parse_run_date_rejects_invalid_date():
    with pytest.raises(ValueError, match="31-NOV-2023"):
        dates.parse_run_date("31-NOV-2023")


def test_timestamp_date_filter_covers_full_days(spark):
    timestamps_df = make_timestamps_df(
        spark,
        "2023-11-04 00:00:00",
        "2023-11-05 12:00:00",
        "2023-11-06 23:59:59.999999",
        None,
    )
    days = [date(2023, 11, 6), date(2023, 11, 4)]
    assert [
        row.time.day
        for row in timestamps_df.where(
            dates.is_timestamp_on_dates("time", days)
        ).collect()
    ] == [4, 6]
    assert timestamps_df.where(dates.is_timestamp_on_dates("time", [])).isEmpty()


def test_hour_start_ignores_session_timezone_dst(spark):
    dst_gap_df = make_timestamps_df(spark, "2023-03-12 02:30:00")
    assert dst_gap_df.select(dates.hour_start("time")).first()[0] == datetime(
        2023, 3, 12, 2
    )


def test_seconds_between_rounds_down(check):
    start, end = (col(name).cast("timestamp_ntz") for name in "ab")
    expected = {
        ("2023-11-05 00:00:00", "2023-11-05 03:00:00.9"): 10_800,
        ("2023-11-05 00:00:00.1", "2023-11-05 00:00:00"): -1,
    }
    check(dates.seconds_between(start, end), expected)
