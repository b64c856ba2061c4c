"""Tests comparing sketch estimates and the audit sample with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

import pytest

from levybook import Bank
from levybook.audit.sampling import draw_stratified_sample
from levybook.sketches import estimates, queries
from tests.support.compare import (
    collect_multiset,
    connect_duckdb,
    collect_by_key,
    collect_sorted,
)


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_collections(data_dir):
    sql = "SELECT coll_date::DATE, foracid FROM stamp_duty WHERE coll_flg = 'Y'"
    return [row for row in connect_duckdb(data_dir).sql(sql).fetchall() if all(row)]


def test_levied_accounts_are_estimated_within_five_percent(spark, data_dir):
    collections = read_collections(data_dir)
    accounts_by_period = defaultdict(list)
    first_day = min(collections)[0]
    for day, account in collections:
        week_start = day - timedelta(days=day.weekday())
        for period in [("DAY", day), ("WEEK", week_start), ("ALL", first_day)]:
            accounts_by_period[period].append(account)
    assert collect_sorted(queries.approx_levied_accounts(spark, data_dir)) == [
        (*period, len(accounts), pytest.approx(len(set(accounts)), rel=0.05, abs=2))
        for period, accounts in sorted(accounts_by_period.items())
    ]


def test_date_range_distinct_estimate_is_accurate_and_ignores_duplicates(
    spark, large_dir
):
    bank = Bank.from_parquet(spark, large_dir)
    date_range = (date(2023, 11, 1), date(2023, 11, 10))
    bank_with_duplicates = bank.replacing(
        stamp_duty=bank.log.union(bank.log).repartition(5)
    )
    baseline, with_duplicates = (
        estimates.estimate_date_range(
            estimates.sketch_levied_accounts(source), *date_range
        ).first()
        for source in (bank, bank_with_duplicates)
    )
    exact_accounts = {
        account
        for day, account in read_collections(large_dir)
        if date_range[0] <= day <= date_range[1]
    }
    assert baseline.accounts == pytest.approx(len(exact_accounts), rel=0.05)
    assert tuple(with_duplicates) == (2 * baseline.log_rows, baseline.accounts)


def test_quantiles_are_input_values_within_rank_error(spark):
    rng = random.Random(0)
    minor_units = {
        "many": [int(rng.lognormvariate(14, 2)) for _ in range(40_000)],
        "tied": [5] * 99 + [-7],
        "one huge": [10**18 - 1],
        "two": [1, 2],
    }
    groups = {
        category: sorted(Decimal(value) / 100 for value in values)
        for category, values in minor_units.items()
    }
    rows = [
        (category, 1, amount)
        for category, amounts in groups.items()
        for amount in amounts
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(
        rows, "category string, account_type int, amount decimal(18,2)"
    )
    result = collect_by_key(estimates.estimate_amount_quantiles(df), "category")
    for category, amounts in groups.items():
        row, size = result[category], len(amounts)
        assert (row.receipts, row.min_amount, row.max_amount) == (
            size,
            amounts[0],
            amounts[-1],
        )
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in amounts
            assert bisect_left(amounts, row[column]) <= (quantile + 0.005) * size
            assert bisect_right(amounts, row[column]) >= (quantile - 0.005) * size


def test_approx_busiest_accounts_finds_all_heavy_hitters(spark, data_dir):
    sql = "SELECT acid, foracid, count(*) FROM htd LEFT JOIN gam USING (acid) GROUP BY ALL"
    exact_counts = connect_duckdb(data_dir).sql(sql).fetchall()
    total_legs = sum(leg_count for _, _, leg_count in exact_counts)
    heavy_hitters = collect_by_key(
        queries.approx_busiest_accounts(spark, data_dir), "acid"
    )
    for acid, foracid, leg_count in exact_counts:
        if acid in heavy_hitters:
            assert leg_count >= 0.004 * total_legs
            assert tuple(heavy_hitters[acid]) == (
                acid,
                foracid,
                pytest.approx(leg_count, abs=total_legs / 1000),
                total_legs,
            )
        else:
            assert leg_count < 0.005 * total_legs


@pytest.fixture(scope="module")
def receipts(spark):
    """Generate 196 WEB receipts and 4 CASH receipts for each of 50 dates."""
    return spark.range(10_000).selectExpr(
        "date_add(DATE '2023-01-01', int(id div 200)) AS week_date",
        "'1' AS receiving_bank_account_number",
        "DATE '2023-01-01' AS date_of_transaction",
        "concat('T', id) AS tran_id",
        "2L AS part_tran_srl_num",
        "if(id % 200 < 196, 'WEB', 'CASH') AS category",
        "id % 200 AS amount",
    )


def test_sample_is_uniform_and_weights_sum_to_stratum_size(receipts):
    sample = draw_stratified_sample(receipts, seed=7).collect()
    assert len({row.tran_id for row in sample}) == len(sample)
    sample_counts = Counter(
        (row.week_date, row.stratum_size, row.weight) for row in sample
    )
    assert Counter(
        (size, weight, n) for (_, size, weight), n in sample_counts.items()
    ) == {
        (196, 196 / 25, 25): 50,
        (4, 1, 4): 50,
    }
    ranks = [(row.amount + 0.5) / 196 for row in sample if row.category == "WEB"]
    assert mean(ranks) == pytest.approx(0.5, abs=0.05)


def test_sample_depends_on_seed_not_row_order(receipts):
    sample = collect_multiset(draw_stratified_sample(receipts, seed=7))
    assert (
        collect_multiset(draw_stratified_sample(receipts.repartition(3), seed=7))
        == sample
    )
    assert collect_multiset(draw_stratified_sample(receipts, seed=8)) != sample
