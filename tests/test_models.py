"""Tests for model accuracy on held-out data and for label leakage."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from levybook import Bank, examples, Rules
from levybook.definitions import build_definition_sql
from levybook.models import classifier, queries
from levybook.models.narratives import score_unlisted_accounts
from levybook.models.outliers import score_unusual_receipts
from levybook.rules import INTERBANK_ACCOUNTS
from levybook.stages.receipts import RECEIPTS_SCHEMA
from tests.support.books import CLEARING_ACCOUNT, DAY, BankDataBuilder, make_timestamp
from tests.support.compare import connect_duckdb, collect_by_key, collect_sorted
from tests.support.messy import generate_dirty_data


def area_under_curve(labels, scores):
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    positive = np.array(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def labelled_scores(predictions, label_col):
    labels, scores = zip(*predictions.select(label_col, "score").collect())
    assert all(0 <= score <= 1 for score in scores)
    return labels, scores


def test_corporate_model_meets_auc_threshold(spark, large_dir):
    predictions = queries.corporate_customer_model(spark, large_dir)
    holdout_df = predictions.where("held_out AND label IS NOT NULL")
    assert area_under_curve(*labelled_scores(holdout_df, "label")) >= 0.85


def test_corporate_model_scores_all_customers_without_label_leakage(
    spark, messy_dir, tmp_path
):
    builder = generate_dirty_data()
    for record in builder.tables["crm_accounts"]:
        if record["orgkey"].endswith(("0", "5")):
            record["corp_id"] = None if record["corp_id"] else "FIRM"
    before = collect_by_key(
        queries.corporate_customer_model(spark, messy_dir), "customer_id"
    )
    after = collect_by_key(
        queries.corporate_customer_model(spark, builder.write(tmp_path)), "customer_id"
    )

    sql = "SELECT customer_id FROM accounts_dly WHERE country = 'NG' AND le_book = '01'"
    customers = {row[0] for row in connect_duckdb(messy_dir).sql(sql).fetchall()} - {
        None,
        "",
        "D000",
    }
    assert before.keys() == customers
    assert any(
        before[customer_id].label != after[customer_id].label
        for customer_id in customers
    )
    for customer_id, row in before.items():
        assert row.held_out == (row.label is None or customer_id.endswith(("0", "5")))
        assert 0 <= row.score == after[customer_id].score <= 1


def test_collection_failure_model_is_accurate_and_calibrated(spark, large_dir):
    labels, scores = labelled_scores(
        examples.collection_failure_model(spark, large_dir), "failed"
    )
    assert area_under_curve(labels, scores) >= 0.6
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.04)


def test_receipt_failure_score_ignores_own_and_later_attempts(
    spark, messy_dir, tmp_path
):
    builder = generate_dirty_data()
    for attempt in builder.tables["stamp_duty"]:
        if attempt["tran_date"] and attempt["tran_date"].date() >= DAY:
            attempt.update(coll_flg="N", chrg_tran_id=None)
    before, after = (
        collect_sorted(
            examples.collection_failure_model(spark, data_dir).where(
                f"tran_date <= '{DAY}'"
            )
        )
        for data_dir in (messy_dir, builder.write(tmp_path))
    )
    assert before != after
    assert [(*key, score) for *key, _, score in before] == [
        (*key, s) for *key, _, s in after
    ]


def test_interbank_model_meets_auc_threshold(spark, large_dir):
    predictions = examples.interbank_narrative_model(spark, large_dir)
    assert area_under_curve(*labelled_scores(predictions, "label")) >= 0.9


def test_interbank_model_scores_each_credit_once_using_only_full_narrative(
    spark, tmp_path
):
    builder = BankDataBuilder.opened("1", "2")
    holdout_time = make_timestamp(day=date(2023, 11, 20))
    for i in range(10):
        builder.payment(f"I{i}", CLEARING_ACCOUNT, "1", tran_particular=f"INWARD {i}")
        builder.payment(f"O{i}", "2", "1", tran_particular=f"RENT {i}")
    narratives = {
        "upper": "INWARD 7",
        "lower": "inward 7",
        "other": "RENT 7",
        "none": None,
    }
    narratives |= {
        "empty": "",
        "long": "x " * 3000,
        "long, then a hint": "x " * 3000 + "INWARD",
    }
    for tran_id, narrative in [*narratives.items()] * 2:
        payer = CLEARING_ACCOUNT if tran_id == "upper" else "2"
        builder.payment(
            tran_id, payer, "1", when=holdout_time, tran_particular=narrative
        )
    rows = collect_by_key(
        examples.interbank_narrative_model(spark, builder.write(tmp_path)), "tran_id"
    )

    assert {tran_id for tran_id, row in rows.items() if row.label == 1} == {"upper"}
    assert rows["upper"].score == rows["lower"].score > 0.5 > rows["other"].score
    assert 0 <= rows["none"].score == rows["empty"].score <= 1
    assert rows["long, then a hint"].score > rows["long"].score


def test_unlisted_clearing_account_is_flagged(spark, small_dir):
    suffixes = tuple(
        suffix for suffix in INTERBANK_ACCOUNTS["NGN"] if suffix != "2528070"
    )
    rules = Rules(interbank_accounts=INTERBANK_ACCOUNTS | {"NGN": suffixes})
    scored = score_unlisted_accounts(
        Bank.from_parquet(spark, small_dir, rules)
    ).collect()
    assert len(scored) > 1
    assert [row.foracid for row in scored if row.suspect and row.credits >= 10] == [
        "NGN00002528070"
    ]


def test_forecast_beats_state_mean_baseline(spark, large_dir):
    sql = f"SELECT state, coll_day, collections FROM ({build_definition_sql('stream_state_totals')})"
    counts = {
        (state, day): n
        for state, day, n in connect_duckdb(large_dir).sql(sql).fetchall()
    }
    baseline = Counter()
    for (state, day), collections in counts.items():
        if DAY - timedelta(days=28) < day <= DAY:
            baseline[state] += collections / 28
    rows = examples.state_levy_forecast(spark, large_dir).collect()

    assert len(rows) == 7 * len({state for state, day in counts if day <= DAY})
    assert all(row.actual == counts.get((row.state, row.coll_day), 0) for row in rows)
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= 0.85 * sum(
        abs(baseline[row.state] - row.actual) for row in rows
    )


def test_forecast_does_not_use_future_data(spark, messy_dir, tmp_path):
    builder = generate_dirty_data()
    log = builder.tables["stamp_duty"]
    log[:] = [row for row in log if row["coll_date"] and row["coll_date"].date() <= DAY]
    with_future, without_future = (
        collect_sorted(examples.state_levy_forecast(spark, data_dir).drop("actual"))
        for data_dir in (messy_dir, builder.write(tmp_path))
    )
    assert with_future == without_future
    assert min(forecast for *_, forecast in without_future) >= 0


def test_forecast_includes_state_with_only_old_collections(spark, tmp_path):
    builder = BankDataBuilder.opened("1")
    builder.add("pwt_wht_states", sol_id="0001", state="Old")
    builder.attempt("T", "1", "L", make_timestamp(day=DAY - timedelta(days=900)))
    builder.attempt("T", "elsewhere", "L")
    forecast_df = examples.state_levy_forecast(spark, builder.write(tmp_path))
    (_, recent), (_, old) = collect_sorted(forecast_df.groupBy("state").min("forecast"))
    assert recent > old > 0


def test_fit_warns_when_max_iterations_reached(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 1)
    with pytest.warns(RuntimeWarning, match="No convergence"):
        examples.collection_failure_model(spark, messy_dir)


def test_segments_are_compact_and_converged(spark, large_dir):
    accounts = queries.receiver_segments(spark, large_dir).toPandas()
    log_features = np.log1p(accounts[["receipts", "mean_amount"]])
    points = np.hstack(
        [log_features, accounts[["cash_share", "web_share", "interbank_share"]]]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment_ids = accounts["segment"].to_numpy()
    assert set(segment_ids) == set(range(6))

    centroids = np.array([points[segment_ids == i].mean(axis=0) for i in range(6)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segment_ids]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= (points**2).sum() / 2


def test_fewer_receivers_than_segments(spark, tmp_path):
    builder = BankDataBuilder.opened("1", "2", "3")
    builder.levied("T1", "3", "1", -20_000)
    builder.levied("T2", "3", "2", 20_000)
    rows = collect_sorted(queries.receiver_segments(spark, builder.write(tmp_path)))
    assert rows == [(account_no, 1, 20_000, 0, 0, 0, 0) for account_no in "12"]


def test_outlier_receipts_score_highest_with_correct_reason(spark):
    def make_receipt(tran_id, account, **overrides):
        defaults = {
            "tran_id": tran_id,
            "receiving_bank_account_number": account,
            "amount": Decimal(20_000),
            "entered_at": make_timestamp("10:00"),
            "category": "INTRABANK",
            "debited_account": "employer",
        }
        return defaults | overrides

    outliers = {
        "AMOUNT": {"amount": Decimal(90_000_000)},
        "HOUR": {"entered_at": make_timestamp("03:00")},
        "CHANNEL": {"category": "CASH"},
        "SENDER": {"debited_account": "stranger"},
    }
    all_overrides = {
        name: value
        for overrides in outliers.values()
        for name, value in overrides.items()
    }
    rows = [
        make_receipt(reason, "saver", **overrides)
        for reason, overrides in outliers.items()
    ]
    rows += [make_receipt(f"salary {i}", "saver") for i in range(200)]
    rows += [
        make_receipt(f"usual there {i}", "night club", **all_overrides)
        for i in range(20)
    ]
    scored = collect_by_key(
        score_unusual_receipts(spark.createDataFrame(rows, RECEIPTS_SCHEMA)), "tran_id"
    )

    assert len(scored) == len(rows)
    assert [scored[reason].main_reason for reason in outliers] == list(outliers)
    inliers = [row for tran_id, row in scored.items() if tran_id not in outliers]
    assert min(scored[reason].score for reason in outliers) > max(
        row.score for row in inliers
    )
    assert scored["AMOUNT"].review and not any(row.review for row in inliers)


def test_outlier_model_scores_every_receipt_in_dirty_data(spark, messy_dir):
    receipt_count = len(
        connect_duckdb(messy_dir)
        .sql(build_definition_sql("backfill_detail"))
        .fetchall()
    )
    scores = [
        score
        for (score,) in collect_sorted(
            queries.unusual_receipts(spark, messy_dir), "score"
        )
    ]
    assert len(scores) == receipt_count
    assert np.isfinite(scores).all() and scores[0] >= 0
