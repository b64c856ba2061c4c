"""Detect receipts that are outliers for their account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    greatest,
    hour,
    lit,
    ln,
    when,
)

from levybook.operators.joins import build_lookup_table
from levybook.rules import CATEGORIES
from levybook.stages.receipts import DETAIL_KEY
from levybook.storage.scratch import WorkingTable, materialize

ACCOUNT_COLUMN = "receiving_bank_account_number"

# Weight, in receipts, of the bank-wide prior used to smooth each account's baseline.
PRIOR_RECEIPTS = 5

# Variance floor for log amounts, so that accounts with a constant amount tolerate small deviations.
MIN_VARIANCE = 0.01

# Categorical features: three-hour buckets of the day, and the known categories plus "other".
FEATURE_CARDINALITIES = {"hour": 8, "channel": len(CATEGORIES) + 1}

# Per-receipt expressions that are summed into each account's baseline statistics.
STAT_EXPRESSIONS = {
    "receipts": "1",
    "sizes": "size",
    "squares": "size * size",
    "strangers": "stranger",
    **{
        f"{feature}_{n}": f"int({feature} = {n})"
        for feature in FEATURE_CARDINALITIES
        for n in range(FEATURE_CARDINALITIES[feature])
    },
}


def score_unusual_receipts(
    receipts: DataFrame, review_threshold: float = 8.0
) -> DataFrame:
    """Score how anomalous each receipt is for its account by amount, hour, channel and sender.

    Each surprisal is the natural log of the likelihood ratio of a typical receipt to this one.
    The account baseline is leave-one-out, so an outlier cannot mask itself. ``score`` is the sum
    of the four surprisals, ``main_reason`` names the largest, and ``review`` flags scores of at
    least ``review_threshold``.
    """
    surprisals = {
        "amount": _amount_surprisal(),
        **{
            feature: _categorical_surprisal(feature)
            for feature in FEATURE_CARDINALITIES
        },
        "sender": _sender_surprisal(),
    }
    scored = _with_baseline_stats(receipts).select(
        *DETAIL_KEY,
        "amount",
        *(
            F.round(expr, 4).alias(f"{name}_surprise")
            for name, expr in surprisals.items()
        ),
    )
    score = F.round(sum(col(f"{name}_surprise") for name in surprisals), 4)
    reasons = (
        F.expr(f"({name}_surprise AS size, '{name.upper()}' AS name)")
        for name in surprisals
    )
    return scored.withColumns(
        {
            "score": score,
            "main_reason": greatest(*reasons)["name"],
            "review": score >= review_threshold,
        }
    )


def _with_baseline_stats(receipts: DataFrame) -> DataFrame:
    """Return receipt features with `STAT_EXPRESSIONS` summed per ``account`` and for the ``bank``.

    ``stranger`` flags receipts whose sender has paid the account exactly once.
    """
    features = receipts.select(
        *DETAIL_KEY,
        "amount",
        "debited_account",
        F.expr("CAST(ln(1 + abs(amount)) AS DECIMAL(8,4)) AS size"),
        (hour("entered_at") * FEATURE_CARDINALITIES["hour"] / 24)
        .cast("int")
        .alias("hour"),
        array_position(lit(list(CATEGORIES)), col("category"))
        .cast("int")
        .alias("channel"),
    )
    with WorkingTable() as working_table:
        features = working_table.store(features)
        payer_key = [ACCOUNT_COLUMN, "debited_account"]
        payers = build_lookup_table(
            features, payer_key, F.expr("int(count(*) = 1) AS stranger")
        )
        enriched = materialize(features.join(payers, payer_key).drop("debited_account"))
    sum_exprs = (
        f"CAST(sum({sql}) AS DOUBLE) AS {name}"
        for name, sql in STAT_EXPRESSIONS.items()
    )
    stats = F.expr(f"struct({', '.join(sum_exprs)})")
    baselines = build_lookup_table(enriched, [ACCOUNT_COLUMN], stats.alias("account"))
    return enriched.join(baselines, ACCOUNT_COLUMN).withColumn(
        "bank", enriched.agg(stats).scalar()
    )


def _smoothed_mean(stat_name: str) -> Column:
    """Return the account's leave-one-out mean of a statistic, shrunk towards the bank-wide mean."""
    leave_one_out_sum = f"account.{stat_name} - {STAT_EXPRESSIONS[stat_name]}"
    prior = f"{PRIOR_RECEIPTS} * bank.{stat_name} / bank.receipts"
    return F.expr(
        f"({leave_one_out_sum} + {prior}) / (account.receipts - 1 + {PRIOR_RECEIPTS})"
    )


def _amount_surprisal() -> Column:
    """Return half the squared z-score of the log amount."""
    mean = _smoothed_mean("sizes")
    variance = greatest(_smoothed_mean("squares") - mean**2, lit(MIN_VARIANCE))
    return (col("size") - mean) ** 2 / variance / 2


def _categorical_surprisal(feature: str) -> Column:
    """Return the log frequency ratio of the account's most common value to the receipt's value."""
    shares = array(
        *(
            _smoothed_mean(f"{feature}_{n}")
            for n in range(FEATURE_CARDINALITIES[feature])
        )
    )
    return ln(array_max(shares) / shares[col(feature)])


def _sender_surprisal() -> Column:
    """Return the negative log of the account's one-time sender rate, or 0 for a repeat sender."""
    return when(col("stranger") == 1, ln(1 / _smoothed_mean("strangers"))).otherwise(
        0.0
    )
