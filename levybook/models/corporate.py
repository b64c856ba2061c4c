"""Classify customers as corporate or individual from their banking behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, hour, lit

from levybook.functions.money import CREDIT, DEBIT
from levybook.models.classifier import fit_probability_expression
from levybook.operators.joins import build_lookup_table
from levybook.sources.bank import Bank
from levybook.sources.schemas import LOCAL_LEG_KEY
from levybook.stages.customers import with_segment
from levybook.storage.scratch import materialize

ACCOUNT_TYPES = ("CAA", "ODA", "SBA", "TDA", "LAA")

# Per-leg expressions that are summed by account and then by customer.
LEG_TOTALS = {
    "legs": "1",
    "credits": f"int({CREDIT})",
    "debits": f"int({DEBIT} AND NOT fee)",
    "credit_size": f"if({CREDIT}, size, 0)",
    "debit_size": f"if({DEBIT} AND NOT fee, size, 0)",
    "cash_legs": "int(cash)",
    "electronic_legs": "int(electronic)",
    "weekend_legs": "int(weekday(tran_date) >= 5)",
    "office_hour_legs": "int(hour BETWEEN 8 AND 17)",
}

FEATURES = {
    "accounts": "ln(accounts)",
    **{f"{acct_type} share": f"{acct_type} / accounts" for acct_type in ACCOUNT_TYPES},
    "foreign currency share": "foreign_accounts / accounts",
    "receives": "credits > 0",
    "pays": "debits > 0",
    "credits": "ln(1 + credits)",
    "debits": "ln(1 + debits)",
    "typical credit": "try_divide(credit_size, credits)",
    "typical debit": "try_divide(debit_size, debits)",
    "cash share": "cash_legs / legs",
    "electronic share": "electronic_legs / legs",
    "weekend share": "weekend_legs / legs",
    "office hours share": "office_hour_legs / legs",
}


def build_customer_features(bank: Bank) -> DataFrame:
    """Aggregate account and leg totals per customer. Names and IDs are not used as features."""
    rules = bank.rules
    legs = bank.local_legs.select(
        *LOCAL_LEG_KEY,
        "acid",
        "part_tran_type",
        expr("CAST(ln(1 + abs(tran_amt)) AS DECIMAL(8,4)) AS size"),
        expr("tran_type = 'C' AS cash"),
        hour("rcre_time").alias("hour"),
        (col("tran_amt") <= rules.levy).alias("fee"),
        (col("pstd_user_id") == rules.channel_user).alias("electronic"),
    ).distinct()
    activity = build_lookup_table(
        legs,
        ["acid"],
        *(expr(f"sum({sql}) AS {name}") for name, sql in LEG_TOTALS.items()),
    )
    return (
        bank.local_accounts.where(col("customer_id") != rules.house_customer)
        .join(
            activity.withColumnRenamed("acid", "internal_acid"), "internal_acid", "left"
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"),
            count_if(col("currency") != rules.local_currency).alias("foreign_accounts"),
            *(
                expr(f"count_if(account_type = '{acct_type}') AS {acct_type}")
                for acct_type in ACCOUNT_TYPES
            ),
            *(F.sum(name).alias(name) for name in LEG_TOTALS),
        )
    )


def score_corporate_customers(bank: Bank) -> DataFrame:
    """Predict the probability that each customer is corporate.

    Customers without a record are ``held_out`` from training. So is a fifth of the rest (IDs
    ending in 0 or 5), which serves as the evaluation set.
    """
    customers = with_segment(build_customer_features(bank), bank).withColumns(
        {
            "label": expr(
                "CASE segment WHEN 'CORPORATE' THEN 1 WHEN 'INDIVIDUAL' THEN 0 END"
            ),
            "held_out": expr(
                "segment = 'UNKNOWN' OR right(customer_id, 1) IN ('0', '5')"
            ),
            "weight": lit(1),
        }
    )
    customers = materialize(customers)
    score = fit_probability_expression(
        customers.where("NOT held_out"), FEATURES, penalty=0.001
    )
    return customers.select("customer_id", "label", "held_out", score.alias("score"))
