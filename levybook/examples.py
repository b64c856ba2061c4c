"""Example queries for the November 2023 sample data.

Elsewhere, run dates default to yesterday and secrets have no default. These wrappers call the
queries that take those parameters with values suited to the sample data.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from levybook.audit import queries as audit
from levybook.models import queries as models
from levybook.plans import queries as plans

RUN_DATE = date(2023, 11, 19)
DAY_AFTER_LEDGER_END = date(2023, 11, 27)

# Dummy value for the examples, not a real secret.
SECRET = b"example-secret"


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals of all six outputs for `RUN_DATE`."""
    return plans.daily_run(spark, data_dir, RUN_DATE)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restart recovery scenario for `RUN_DATE` and the previous day."""
    return plans.daily_run_restart(spark, data_dir, RUN_DATE)


def daily_detail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for `RUN_DATE`."""
    return plans.daily_detail_load(spark, data_dir, RUN_DATE)


def daily_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state report for `RUN_DATE`."""
    return plans.daily_state_report(spark, data_dir, RUN_DATE)


def daily_summary_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for `RUN_DATE` by category and original date."""
    return plans.daily_summary_by_date(spark, data_dir, RUN_DATE)


def daily_summary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall summary for `RUN_DATE`."""
    return plans.daily_summary_total(spark, data_dir, RUN_DATE)


def pseudonymised_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst export, pseudonymised with the example `SECRET`."""
    return plans.pseudonymised_detail_export(spark, data_dir, SECRET)


def uncollected_levy_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levy outstanding at the end of the sample ledger."""
    return audit.uncollected_levy_ageing(spark, data_dir, DAY_AFTER_LEDGER_END)


def collection_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict collection failure risk, training on data up to a week before `RUN_DATE`."""
    return models.collection_failure_model(
        spark, data_dir, RUN_DATE - timedelta(weeks=1)
    )


def interbank_narrative_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the narratives dated after `RUN_DATE`."""
    return models.interbank_narrative_model(spark, data_dir, RUN_DATE)


def state_levy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the levy by state for the week after `RUN_DATE`."""
    return models.state_levy_forecast(spark, data_dir, RUN_DATE)
