"""Report queries over all business dates in a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from levybook.reports import scenarios, statements, states, trends
from levybook.sources.bank import Bank
from levybook.stages.receipts import build_levied_receipts
from levybook.stages.summaries import state_report


def weekly_state_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily state reports into a weekly return, with subtotals and a grand total."""
    bank = Bank.from_parquet(spark, data_dir)
    return states.roll_up_weeks(state_report(bank, build_levied_receipts(bank)))


def top_levy_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by levy paid in each state."""
    bank = Bank.from_parquet(spark, data_dir)
    return states.rank_customers(bank, build_levied_receipts(bank))


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate levied receipts by sender state and receiver state."""
    bank = Bank.from_parquet(spark, data_dir)
    return states.sum_state_flows(bank, build_levied_receipts(bank))


def levy_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement with a running balance for every levy account."""
    return statements.list_levy_balances(Bank.from_parquet(spark, data_dir))


def remittance_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each day's levy was held before payout, and the amount outstanding."""
    return statements.age_held_levy(Bank.from_parquet(spark, data_dir))


def clearing_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily inflows and outflows for each interbank account."""
    return statements.sum_clearing_flows(Bank.from_parquet(spark, data_dir))


def merchant_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merchant levy by settlement date and booking date."""
    return statements.sum_settlement_lags(Bank.from_parquet(spark, data_dir))


def customer_levy_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's monthly statement of levied receipts and year-to-date levy."""
    bank = Bank.from_parquet(spark, data_dir)
    return statements.sum_customer_months(bank, build_levied_receipts(bank))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily levied receipts by category, with week-over-week change and a moving average."""
    bank = Bank.from_parquet(spark, data_dir)
    return trends.compute_category_trends(bank, build_levied_receipts(bank))


def collection_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report levy collection counts and delays by receipt date."""
    return trends.compute_cohort_metrics(Bank.from_parquet(spark, data_dir))


def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare levy revenue and liable account counts under alternative thresholds."""
    return scenarios.compare_thresholds(Bank.from_parquet(spark, data_dir))
