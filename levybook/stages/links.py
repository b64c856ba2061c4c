"""Link each charge to its originating receipt through the collection log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from levybook.operators.joins import build_lookup_table, union_by_name
from levybook.sources.schemas import DATE, LONG, TEXT, columns

# The log identifies a charge by charged account, charge transaction ID and posting date.
CHARGE_KEY = ["foracid", "chrg_tran_id", "coll_day"]
CHARGE_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in CHARGE_KEY)

# The log identifies a receipt by receiving account and original credit leg.
RECEIPT_KEY = ["foracid", "tran_date", "tran_id", "part_tran_srl_num"]
RECEIPT_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in RECEIPT_KEY)

LINKS_SCHEMA = columns(
    run_date=DATE,
    foracid=TEXT,
    tran_id=TEXT,
    tran_date=DATE,
    part_tran_srl_num=LONG,
    acid=TEXT,
)


def with_charge_key(charges: DataFrame) -> DataFrame:
    """Add the `CHARGE_KEY` columns used to join charges to the collection log."""
    return charges.selectExpr(
        "*",
        "dr_account AS foracid",
        "dr_tran_id AS chrg_tran_id",
        "CAST(dr_pstd_date AS DATE) AS coll_day",
    )


def normalize_log_dates(log: DataFrame) -> DataFrame:
    """Cast ``tran_date`` to a date, keep its timestamp as ``tran_time`` and add ``coll_day``."""
    return log.selectExpr(
        "* EXCEPT (tran_date)",
        "tran_date AS tran_time",
        "CAST(tran_date AS DATE) AS tran_date",
        "CAST(coll_date AS DATE) AS coll_day",
    )


def get_receipt_attempts(log: DataFrame) -> DataFrame:
    """Return the log rows with a complete receipt key, after `normalize_log_dates`."""
    return normalize_log_dates(log).where(RECEIPT_KEY_NOT_NULL)


def _get_logged_links(collections: DataFrame) -> DataFrame:
    """Return the distinct pairs of charge key and receipt key in ``collections``."""
    return (
        normalize_log_dates(collections)
        .selectExpr(*dict.fromkeys([*CHARGE_KEY, *RECEIPT_KEY]))
        .distinct()
    )


def link_origins(
    charges: DataFrame, collections: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the distinct originating receipts of the charges, per run date and ``acid``.

    ``extra_keys`` lists `CHARGE_KEY` columns to add to the output grain.
    A charge with no matching collection yields a row with null receipt columns. This outer join is
    written as an inner join plus an anti join so that Spark can split a skewed key on either side.
    """
    keyed_charges = with_charge_key(charges).selectExpr(
        "run_date", "dr_acid AS acid", *CHARGE_KEY
    )
    dated_charges = keyed_charges.where(CHARGE_KEY_NOT_NULL).distinct()
    undated_charges = keyed_charges.where("coll_day IS NULL")
    logged_links = _get_logged_links(collections)
    matched_df = dated_charges.join(logged_links, CHARGE_KEY).selectExpr(
        *LINKS_SCHEMA.names, *extra_keys
    )
    unmatched_df = dated_charges.join(
        build_lookup_table(logged_links, CHARGE_KEY), CHARGE_KEY, "left_anti"
    )
    all_unmatched_df = unmatched_df.unionByName(undated_charges).select(
        "run_date", "acid", *extra_keys
    )
    return union_by_name(matched_df, all_unmatched_df).distinct()


def get_receipt_links(origins: DataFrame) -> DataFrame:
    """Return the distinct ``run_date`` and `RECEIPT_KEY` of origins that reference a transaction.

    Downstream stages consume these links. The account and leg number may still be null.
    """
    linked_origins = origins.where("tran_date IS NOT NULL AND tran_id IS NOT NULL")
    return linked_origins.selectExpr("run_date", *RECEIPT_KEY).distinct()


def link_charges_to_receipts(charges: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute ``get_receipt_links(link_origins(...))``, skipping the work for unmatched charges.

    Charges are aggregated to one row per join key, so duplicates on either side cause no fan-out
    and each side is shuffled once.
    """
    run_dates = collect_set("run_date").alias("run_dates")
    run_dates_by_charge = with_charge_key(charges).groupBy(*CHARGE_KEY).agg(run_dates)
    matched_df = normalize_log_dates(collections).join(run_dates_by_charge, CHARGE_KEY)
    return get_receipt_links(matched_df.withColumn("run_date", explode("run_dates")))
