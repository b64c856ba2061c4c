"""Incremental reloads of the detail table for late-arriving ledger and log rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from levybook.functions.dates import is_date_in
from levybook.functions.money import DEBIT
from levybook.operators.changes import compare_versions
from levybook.operators.joins import collect_distinct_values, semi_join
from levybook.plans.loads import BatchLoader
from levybook.plans.warehouse import Warehouse
from levybook.sources.bank import Bank
from levybook.sources.schemas import LOCAL_TRANSACTION_JOIN_KEY
from levybook.stages.links import normalize_log_dates
from levybook.stages.receipts import DETAIL_SCHEMA, build_detail_rows
from levybook.storage.scratch import WorkingTable, materialize
from levybook.storage.tables import PartitionedTable


def find_affected_run_dates(bank: Bank, late_data: Bank) -> list[date]:
    """Return the run dates whose detail may be affected by the rows in ``late_data``.

    A late charge leg affects its own date. A late receipt leg affects the dates of the charges
    logged for that receipt. A late log row affects the date of the charge it references. The log
    and ledger are first filtered by this small set of transaction IDs.
    """
    charge_key = ["chrg_tran_id", "coll_day"]
    with WorkingTable() as transactions_table, WorkingTable() as charges_table:
        late_transactions = transactions_table.store(
            late_data.local_legs.select(LOCAL_TRANSACTION_JOIN_KEY).distinct()
        )
        collections = normalize_log_dates(
            bank.with_ids("stamp_duty", late_transactions).collections
        )
        linked_charges = semi_join(
            collections, late_transactions, LOCAL_TRANSACTION_JOIN_KEY
        ).select(charge_key)
        affected_charges = charges_table.store(
            linked_charges.union(
                normalize_log_dates(late_data.collections).select(charge_key)
            ).distinct()
        )
        legs = bank.with_ids(
            "htd", affected_charges.selectExpr("chrg_tran_id AS tran_id")
        ).posted_legs
        debits = legs.where(DEBIT).selectExpr(
            "tran_date",
            "tran_id AS chrg_tran_id",
            "CAST(pstd_date AS DATE) AS coll_day",
        )
        charge_dates = semi_join(debits, affected_charges, charge_key).select(
            "tran_date"
        )
        return collect_distinct_values(
            charge_dates.union(late_data.posted_legs.select("tran_date")), "tran_date"
        )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the detail rows added and removed for each ``week_date`` that changed."""
    counts = compare_versions(before.select(DETAIL_SCHEMA.names), after, "week_date")
    return counts.where("rows_added + rows_removed > 0").drop(
        "rows_before", "rows_after"
    )


def apply_changes(
    detail_table: PartitionedTable, rebuilt_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Overwrite the ``dates`` partitions with ``rebuilt_df`` and return a change report.

    The report gives the row counts before and after, and the rows added and removed, for every
    date in the table. Only changed partitions are rewritten, so the operation is idempotent.
    """
    with WorkingTable() as working_table:
        rebuilt_df, existing_df = working_table.store(rebuilt_df), detail_table.read()
        changes = count_changes(
            existing_df.where(is_date_in("week_date", dates)), rebuilt_df
        )
        existing_counts = existing_df.groupBy("week_date").agg(
            count("*").alias("rows_before")
        )
        report = materialize(
            existing_counts.join(changes, "week_date", "full").fillna(0)
        )
        if changed_dates := collect_distinct_values(
            report.where("rows_added + rows_removed > 0"), "week_date"
        ):
            detail_table.replace(
                rebuilt_df.where(is_date_in("week_date", changed_dates)), changed_dates
            )
    return report.selectExpr(
        "week_date",
        "rows_before",
        "rows_before + rows_added - rows_removed AS rows_after",
        "rows_added",
        "rows_removed",
    )


def _build_affected_dates_loader(
    bank: Bank, warehouse: Warehouse, late_data: Bank
) -> BatchLoader:
    loader = BatchLoader(bank, warehouse, find_affected_run_dates(bank, late_data))
    loader.supersede_daily_runs()
    return loader


def reload_late_rows(bank: Bank, warehouse: Warehouse, late_data: Bank) -> DataFrame:
    """Rebuild the detail partitions affected by ``late_data`` and write them with `apply_changes`.

    ``bank`` must contain all rows, including the late-arriving ones.
    """
    loader = _build_affected_dates_loader(bank, warehouse, late_data)
    rebuilt_df = build_detail_rows(bank, loader.receipts_from_sources())
    return apply_changes(warehouse.detail, rebuilt_df, loader.run_dates)


def refile_late_rows(bank: Bank, warehouse: Warehouse, late_data: Bank) -> DataFrame:
    """Like `reload_late_rows`, but also rebuild the affected dates' state reports and summaries."""
    loader = _build_affected_dates_loader(bank, warehouse, late_data)
    receipts = loader.stage_receipts(loader.receipts_from_sources())
    changes = apply_changes(
        warehouse.detail, build_detail_rows(bank, receipts), loader.run_dates
    )
    loader.load_all_summaries(receipts)
    return changes
