"""Row-level source validation, with a quarantine for invalid rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, explode, expr, lit, when

from levybook.functions.accounts import has_bvn_format
from levybook.operators.joins import build_lookup_table, union_by_name
from levybook.session import run_concurrently
from levybook.sources.bank import Bank
from levybook.sources.schemas import SOURCE_SCHEMAS

# Expected unique keys. Rules for these sources can use ``key_rows``, a duplicate key's row count.
EXPECTED_KEYS = {"crm_accounts": ["orgkey", "bank_id"], "pwt_wht_states": ["sol_id"]}


def build_validation_rules() -> dict[str, dict[str, Column]]:
    """Return the named failure conditions for each source. A null result counts as a pass."""
    return {
        "htd": {
            "leg_side": expr("part_tran_type NOT IN ('C', 'D')"),
            "leg_flags": expr(
                "(pstd_flg IN ('Y', 'N') AND del_flg IN ('Y', 'N')) IS NOT TRUE"
            ),
            "leg_amount": expr("tran_amt <= 0"),
            "leg_posting": expr("pstd_flg = 'Y' AND pstd_date IS NULL"),
        },
        "stamp_duty": {
            "log_receipt": expr(
                "foracid IS NULL OR tran_id IS NULL"
                " OR tran_date IS NULL OR part_tran_srl_num IS NULL"
            ),
            "log_collection": expr(
                "coll_flg = 'Y' AND (coll_date IS NULL OR chrg_tran_id IS NULL)"
            ),
        },
        "gam": {"account_customer": expr("cif_id IS NULL")},
        "accounts_dly": {
            "account_unit": expr("vision_ouc IS NULL OR length(vision_ouc) < 10")
        },
        "rpt_customer_bvn": {"bvn_format": ~has_bvn_format("bvn")},
        "crm_accounts": {"crm_repeat": expr("key_rows > 1")},
        "pwt_wht_states": {"branch_key": expr("sol_id IS NULL OR key_rows > 1")},
    }


def find_invalid_rows(bank: Bank, source: str, rules: dict[str, Column]) -> DataFrame:
    """Return the rows that fail validation, with the failed rule names in ``broken_rules``."""
    df = bank.table(source)
    if key := EXPECTED_KEYS.get(source):
        duplicate_keys = build_lookup_table(
            df, key, count("*").alias("key_rows")
        ).where("key_rows > 1")
        df = df.join(duplicate_keys, key, "left")
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    invalid_df = df.where(
        reduce(lambda acc, condition: acc | condition, rules.values())
    )
    return invalid_df.select(
        *SOURCE_SCHEMAS[source].names, failed_rules.alias("broken_rules")
    )


def validate_sources(bank: Bank, quarantine_dir: str) -> DataFrame:
    """Write each source's invalid rows to ``<quarantine_dir>/<source>``; return counts per rule.

    A missing or mistyped column raises `SchemaError` before anything is written. Quarantined rows
    are audit evidence, so the write fails if the path already exists.
    """
    bank.check_schemas()
    rules_by_source = build_validation_rules()

    def quarantine_invalid_rows(source: str) -> DataFrame:
        rules = rules_by_source[source]
        path = f"{quarantine_dir}/{source}"
        invalid_df = find_invalid_rows(bank, source, rules)
        invalid_df.write.parquet(path)
        quarantined_df = bank.spark.read.schema(invalid_df.schema).parquet(path)
        failures = quarantined_df.selectExpr(
            "explode(broken_rules) AS rule", "true AS failed"
        )
        row_count_df = bank.raw(source).selectExpr("count(*) AS checked")
        checked_counts = row_count_df.withColumn("rule", explode(lit(list(rules))))
        return union_by_name(failures, checked_counts).withColumn(
            "table_name", lit(source)
        )

    return (
        union_by_name(
            *run_concurrently(bank.spark, quarantine_invalid_rows, rules_by_source)
        )
        .groupBy("rule", "table_name")
        .agg(
            F.sum("checked").alias("rows_checked"), count("failed").alias("rows_failed")
        )
    )
