"""The bank's source tables and the derived views shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from levybook.functions.accounts import extract_branch_code, matches_account_patterns
from levybook.functions.dates import is_date_in
from levybook.operators.joins import filter_by_keys
from levybook.rules import DEFAULT_RULES, AccountPatterns, Rules
from levybook.session import run_concurrently
from levybook.sources.schemas import SOURCE_SCHEMAS, blanks_to_null, enforce_schema

LIVE_LEG_PREDICATE = "pstd_flg = 'Y' AND del_flg NOT IN ('Y', '')"

MAX_PUSHDOWN_IDS = 20_000


def source_path(data_dir: str, source: str) -> str:
    """Return the path of a source extract, which may be a single file or a directory."""
    return f"{data_dir}/{source}.parquet"


class Bank:
    """Provides access to the seven source tables and the business rules that apply to them.

    ``loader`` returns a source by name, so the tables may be files, catalog tables
    (``Bank(spark, spark.table)``) or anything else Spark reads. Each source is loaded and validated
    against its schema on first use. All views convert empty strings to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.rules = rules
        self._load = cache(loader)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> Bank:
        """Create a `Bank` that reads each source from ``<data_dir>/<source>.parquet``."""
        return cls(
            spark,
            lambda source: spark.read.parquet(source_path(data_dir, source)),
            rules,
        )

    def replacing(self, **overrides: DataFrame) -> Bank:
        """Return a copy with the given sources overridden, for example by a stream or a subset."""
        return Bank(
            self.spark,
            lambda source: (
                overrides[source] if source in overrides else self._load(source)
            ),
            self.rules,
        )

    def on_dates(self, dates: Iterable[date]) -> Bank:
        """Return a copy with the ledger filtered by business date, using partition pruning."""
        return self.replacing(htd=self.raw("htd").where(is_date_in("tran_date", dates)))

    def logged_on(self, dates: Iterable[date]) -> Bank:
        """Return a copy with the collection log filtered by collection date.

        Partition pruning applies if the log is partitioned by ``coll_day``, as it is in extracts.
        """
        log = self._load("stamp_duty")
        date_col = "coll_day" if "coll_day" in log.columns else "coll_date"
        return self.replacing(
            stamp_duty=log.where(is_date_in(f"CAST({date_col} AS DATE)", dates))
        )

    def with_ids(self, source: str, tran_ids: DataFrame) -> Bank:
        """Return a copy with the ledger or log prefiltered for a join on ``tran_id``.

        A small set of ``tran_ids`` is pushed down to the scan. A large set would add a shuffle on
        top of the join's, so above `MAX_PUSHDOWN_IDS` the source is left unfiltered.
        """
        if tran_ids.limit(MAX_PUSHDOWN_IDS + 1).count() > MAX_PUSHDOWN_IDS:
            return self
        filtered_df = filter_by_keys(self.raw(source), broadcast(tran_ids), "tran_id")
        return self.replacing(**{source: filtered_df})

    def check_schemas(self, *sources: str) -> None:
        """Load the given sources (default: all) concurrently; raise `SchemaError` on a mismatch."""
        pending = [
            source for source in sources or SOURCE_SCHEMAS if source not in self._opened
        ]
        run_concurrently(self.spark, self.raw, pending)

    def raw(self, source: str) -> DataFrame:
        """Return a source with its schema enforced and its values unchanged."""
        if source not in self._opened:
            self._opened[source] = enforce_schema(self._load(source), source)
        return self._opened[source]

    def table(self, source: str, predicate: Column | str | None = None) -> DataFrame:
        """Return a cleaned source. ``predicate`` applies to raw values so it can be pushed down."""
        df = self.raw(source)
        return blanks_to_null(df if predicate is None else df.where(predicate), source)

    @cached_property
    def ledger(self) -> DataFrame:
        """All ledger legs, including duplicates."""
        return self.table("htd")

    @cached_property
    def business_dates(self) -> DataFrame:
        """The distinct ``tran_date`` values in the ledger."""
        return self.ledger.select("tran_date").distinct()

    @cached_property
    def posted_legs(self) -> DataFrame:
        """The legs that were posted, even if they were deleted afterwards."""
        return self.table("htd", "pstd_flg = 'Y'")

    @cached_property
    def live_legs(self) -> DataFrame:
        """The posted, non-deleted legs. Excludes legs with a null or empty deletion flag."""
        return self.table("htd", LIVE_LEG_PREDICATE)

    @cached_property
    def local_legs(self) -> DataFrame:
        """The live legs of the reporting country."""
        return self.live_legs.where(col("bank_id") == self.rules.country)

    @cached_property
    def log(self) -> DataFrame:
        """All levy collection attempts, including duplicates."""
        return self.table("stamp_duty")

    @cached_property
    def collections(self) -> DataFrame:
        """The attempts that the log marks as collected."""
        return self.table("stamp_duty", "coll_flg = 'Y'")

    @cached_property
    def core_accounts(self) -> DataFrame:
        """The account master, one row per ``acid``."""
        return self.table("gam")

    @cached_property
    def customer_accounts(self) -> DataFrame:
        """The core accounts that belong to a known customer and not to the bank itself."""
        return self.table("gam", ~col("cif_id").isin(self.rules.house_customer, ""))

    @cached_property
    def levy_accounts(self) -> DataFrame:
        """The core accounts to which the levy is credited."""
        return self.accounts_fitting(self.rules.levy_accounts)

    def accounts_fitting(self, patterns: AccountPatterns) -> DataFrame:
        """Return the core accounts whose account number matches any of the patterns."""
        return self.core_accounts.where(matches_account_patterns("foracid", patterns))

    @cached_property
    def local_accounts(self) -> DataFrame:
        """The reporting book's accounts, one row per ``account_no``, with branch ``sol_id``."""
        is_local = (col("country") == self.rules.country) & (
            col("le_book") == self.rules.book
        )
        return self.table("accounts_dly", is_local).withColumn(
            "sol_id", extract_branch_code("vision_ouc")
        )

    @cached_property
    def bvns(self) -> DataFrame:
        """The bank verification number (BVN) records with a non-empty customer ID and BVN."""
        return self.table("rpt_customer_bvn", "customer_id != '' AND bvn != ''")

    @cached_property
    def customer_records(self) -> DataFrame:
        """The reporting country's customer records. A customer may have zero or more."""
        records = self.table("crm_accounts", col("bank_id") == self.rules.country)
        return records.selectExpr("orgkey AS customer_id", "corp_id")

    @cached_property
    def branches(self) -> DataFrame:
        """The manually maintained branch-to-state mapping. A branch may have zero or more rows."""
        return self.table("pwt_wht_states")
