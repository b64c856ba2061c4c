"""Streaming versions of the daily batch stages."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, trunc
from pyspark.sql.types import StructType

from levybook.functions.dates import is_date_in, day_of
from levybook.functions.money import AMOUNT, CREDIT, DEBIT
from levybook.operators.joins import (
    collect_distinct_values,
    union_by_name,
    null_safe_anti_join,
)
from levybook.sources.bank import Bank
from levybook.sources.schemas import DATE, LOCAL_TIME, LONG, TEXT, columns
from levybook.stages.charges import (
    BATCH_KEY,
    get_charged_debits,
    find_matching_charges,
    get_levy_credits,
    pair_legs,
)
from levybook.stages.links import LINKS_SCHEMA, link_charges_to_receipts, link_origins
from levybook.stages.receipts import (
    DETAIL_KEY,
    DETAIL_SCHEMA,
    build_detail_rows,
    build_receipts_from_stored_links,
)
from levybook.storage.scratch import WorkingTable
from levybook.streaming.job import StreamJob
from levybook.streaming.tables import LOADS_PER_DAY, BatchKeys

CHARGE_LEG_SCHEMA = columns(
    tran_date=DATE,
    tran_id=TEXT,
    tran_amt=AMOUNT,
    part_tran_type=TEXT,
    part_tran_srl_num=LONG,
    acid=TEXT,
    pstd_date=LOCAL_TIME,
)

POSTING_DAYS_SCHEMA = columns(tran_date=DATE, posting_day=DATE, year=DATE)

COLLECTION_SCHEMA = columns(
    foracid=TEXT,
    tran_id=TEXT,
    tran_date=LOCAL_TIME,
    part_tran_srl_num=LONG,
    coll_date=LOCAL_TIME,
    chrg_tran_id=TEXT,
    posting_day=DATE,
)

CHARGE_LINKS_SCHEMA = StructType([*LINKS_SCHEMA, *columns(chrg_tran_id=TEXT)])

PAIR_SCHEMA = columns(
    tran_date=DATE,
    tran_id=TEXT,
    tran_amt=AMOUNT,
    cr_part_tran_srl_num=LONG,
    cr_acid=TEXT,
    dr_part_tran_srl_num=LONG,
    dr_acid=TEXT,
    dr_account=TEXT,
    dr_pstd_date=LOCAL_TIME,
)


def get_candidate_charge_legs(bank: Bank) -> DataFrame:
    """Return the posted legs that can be part of a charge: all debits, and levy account credits."""
    legs_df = bank.posted_legs.where(DEBIT).unionByName(get_levy_credits(bank))
    return legs_df.selectExpr(*CHARGE_LEG_SCHEMA.names)


def _get_posting_days(legs_df: DataFrame) -> DataFrame:
    """Return the distinct (business date, posting date) pairs of the debit legs.

    The collection log records only a charge's posting date, so this mapping determines which
    business dates a log row can affect.
    """
    postings_df = legs_df.where(DEBIT).select(
        "tran_date", day_of("pstd_date").alias("posting_day")
    )
    return postings_df.dropna().distinct()


class ChargePairs(StreamJob):
    """Pair levy credits with debits, appending each pair once, when its second leg arrives."""

    sources = ("htd",)

    def __init__(self, bank: Bank, root: str):
        super().__init__(bank, root)
        self.legs = self._journal("legs", CHARGE_LEG_SCHEMA, "tran_date", "tran_id")
        self.pairs = self._journal("pairs", PAIR_SCHEMA, "tran_date", "tran_id")

    def select(self, streaming_bank: Bank) -> DataFrame:
        return get_candidate_charge_legs(streaming_bank)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (dates := collect_distinct_values(batch_df, "tran_date")):
            return
        tran_ids = BatchKeys(batch_df, "tran_id")
        self.legs.record(batch_df.distinct(), dates)
        legs_df = self.legs.recall(tran_ids, dates)
        credits_df = legs_df.where(CREDIT).selectExpr(
            *BATCH_KEY, "part_tran_srl_num AS cr_part_tran_srl_num", "acid AS cr_acid"
        )
        debits_df = legs_df.where(DEBIT).selectExpr(
            *BATCH_KEY,
            "part_tran_srl_num AS dr_part_tran_srl_num",
            "acid AS dr_acid",
            "pstd_date AS dr_pstd_date",
        )
        accounts_df = self.bank.core_accounts.selectExpr(
            "acid AS dr_acid", "foracid AS dr_account"
        )
        pairs_df = pair_legs(
            credits_df.distinct(), debits_df.distinct().join(accounts_df, "dr_acid")
        )
        existing_df = self.pairs.recall(tran_ids, dates)
        self.pairs.record(
            null_safe_anti_join(pairs_df, existing_df, PAIR_SCHEMA.names), dates
        )

    def result(self) -> DataFrame:
        return self.pairs.read().select(PAIR_SCHEMA.names)


class OriginLinks(StreamJob):
    """Link charges to receipts, regardless of whether ledger or log rows arrive first.

    Both streams feed one query, so the tables have a single writer and a single checkpoint. Links
    are keyed by charge transaction ID, and each micro-batch recomputes only the IDs it contains.
    """

    sources = ("htd", "stamp_duty")

    def __init__(self, bank: Bank, root: str):
        super().__init__(bank, root)
        self.legs = self._journal("legs", CHARGE_LEG_SCHEMA, "tran_date", "tran_id")
        self.collections = self._journal(
            "log", COLLECTION_SCHEMA, "posting_day", "chrg_tran_id"
        )
        self.posting_days = self._table("posting_days", POSTING_DAYS_SCHEMA, "year")
        self.links = self._change_log(
            "links", CHARGE_LINKS_SCHEMA, "run_date", "chrg_tran_id"
        )

    def select(self, streaming_bank: Bank) -> DataFrame:
        legs_df = get_candidate_charge_legs(streaming_bank).select(
            struct("*").alias("leg")
        )
        collections_df = (
            streaming_bank.collections.dropna(
                subset=["foracid", "chrg_tran_id", "coll_date"]
            )
            .withColumn("posting_day", day_of("coll_date"))
            .select(struct(*COLLECTION_SCHEMA.names).alias("collection"))
        )
        return union_by_name(legs_df, collections_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_legs_df = batch_df.where("leg IS NOT NULL").select("leg.*")
        new_collections_df = batch_df.where("collection IS NOT NULL").select(
            "collection.*"
        )
        leg_dates = collect_distinct_values(new_legs_df, "tran_date")
        collection_dates = collect_distinct_values(new_collections_df, "posting_day")
        self.legs.record(new_legs_df.distinct(), leg_dates)
        self.collections.record(new_collections_df.distinct(), collection_dates)
        if leg_dates:
            new_postings_df = _get_posting_days(new_legs_df).withColumn(
                "year", trunc("tran_date", "year")
            )
            self.posting_days.upsert(new_postings_df, new_postings_df.columns)
        postings_df = self.posting_days.read()
        matched_postings_df = postings_df.where(
            is_date_in("posting_day", collection_dates)
        )
        if not (
            run_dates := {
                *leg_dates,
                *collect_distinct_values(matched_postings_df, "tran_date"),
            }
        ):
            return
        tran_ids = BatchKeys(
            batch_df.selectExpr("coalesce(leg.tran_id, collection.chrg_tran_id) AS id"),
            "id",
        )
        legs_df = self.legs.recall(tran_ids, run_dates)
        charges_df = find_matching_charges(
            self.bank, legs_df.where(DEBIT).distinct(), legs_df.where(CREDIT)
        )
        posting_dates = collect_distinct_values(
            postings_df.where(is_date_in("tran_date", run_dates)), "posting_day"
        )
        collections_df = self.collections.recall(tran_ids, posting_dates)
        self.links.put(
            link_origins(charges_df, collections_df, "chrg_tran_id"), run_dates
        )

    def result(self) -> DataFrame:
        return self.links.current().select(LINKS_SCHEMA.names).distinct()


class DetailLoad(StreamJob):
    """Load the detail table incrementally from the collection log, given a complete ledger.

    A log row can only add detail rows, so the table itself is the only state. For a small batch,
    the ledger is filtered to the referenced charges, and then to their receipts.
    """

    sources = ("stamp_duty",)

    def __init__(self, bank: Bank, root: str):
        super().__init__(bank, root)
        self.detail = self._table("detail", DETAIL_SCHEMA, "week_date")

    @cached_property
    def _postings(self) -> list[tuple[date, date]]:
        """Business and posting date pairs, cached so each batch reads only its own ledger dates."""
        return _get_posting_days(self.bank.posted_legs).collect()

    def select(self, streaming_bank: Bank) -> DataFrame:
        return streaming_bank.collections

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        collection_dates = collect_distinct_values(batch_df, day_of("coll_date"))
        run_dates = {
            run_date for run_date, day in self._postings if day in collection_dates
        }
        if not run_dates:
            return
        charge_ids_df = batch_df.selectExpr("chrg_tran_id AS tran_id").distinct()
        charges_df = get_charged_debits(
            self.bank.on_dates(run_dates).with_ids("htd", charge_ids_df), once=False
        )
        with WorkingTable() as scratch:
            links_df = scratch.store(link_charges_to_receipts(charges_df, batch_df))
            receipts_df = build_receipts_from_stored_links(
                self.bank.with_ids("htd", links_df), links_df
            )
            self.detail.insert_new(
                build_detail_rows(self.bank, receipts_df), DETAIL_KEY, run_dates
            )
        self.detail.compact(run_dates, LOADS_PER_DAY)

    def result(self) -> DataFrame:
        return self.detail.read()
