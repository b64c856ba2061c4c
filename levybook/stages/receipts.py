"""Build levied receipts and the detail table rows that report them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import IntegerType, StructType

from levybook.functions import codes
from levybook.functions.dates import day_of
from levybook.functions.money import AMOUNT, CREDIT, DEBIT
from levybook.operators.joins import collect_distinct_values
from levybook.sources.bank import Bank
from levybook.sources.schemas import (
    DATE,
    LOCAL_TIME,
    LONG,
    LOCAL_LEG_JOIN_KEY,
    LOCAL_TRANSACTION_JOIN_KEY,
    TEXT,
    columns,
)
from levybook.stages.charges import get_charged_debits
from levybook.stages.customers import get_accounts_with_bvns
from levybook.stages.legs import select_senders
from levybook.stages.links import RECEIPT_KEY_NOT_NULL, link_charges_to_receipts
from levybook.storage.scratch import materialize

RECEIPT_SOURCES = ("htd", "gam", "stamp_duty", "accounts_dly", "rpt_customer_bvn")

DETAIL_KEY = [
    "week_date",
    "receiving_bank_account_number",
    "date_of_transaction",
    "tran_id",
    "part_tran_srl_num",
]

DETAIL_SCHEMA = columns(
    week_date=DATE,
    receiving_bank_account_number=TEXT,
    receiving_bank_account_name=TEXT,
    receiving_bvn=TEXT,
    sender_account_number=TEXT,
    sender_account_name=TEXT,
    sender_bvn=TEXT,
    payment_type=IntegerType(),
    date_of_transaction=DATE,
    amount=AMOUNT,
    account_type=IntegerType(),
    account_class=IntegerType(),
    country=TEXT,
    le_book=TEXT,
    tran_id=TEXT,
    part_tran_srl_num=LONG,
)

RECEIPTS_SCHEMA = columns(
    week_date=DATE,
    receiving_bank_account_number=TEXT,
    date_of_transaction=DATE,
    tran_id=TEXT,
    part_tran_srl_num=LONG,
    amount=AMOUNT,
    entered_at=LOCAL_TIME,
    payment_type=IntegerType(),
    category=TEXT,
    account_type=IntegerType(),
    receiving_bank_account_name=TEXT,
    receiving_bvn=TEXT,
    receiver_customer=TEXT,
    receiver_branch=TEXT,
    debited_account=TEXT,
    sender_account_number=TEXT,
    sender_account_name=TEXT,
    sender_bvn=TEXT,
    sender_customer=TEXT,
    sender_branch=TEXT,
)

# The receipt columns used by the detail table, state reports and summaries.
STAGED_RECEIPTS_SCHEMA = StructType(
    [
        field
        for field in RECEIPTS_SCHEMA
        if field.name in (*DETAIL_SCHEMA.names, "category")
    ]
)


def build_receipts(bank: Bank, links: DataFrame) -> DataFrame:
    """Build one `RECEIPTS_SCHEMA` row per reportable link. ``links`` must be deduplicated.

    A link is reportable if it references a live credit leg on a local account of a levied type, in
    a transaction that has a sender. ``week_date`` is the run date. ``sender_account_number`` is
    ``debited_account`` for customer accounts and null for the bank's own accounts.
    """
    rules = bank.rules
    links = links.where(RECEIPT_KEY_NOT_NULL)
    credits = bank.local_legs.where(CREDIT).select(
        *LOCAL_LEG_JOIN_KEY,
        "acid",
        "tran_amt",
        "rcre_time",
        expr("tran_type = 'C' AS cash"),
        codes.starts_with_any("tran_particular", "POS").alias("pos"),
        codes.payment_type("pstd_user_id", "tran_particular", rules).alias(
            "payment_type"
        ),
    )
    receivers = (
        get_accounts_with_bvns(bank)
        .where(col("account_type").isin(list(rules.account_type_codes)))
        .withColumn(
            "account_type", codes.account_type_code("account_type", "currency", rules)
        )
        .selectExpr(
            "account_no AS foracid",
            "internal_acid AS acid",
            "account_type",
            "account_name AS receiving_bank_account_name",
            "lenient_bvn AS receiving_bvn",
            "customer_id AS receiver_customer",
            "sol_id AS receiver_branch",
        )
    )
    senders = select_senders(bank, links).selectExpr(
        *LOCAL_TRANSACTION_JOIN_KEY,
        "interbank",
        "strict_bvn",
        "account_no AS debited_account",
        "account_name AS sender_account_name",
        "customer_id AS sender_customer",
        "sol_id AS sender_branch",
    )
    is_from_customer = col("sender_customer") != rules.house_customer
    return (
        credits.dropDuplicates(LOCAL_LEG_JOIN_KEY)
        .join(links, LOCAL_LEG_JOIN_KEY)
        .join(senders, LOCAL_TRANSACTION_JOIN_KEY)
        .withColumns(
            {
                "category": codes.category(
                    "cash", "payment_type", "pos", "interbank", rules
                ),
                "sender_account_number": when(is_from_customer, col("debited_account")),
                "sender_bvn": when(is_from_customer, col("strict_bvn")),
            }
        )
        .join(receivers, ["foracid", "acid"])
        .withColumnsRenamed(
            {
                "run_date": "week_date",
                "foracid": "receiving_bank_account_number",
                "tran_date": "date_of_transaction",
                "tran_amt": "amount",
                "rcre_time": "entered_at",
            }
        )
        .selectExpr(*RECEIPTS_SCHEMA.names)
    )


def materialize_all_links(bank: Bank) -> DataFrame:
    """Materialize the links for all business dates, as each downstream stage reads them twice."""
    bank.check_schemas(*RECEIPT_SOURCES)
    return materialize(
        link_charges_to_receipts(get_charged_debits(bank, once=False), bank.collections)
    )


def build_levied_receipts(bank: Bank) -> DataFrame:
    """Build the levied receipts for all business dates."""
    return build_receipts(bank, materialize_all_links(bank))


def build_receipts_from_stored_links(bank: Bank, links: DataFrame) -> DataFrame:
    """Run `build_receipts` on a small set of materialized links, reading only their ledger dates."""
    return build_receipts(
        bank.on_dates(collect_distinct_values(links, "tran_date")), links
    )


def build_receipts_for_dates(bank: Bank, run_dates: Sequence[date]) -> DataFrame:
    """Build the levied receipts for ``run_dates``, scanning as few ledger dates as possible.

    A receipt may predate its charge, so the links are materialized first to determine which other
    ledger dates are needed.
    """
    bank.check_schemas(*RECEIPT_SOURCES)
    filtered_bank = bank.on_dates(run_dates)
    posting_dates = collect_distinct_values(
        filtered_bank.posted_legs.where(DEBIT), day_of("pstd_date")
    )
    collections = bank.logged_on(posting_dates).collections
    links = link_charges_to_receipts(
        get_charged_debits(filtered_bank, once=False), collections
    )
    return build_receipts_from_stored_links(bank, materialize(links))


def build_detail_rows(
    bank: Bank, receipts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project receipts to the regulator's layout, `DETAIL_SCHEMA`, followed by ``extra_columns``."""
    rules = bank.rules
    constants = {
        "account_class": rules.account_class,
        "country": rules.country,
        "le_book": rules.book,
    }
    detail_df = receipts.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return detail_df.selectExpr(*DETAIL_SCHEMA.names, *extra_columns)
