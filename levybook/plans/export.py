"""Pseudonymised export of levied receipts for analysts, with joinable tokens as party IDs."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import IntegerType

from levybook.functions.accounts import is_valid_bvn
from levybook.functions.money import AMOUNT
from levybook.sources.bank import Bank
from levybook.sources.schemas import DATE, TEXT, columns
from levybook.stages.customers import with_state
from levybook.storage.scratch import WorkingTable
from levybook.storage.tables import PartitionedTable

EXPORT_SCHEMA = columns(
    week_date=DATE,
    date_of_transaction=DATE,
    category=TEXT,
    account_type=IntegerType(),
    amount=AMOUNT,
    state=TEXT,
    receiver_token=TEXT,
    receiver_bvn_token=TEXT,
    sender_token=TEXT,
    sender_bvn_token=TEXT,
)

# SHA-256 block size and HMAC padding bytes (RFC 2104).
HMAC_BLOCK_BYTES = 64
INNER_PAD, OUTER_PAD = 0x36, 0x5C


class Pseudonymiser:
    """Generate HMAC-SHA-256 tokens using built-in Spark functions.

    The key is passed to tasks as a row of data, because Spark would expose a literal in its query
    plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: bytes):
        if not secret:
            raise ValueError("The secret must not be empty")
        key = (
            hashlib.sha256(secret).digest()
            if len(secret) > HMAC_BLOCK_BYTES
            else secret
        )
        padded_key = key.ljust(HMAC_BLOCK_BYTES, b"\0")
        pads = tuple(
            bytes(byte ^ pad for byte in padded_key) for pad in (INNER_PAD, OUTER_PAD)
        )
        rdd = spark.sparkContext.parallelize([(pads,)], 1)
        self._pads = spark.createDataFrame(
            rdd, "pads struct<inner binary, outer binary>"
        ).scalar()

    def token(self, text: Column) -> Column:
        """Return the lowercase hex HMAC of the UTF-8 encoded ``text``, or null for null input."""
        inner_hash = unhex(sha2(concat(self._pads["inner"], text.cast("binary")), 256))
        return sha2(concat(self._pads["outer"], inner_hash), 256)


def export_pseudonymised(
    bank: Bank, receipts: DataFrame, secret: bytes, path: str, min_accounts: int = 5
) -> DataFrame:
    """Overwrite the export at ``path`` with one `EXPORT_SCHEMA` row per receipt and return it.

    Placeholder bank verification numbers (BVNs) get a null token to prevent false matches. A state
    is suppressed on dates when it has fewer than ``min_accounts`` distinct receiving accounts.
    Tokens are long and incompressible, so they are computed after the last shuffle.
    """
    pseudonymiser = Pseudonymiser(bank.spark, secret)
    receiver = col("receiving_bank_account_number")
    identifiers = {
        "receiver_token": receiver,
        "receiver_bvn_token": when(is_valid_bvn("receiving_bvn"), col("receiving_bvn")),
        "sender_token": col("sender_account_number"),
        "sender_bvn_token": when(is_valid_bvn("sender_bvn"), col("sender_bvn")),
    }
    tokens = {
        name: pseudonymiser.token(identifier)
        for name, identifier in identifiers.items()
    }
    id_cols = ["receiving_bvn", "sender_account_number", "sender_bvn"]
    passthrough_cols = [name for name in EXPORT_SCHEMA.names if name not in tokens]
    receipts_with_state = with_state(receipts, bank, "receiver_branch")
    table = PartitionedTable(bank.spark, path, EXPORT_SCHEMA, "week_date")
    group_keys = ["week_date", "state"]
    with WorkingTable() as working_table:
        df = working_table.store(
            receipts_with_state.select(*passthrough_cols, receiver, *id_cols)
        )
        account_counts = df.groupBy(*group_keys).agg(
            count_distinct(receiver).alias("accounts")
        )
        masked_state = when(col("accounts") >= min_accounts, col("state"))
        masked = df.join(broadcast(account_counts), group_keys).withColumn(
            "state", masked_state
        )
        by_date = masked.hint("rebalance", "week_date").sortWithinPartitions(
            "week_date"
        )
        table.replace(by_date.withColumns(tokens), table.partitions(), grouped=True)
    return table.read()
