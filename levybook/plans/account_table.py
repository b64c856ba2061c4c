"""The account dimension table, refreshed from each daily snapshot."""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from levybook.sources.bank import Bank
from levybook.stages.customers import ACCOUNT_SCHEMA, build_account_dimension
from levybook.storage.files import FileSystemClient
from levybook.storage.tables import PartitionedTable

ACCOUNTS_PER_BUCKET = 50_000

# Minimum default bucket count, also assumed for existing tables without a properties file.
MIN_BUCKETS = 16


class AccountTable:
    """Dimension with one row per local account. Accounts removed from the snapshot are retained.

    Updating an account rewrites its bucket. The number of ``buckets`` is fixed on the initial load
    and stored with the table. By default it is derived from the account count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        schema = StructType([*ACCOUNT_SCHEMA, StructField("bucket", IntegerType())])
        self._table = PartitionedTable(spark, path, schema, "bucket")
        self._wanted_buckets = buckets

    def refresh(self, bank: Bank) -> None:
        """Upsert new and changed accounts. An unchanged snapshot rewrites no files."""
        bucket = pmod(F.hash("account_no"), self._buckets(bank))
        self._table.upsert(
            build_account_dimension(bank).withColumn("bucket", bucket), ["account_no"]
        )

    def read(self) -> DataFrame:
        """Read the account dimension without its bucket column."""
        return self._table.read().drop("bucket")

    def _buckets(self, bank: Bank) -> int:
        properties_path = f"{self._table.path}/_properties.json"
        fs = FileSystemClient(bank.spark, properties_path)
        if fs.exists(properties_path):
            return json.loads(fs.read_text(properties_path))["buckets"]
        if self._table.partitions():
            return MIN_BUCKETS
        num_buckets = self._wanted_buckets or max(
            MIN_BUCKETS, math.ceil(bank.local_accounts.count() / ACCOUNTS_PER_BUCKET)
        )
        fs.write_text(properties_path, json.dumps({"buckets": num_buckets}))
        return num_buckets
