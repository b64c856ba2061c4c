"""Row-by-row builder for source tables. All names, numbers and narratives are synthetic."""

from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from levybook import Bank, Rules
from levybook.sources.schemas import SOURCE_SCHEMAS

DAY = date(2023, 11, 19)
DAY_BEFORE = date(2023, 11, 18)

LEVY_ACCOUNT = "NGN00002508080"
CLEARING_ACCOUNT = "NGN00002509558"
CORRESPONDENT_ACCOUNT = "USD00001220433"
TILL_ACCOUNT = "NGN00001000001"
MERCHANT_ACCOUNT = "1022334931"


def make_timestamp(time_of_day="12:00", day=DAY):
    """Combine an ISO time string and a date into a naive local timestamp."""
    return datetime.combine(day, time.fromisoformat(time_of_day))


def make_acid(number):
    """Return the internal account ID (``acid``) for an account number."""
    return f"A-{number}"


def write_rows(source, rows, path):
    """Write rows to a single Parquet file using the source's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[source])), path
    )


class BankDataBuilder:
    """Builder for the seven source tables. Keyword arguments override default column values."""

    def __init__(self):
        self.tables = {source: [] for source in SOURCE_SCHEMAS}

    @classmethod
    def opened(cls, *account_numbers):
        """Create a builder with the bank's internal accounts and one savings account per number."""
        builder = cls()
        for number in (
            LEVY_ACCOUNT,
            CLEARING_ACCOUNT,
            CORRESPONDENT_ACCOUNT,
            TILL_ACCOUNT,
            MERCHANT_ACCOUNT,
        ):
            builder.account(number, customer_id="D000", account_type="OAB")
        for number in account_numbers:
            builder.account(number)
        return builder

    def add(self, source, **row):
        assert row.keys() <= set(SOURCE_SCHEMAS[source].names)
        self.tables[source].append(row)
        return row

    def warehouse_account(self, number, **overrides):
        defaults = {
            "account_no": number,
            "internal_acid": make_acid(number),
            "customer_id": f"C-{number}",
            "account_name": f"Holder of {number}",
            "account_type": "SBA",
            "currency": "NGN",
            "country": "NG",
            "le_book": "01",
            "vision_ouc": "NG01BR0001RT",
        }
        return self.add("accounts_dly", **defaults | overrides)

    def account(self, number, **overrides):
        """Add matching account rows to the core banking and warehouse tables."""
        row = self.warehouse_account(number, **overrides)
        self.add(
            "gam",
            acid=row["internal_acid"],
            foracid=number,
            acct_name=row["account_name"],
            schm_type=row["account_type"],
            cif_id=row["customer_id"],
        )

    def leg(self, tran_id, leg_no, side, number, amount, when=None, **overrides):
        when = when or make_timestamp()
        defaults = {
            "tran_id": tran_id,
            "part_tran_srl_num": leg_no,
            "tran_date": when.date(),
            "value_date": when.date(),
            "pstd_date": when,
            "rcre_time": when,
            "tran_amt": Decimal(amount),
            "acid": make_acid(number),
            "tran_particular": "TRANSFER",
            "part_tran_type": side,
            "pstd_flg": "Y",
            "del_flg": "N",
            "pstd_user_id": "TELLER",
            "tran_type": "T",
            "tran_sub_type": "CI",
            "bank_id": "NG",
        }
        return self.add("htd", **defaults | overrides)

    def payment(self, tran_id, payer, payee, amount=20_000, when=None, **overrides):
        """Debit the payer (leg 1) and credit the payee (leg 2). ``overrides`` apply to leg 2."""
        self.leg(tran_id, 1, "D", payer, amount, when)
        return self.leg(tran_id, 2, "C", payee, amount, when, **overrides)

    def charge(self, tran_id, number, when=None, **overrides):
        return self.payment(tran_id, number, LEVY_ACCOUNT, 50, when, **overrides)

    def attempt(
        self, receipt_id, number, charge_id, received=None, collected=None, **overrides
    ):
        """Add a collection attempt to the stamp duty log for leg 2 of a payment."""
        defaults = {
            "foracid": number,
            "tran_id": receipt_id,
            "tran_date": received or make_timestamp(),
            "part_tran_srl_num": 2,
            "coll_date": collected or received or make_timestamp(),
            "chrg_tran_id": charge_id,
            "coll_flg": "Y",
        }
        return self.add("stamp_duty", **defaults | overrides)

    def levied(
        self, tran_id, payer, payee, amount=20_000, when=None, charged=None, **overrides
    ):
        """Add a payment, its levy charge and the log row that links them."""
        self.payment(tran_id, payer, payee, amount, when, **overrides)
        self.charge(f"L-{tran_id}", payee, charged or when)
        self.attempt(tran_id, payee, f"L-{tran_id}", when, charged)

    def settlement(self, tran_id, narrative, amount, when=None, **overrides):
        defaults = {"tran_particular": narrative, "tran_sub_type": "BI"}
        return self.payment(
            tran_id,
            TILL_ACCOUNT,
            MERCHANT_ACCOUNT,
            amount,
            when,
            **defaults | overrides,
        )

    def write(self, output_dir):
        """Write the source tables to ``output_dir`` as Parquet and return the directory path."""
        for source, rows in self.tables.items():
            write_rows(source, rows, f"{output_dir}/{source}.parquet")
        return str(output_dir)

    def bank(self, spark, output_dir, **rules):
        return Bank.from_parquet(spark, self.write(output_dir), Rules(**rules))
