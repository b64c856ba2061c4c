"""Schema definitions and schema validation for the seven source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from levybook.functions.money import AMOUNT

TEXT = StringType()
LONG = LongType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a column is missing or has the wrong data type."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS = {
    # Ledger legs.
    "htd": columns(
        tran_id=TEXT,
        part_tran_srl_num=LONG,
        tran_date=DATE,
        value_date=DATE,
        pstd_date=LOCAL_TIME,
        rcre_time=LOCAL_TIME,
        tran_amt=AMOUNT,
        acid=TEXT,
        tran_particular=TEXT,
        part_tran_type=TEXT,
        pstd_flg=TEXT,
        del_flg=TEXT,
        pstd_user_id=TEXT,
        tran_type=TEXT,
        tran_sub_type=TEXT,
        bank_id=TEXT,
    ),
    # Log of levy collection attempts.
    "stamp_duty": columns(
        foracid=TEXT,
        tran_id=TEXT,
        tran_date=LOCAL_TIME,
        part_tran_srl_num=LONG,
        coll_date=LOCAL_TIME,
        chrg_tran_id=TEXT,
        coll_flg=TEXT,
    ),
    # Account master of the core banking system.
    "gam": columns(
        acid=TEXT, foracid=TEXT, acct_name=TEXT, schm_type=TEXT, cif_id=TEXT
    ),
    # Warehouse snapshot of the accounts.
    "accounts_dly": columns(
        account_no=TEXT,
        internal_acid=TEXT,
        customer_id=TEXT,
        account_name=TEXT,
        account_type=TEXT,
        currency=TEXT,
        country=TEXT,
        le_book=TEXT,
        vision_ouc=TEXT,
    ),
    # Customer bank verification numbers (BVNs).
    "rpt_customer_bvn": columns(customer_id=TEXT, bvn=TEXT),
    # Customer records.
    "crm_accounts": columns(orgkey=TEXT, bank_id=TEXT, corp_id=TEXT),
    # Branch-to-state mapping.
    "pwt_wht_states": columns(sol_id=TEXT, state=TEXT),
}

# String columns that are never empty in the sources.
REQUIRED_TEXT_COLUMNS = {
    "htd": {"tran_id", "acid", "part_tran_type", "bank_id"},
    "gam": {"acid", "foracid"},
    "accounts_dly": {"account_no", "country", "le_book"},
    "crm_accounts": {"orgkey", "bank_id"},
}

# Ledger rows with the same LEG_KEY are duplicates. The LOCAL keys apply within a single bank_id.
LOCAL_TRANSACTION_KEY = ["tran_date", "tran_id"]
LOCAL_LEG_KEY = [*LOCAL_TRANSACTION_KEY, "part_tran_srl_num"]
TRANSACTION_KEY = ["bank_id", *LOCAL_TRANSACTION_KEY]
LEG_KEY = ["bank_id", *LOCAL_LEG_KEY]

# Join keys put tran_id first because Spark sorts fastest on a high-cardinality leading column.
LOCAL_TRANSACTION_JOIN_KEY = ["tran_id", "tran_date"]
LOCAL_LEG_JOIN_KEY = [*LOCAL_TRANSACTION_JOIN_KEY, "part_tran_srl_num"]
TRANSACTION_JOIN_KEY = [*LOCAL_TRANSACTION_JOIN_KEY, "bank_id"]
LEG_JOIN_KEY = [*LOCAL_LEG_JOIN_KEY, "bank_id"]


def enforce_schema(df: DataFrame, source: str) -> DataFrame:
    """Select a source's columns in schema order, or raise `SchemaError` listing all mismatches."""
    schema = SOURCE_SCHEMAS[source]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(schema.names)


def blanks_to_null(df: DataFrame, source: str) -> DataFrame:
    """Convert empty strings to null, since extracts use them to represent missing values."""
    required_columns = REQUIRED_TEXT_COLUMNS.get(source, ())
    return df.selectExpr(
        *(
            (
                f"nullif({field.name}, '') AS {field.name}"
                if field.dataType == TEXT and field.name not in required_columns
                else field.name
            )
            for field in SOURCE_SCHEMAS[source]
        )
    )
