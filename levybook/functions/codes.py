"""Column functions for regulatory codes and receipt categories."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from levybook.rules import Rules

# Payment type codes used in the detail table.
CARD_PAYMENT = 1
BRANCH_PAYMENT = 2
ELECTRONIC_PAYMENT = 3


def starts_with_any(narrative_col: str, *prefixes: str) -> Column:
    """Check whether a narrative starts with any of the prefixes (case-insensitive)."""
    return col(narrative_col).rlike(rf"(?iu)\A(?:{'|'.join(prefixes)})")


def payment_type(posted_by_col: str, narrative_col: str, rules: Rules) -> Column:
    """Classify a ledger leg as a card, other electronic or branch payment."""
    is_card = starts_with_any(narrative_col, "WEB", "POS")
    electronic_type = when(is_card, CARD_PAYMENT).otherwise(ELECTRONIC_PAYMENT)
    return when(col(posted_by_col) == rules.channel_user, electronic_type).otherwise(
        BRANCH_PAYMENT
    )


def account_type_code(account_type_col: str, currency_col: str, rules: Rules) -> Column:
    """Map an account to its regulatory code. A non-null foreign currency overrides the type."""
    code = when(col(currency_col) != rules.local_currency, rules.foreign_account_code)
    account_type = col(account_type_col)
    for name, value in rules.account_type_codes.items():
        code = code.when(account_type == name, value)
    return code


def category(
    cash_col: str, payment_col: str, pos_col: str, interbank_col: str, rules: Rules
) -> Column:
    """Return a receipt's first matching category: cash, card, interbank or intrabank."""
    card_category = when(col(pos_col), rules.pos_category).otherwise("WEB")
    return (
        when(col(cash_col), "CASH")
        .when(col(payment_col) == CARD_PAYMENT, card_category)
        .when(col(interbank_col), "INTERBANK")
        .otherwise("INTRABANK")
    )
