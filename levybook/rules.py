"""Levy business rules, grouped in one configuration object that every job receives."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# An account number matches if it starts with the currency code and ends with one of its suffixes.
AccountPatterns = Mapping[str, tuple[str, ...]]

# General-ledger accounts to which the levy is credited.
LEVY_ACCOUNTS = {"NGN": ("2508080",)}

# Clearing and correspondent accounts for incoming transfers from other banks.
INTERBANK_ACCOUNTS = {
    "NGN": (
        "2509558",
        "2528070",
        "2528071",
        "2527084",
        "2508303",
        "1210001",
        "2508058",
        "2508065",
        "1931114",
        "1211001",
        "1614059",
        "1931151",
    ),
    "USD": ("1220433", "1220434"),
    "GBP": ("1220432", "1220434"),
    "EUR": ("1220432", "1220435"),
}

# The levied account types (current, overdraft, savings) and their regulatory codes.
ACCOUNT_TYPE_CODES = {"CAA": 1, "ODA": 1, "SBA": 2}

# Receipt categories, in order of precedence.
CATEGORIES = ("CASH", "WEB", "INTERBANK", "INTRABANK")

# Fallback value for branches with no state.
UNKNOWN_STATE = "NA"


@dataclass(frozen=True)
class MerchantChannel:
    """A channel whose merchants settle the levy in bulk.

    Its credits have a narrative that starts with ``prefix`` and contains the settlement date
    starting at ``day_position`` (1-based).
    """

    category: str
    prefix: str
    day_position: int


@dataclass(frozen=True)
class Rules:
    """The levy amount, liability criteria and the bank's posting conventions."""

    levy: int = 50
    threshold: int = 10_000
    country: str = "NG"
    book: str = "01"
    local_currency: str = "NGN"
    house_customer: str = "D000"
    channel_user: str = "CDCI"
    pos_category: str = "WEB"
    account_class: int = 3
    foreign_account_code: int = 3
    account_type_codes: Mapping[str, int] = field(
        default_factory=ACCOUNT_TYPE_CODES.copy
    )
    levy_accounts: AccountPatterns = field(default_factory=LEVY_ACCOUNTS.copy)
    interbank_accounts: AccountPatterns = field(default_factory=INTERBANK_ACCOUNTS.copy)
    merchant_account: str = "1022334931"
    merchant_sub_type: str = "BI"
    merchant_since: date = date(2019, 9, 18)
    merchant_channels: tuple[MerchantChannel, ...] = (
        MerchantChannel("POS_MERCHANT", "STAMP DUTY POS:", 16),
        MerchantChannel("WEB_MERCHANT", "STAMP DUTY WEB", 17),
    )

    @property
    def correspondent_accounts(self) -> AccountPatterns:
        """The interbank accounts that are held in a foreign currency."""
        return {
            currency: suffixes
            for currency, suffixes in self.interbank_accounts.items()
            if currency != self.local_currency
        }


DEFAULT_RULES = Rules()
