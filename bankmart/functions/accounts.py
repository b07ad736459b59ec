"""Expressions for classifying accounts by number, type and currency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Account type codes are Cyrillic letters; the Latin "A" looks identical but is not a valid code.
ASSET = "А"
LIABILITY = "П"

# Current and legacy numeric currency codes for the rouble.
ROUBLE_CODES = ("643", "810")

LEDGER_ACCOUNT_LENGTH = 5


def debit_sign(account_type_col: str) -> Column:
    """Return 1 if a debit increases the balance (assets), -1 if it decreases it (liabilities), else null."""
    account_type = col(account_type_col)
    return when(account_type == ASSET, 1).when(account_type == LIABILITY, -1)


def is_rouble(currency_code_col: str) -> Column:
    return col(currency_code_col).isin(*ROUBLE_CODES)


def ledger_account_sql(account_number_col: str) -> str:
    """Return SQL for the chart-of-accounts code that an account is reported under."""
    return f"left({account_number_col}, {LEDGER_ACCOUNT_LENGTH})"
