"""Ledger codes, currency classes and account sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side marker of an active (asset) account: Cyrillic capital A, U+0410.
# Anything else, Latin "A" included, is passive.
ACTIVE_SIDE = "А"
# Numeric ISO codes counted as roubles: the current 643 and the legacy 810.
ROUBLE_CODES = ("643", "810")
# The ledger account is the first five digits of a 20-digit account number.
LEDGER_PREFIX_LEN = 5


def ledger_code(account_number: Column) -> Column:
    """The ledger account as five-character text."""
    return F.substring(account_number, 1, LEDGER_PREFIX_LEN)


def ledger_number(account_number: Column) -> Column:
    """The ledger account as a number; NULL when the prefix is not numeric."""
    return ledger_code(account_number).try_cast("bigint")


def currency_class(code: Column) -> Column:
    """'RUB' for rouble codes, 'VAL' (foreign currency) for anything else."""
    return F.when(code.isin(*ROUBLE_CODES), F.lit("RUB")).otherwise(F.lit("VAL"))


def side_sign(char_type: Column) -> Column:
    """+1 for an active account, -1 otherwise."""
    return F.when(char_type == F.lit(ACTIVE_SIDE), F.lit(1)).otherwise(F.lit(-1))

