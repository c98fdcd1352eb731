"""Declared tables: column types, required columns, text limits and keys.

One ``TableSpec`` per table of the three layers: detail tables loaded from
extracts, marts and reports computed from them, and the run audit.  The specs
drive conforming (cast by name), constraint checks and table creation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType, DataType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from ledgerkit.functions.money import MONEY, RATE

DATE, LONG, INT, TEXT, TS, BOOL = DateType(), LongType(), IntegerType(), StringType(), TimestampType(), BooleanType()


@dataclass(frozen=True)
class Col:
    name: str
    dtype: DataType
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key_first(self) -> list[str]:
        """Key columns, then the others in table order."""
        return [*self.key, *[n for n in self.names if n not in self.key]]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def col(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)


def _t(name, layer, cols, key=(), partition_by=()):
    dates = tuple(c.name for c in cols if isinstance(c.dtype, DateType))
    return TableSpec(name, layer, tuple(cols), tuple(key), tuple(partition_by), dates)


ACCOUNTS = _t("md_account_d", "ds", [
    Col("account_rk", LONG, True), Col("data_actual_date", DATE, True),
    Col("data_actual_end_date", DATE, True), Col("account_number", TEXT, True, 20),
    Col("char_type", TEXT, True, 30), Col("currency_rk", LONG, True),
    Col("currency_code", TEXT, True, 3),
], key=("account_rk", "data_actual_date"))

CURRENCIES = _t("md_currency_d", "ds", [
    Col("currency_rk", LONG, True), Col("data_actual_date", DATE, True),
    Col("data_actual_end_date", DATE), Col("currency_code", TEXT, max_len=3),
    Col("code_iso_char", TEXT, max_len=3),
], key=("currency_rk", "data_actual_date"))

RATES = _t("md_exchange_rate_d", "ds", [
    Col("data_actual_date", DATE, True), Col("data_actual_end_date", DATE),
    Col("currency_rk", LONG, True), Col("reduced_cource", RATE),
    Col("code_iso_num", TEXT, max_len=3),
], key=("data_actual_date", "currency_rk"))

LEDGERS = _t("md_ledger_account_s", "ds", [
    Col("ledger_account", LONG, True), Col("start_date", DATE, True), Col("end_date", DATE),
    Col("chapter", TEXT, max_len=30), Col("chapter_name", TEXT), Col("section_number", INT),
    Col("section_name", TEXT), Col("subsection_name", TEXT), Col("ledger1_account", LONG),
    Col("ledger1_account_name", TEXT), Col("ledger_account_name", TEXT),
    Col("characteristic", TEXT, max_len=30),
], key=("ledger_account", "start_date"))

POSTINGS = _t("ft_posting_f", "ds", [
    Col("oper_date", DATE, True), Col("credit_account_rk", LONG, True),
    Col("debet_account_rk", LONG, True), Col("credit_amount", MONEY), Col("debet_amount", MONEY),
])

BALANCES = _t("ft_balance_f", "ds", [
    Col("on_date", DATE, True), Col("account_rk", LONG, True), Col("currency_rk", LONG),
    Col("balance_out", MONEY),
], key=("on_date", "account_rk"))

TURNOVER_MART = _t("dm_account_turnover_f", "dm", [
    Col("on_date", DATE, True), Col("account_rk", LONG, True),
    Col("credit_amount", MONEY), Col("credit_amount_rub", MONEY),
    Col("debet_amount", MONEY), Col("debet_amount_rub", MONEY),
], key=("on_date", "account_rk"), partition_by=("on_date",))

BALANCE_MART = _t("dm_account_balance_f", "dm", [
    Col("on_date", DATE, True), Col("account_rk", LONG, True),
    Col("balance_out", MONEY), Col("balance_out_rub", MONEY),
], key=("on_date", "account_rk"), partition_by=("on_date",))

MEASURES = tuple(f"{m}_{p}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
                 for p in ("rub", "val", "total"))

_REPORT_COLS = [
    Col("from_date", DATE), Col("to_date", DATE), Col("chapter", TEXT, max_len=30),
    Col("ledger_account", TEXT, max_len=5), Col("characteristic", TEXT, max_len=30),
] + [Col(m, MONEY) for m in MEASURES]

REPORT = _t("dm_f101_round_f", "dm", _REPORT_COLS, key=("from_date", "ledger_account"),
            partition_by=("from_date",))
REPORT_COPY = _t("dm_f101_round_f_v2", "dm", _REPORT_COLS, key=("from_date", "ledger_account"))

AUDIT_EVENTS = _t("etl_log_events", "logs", [
    Col("event_id", LONG, True), Col("log_id", LONG, True), Col("process_name", TEXT, True, 255),
    Col("event_time", TS, True), Col("status", TEXT, True, 50), Col("rows_processed", LONG),
    Col("message", TEXT),
])

DETAIL_TABLES = (ACCOUNTS, CURRENCIES, RATES, LEDGERS, BALANCES, POSTINGS)
ALL_TABLES = DETAIL_TABLES + (TURNOVER_MART, BALANCE_MART, REPORT, REPORT_COPY, AUDIT_EVENTS)
BY_NAME = {t.name: t for t in ALL_TABLES}
