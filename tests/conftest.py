"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample sizes (sf0.001, sf0.01, sf0.1) and the odd
sample comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

LEDGER_TABLES = ["md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s", "ft_balance_f",
                 "ft_posting_f", "extract_lines", "report_adjustments", "etl_log_events"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]").appName("ledgerkit-tests")
         .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-tests-"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sample("odd")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()), key=repr)
