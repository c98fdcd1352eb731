"""Read the typed detail tables from a folder of parquet tables.

Each table is read with column pruning left to Catalyst and conformed to its
declared types by name.  Keyed tables hold one row per key, as every load
leaves them, so reading them needs no shuffle.  Identical postings are
separate transactions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schemas as S


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    have = set(df.columns)
    return df.select(*[
        (F.col(c.name).cast(c.dtype) if c.name in have else F.lit(None).cast(c.dtype)).alias(c.name)
        for c in spec.columns
    ])


def read_detail(spark: SparkSession, base_dir: str, spec: S.TableSpec) -> DataFrame:
    return conform(read_table(spark, base_dir, spec.name), spec)


@dataclass
class Ledger:
    """The six detail tables the marts are computed from."""

    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    ledgers: DataFrame
    balances: DataFrame
    postings: DataFrame


def read_ledger(spark: SparkSession, base_dir: str) -> Ledger:
    return Ledger(
        accounts=read_detail(spark, base_dir, S.ACCOUNTS),
        currencies=read_detail(spark, base_dir, S.CURRENCIES),
        rates=read_detail(spark, base_dir, S.RATES),
        ledgers=read_detail(spark, base_dir, S.LEDGERS),
        balances=read_detail(spark, base_dir, S.BALANCES),
        postings=read_detail(spark, base_dir, S.POSTINGS),
    )
