"""Reading source tables and cutting lineage with written ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.session import written

__all__ = ["free_name", "only", "source", "written"]


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def only(df: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of ``df``, whatever characters their names hold."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
