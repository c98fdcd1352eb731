"""Versioned dimensions: validity tests, latest-version choice and day spines.

A version is valid on day ``d`` when ``start <= d <= end``; both ends are
inclusive and a NULL end never matches.  When several versions of a key are
valid on one day, the one with the latest start wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import day_lit


def valid_on(day: Column, start: str, end: str) -> Column:
    """``start <= day <= end``; NULL bounds never match."""
    return (F.col(start) <= day) & (day <= F.col(end))


def keep_latest(df: DataFrame, by: Sequence[str], start: str) -> DataFrame:
    """Keep, per ``by``, the row with the largest ``start`` (one of equal copies)."""
    w = Window.partitionBy(*by).orderBy(F.col(start).desc())
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def overlapping(df: DataFrame, start: str, end: str, first, last) -> DataFrame:
    """Versions whose interval meets [first, last]; pushes down to the scan."""
    return df.where((F.col(start) <= day_lit(last)) & (F.col(end) >= day_lit(first)))


def day_spine(df: DataFrame, start: str, end: str, first, last, day: str = "on_date") -> DataFrame:
    """One row per version and day of its interval clipped to [first, last].

    Clipping comes before ``sequence`` so far end dates (2050) cost nothing and
    an interval outside the range never counts down.
    """
    lo = F.greatest(F.col(start), day_lit(first))
    hi = F.least(F.col(end), day_lit(last))
    return overlapping(df, start, end, first, last).withColumn(day, F.explode(F.sequence(lo, hi)))


def versions_valid_at(df: DataFrame, key: Sequence[str], start: str, end: str, on) -> DataFrame:
    """Per key, the latest-starting version valid on the literal day ``on``."""
    cand = df.where(valid_on(day_lit(on), start, end))
    return keep_latest(cand, key, start)


def one_version_a_day(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The versions rewritten so that every day keeps its valid version and has no other.

    The first day of each version and the day after its last cut a key's time
    into pieces.  In most pieces the version that started last still runs.  Only
    where it has ended inside a longer one is that older one looked up.
    Neighbouring pieces with equal attributes become one row; gaps stay gaps.
    """
    attributes = [c for c in df.columns if c not in (key, start, end)]
    spans = df.where(F.col(start) <= F.col(end)).select(
        key, F.struct(F.col(start).alias("start"), F.col(end).alias("end"), F.struct(*attributes).alias("now")).alias("v"))
    cuts = F.array(F.struct(F.col("v.start").alias("day"), F.col("v").alias("v")),
                   F.struct(F.date_add("v.end", 1).alias("day"), F.lit(None).cast(spans.schema["v"].dataType).alias("v")))
    by_day = Window.partitionBy(key).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = spans.select(key, F.inline(cuts)).groupBy(key, "day").agg(F.max("v").alias("v")).select(
        key, "day", F.date_sub(F.lead("day").over(by_day), 1).alias("last"),
        F.last("v", ignorenulls=True).over(so_far).alias("v"), F.max("v.end").over(so_far).alias("reach"))
    pieces = pieces.where(F.col("reach") >= F.col("day"))

    older = spans.select(F.col(key).alias("_key"), F.col("v").alias("older"))
    interrupted = (F.col("v.end") < F.col("day")) & (F.col(key) == F.col("_key")) & F.col("day").between(F.col("older.start"), F.col("older.end"))
    found = pieces.join(older, interrupted, "left").groupBy(key, "day", "last").agg(F.max("older").alias("older"), F.max("v").alias("v"))
    found = found.select(key, "day", "last", F.coalesce("older.now", "v.now").alias("now"))

    goes_on = F.lag("now").over(by_day).eqNullSafe(F.col("now")) & (F.lag("last").over(by_day) == F.date_sub("day", 1))
    runs = found.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(so_far))
    rows = runs.groupBy(key, "_run").agg(F.min("day").alias(start), F.max("last").alias(end), F.first("now").alias("now"))
    return rows.select(key, start, end, "now.*").select(*df.columns)


def overlaps(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Versions that start before an earlier one of their key has ended."""
    earlier = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_reach", F.max(end).over(earlier)).where(F.col(start) <= F.col("_reach")).drop("_reach")
