"""Streaming turnover and balance marts.

Postings arrive as a stream.  Each micro-batch is summed per (day, account)
and its sums are stored under the batch's number beside the checkpoint, so a
replayed batch replaces its own and nothing is kept in memory between batches.
The sums of all batches give the affected days, however late a posting is;
they are converted to mart rows (valid account version, rate of the day) and
only those days are rewritten.  The balance stream then re-rolls balances from
the earliest affected day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import as_day
from ledgerkit.functions.money import MONEY, to_roubles
from ledgerkit.jobs.close import TURNOVER, MonthClose
from ledgerkit.operators.rates import attach_rate, rate_grid
from ledgerkit.plans import marts
from ledgerkit.plans.marts import account_versions_by_day, daily_sides


def sides_to_turnover(sides: DataFrame, mc: MonthClose, first, last) -> DataFrame:
    L = mc.ledger
    t = account_versions_by_day(L.accounts, sides)
    t = attach_rate(t, rate_grid(L.rates, first, last), "currency_rk", "on_date")
    return t.select("on_date", "account_rk", "credit_amount",
                    to_roubles(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
                    "debet_amount", to_roubles(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"))


def apply_turnover_batch(mc: MonthClose, postings: DataFrame, batch_id: int, sums: str, first, last) -> list:
    """Bring the turnover mart up to date with a batch of postings; returns the days touched.

    ``sums`` is the folder of all batches' sums.
    """
    spark, own = postings.sparkSession, f"{sums}/batch_id={batch_id}"
    sides = daily_sides(postings, first, last)
    sides.write.mode("overwrite").parquet(own)
    days = sorted(r[0] for r in spark.read.schema(sides.schema).parquet(own).select("on_date").distinct().collect())
    if days:
        so_far = spark.read.schema(sides.schema).parquet(sums).where(F.col("on_date").isin(days)).groupBy("on_date", "account_rk").agg(
            *[F.sum(c).cast(MONEY).alias(c) for c in ("credit_amount", "debet_amount")])
        mc.store.replace_days(sides_to_turnover(so_far, mc, first, last), TURNOVER, "on_date", days)
    return days


def start_turnover_stream(postings_stream: DataFrame, mc: MonthClose, checkpoint: str,
                          first=marts.SPAN_FIRST, last=marts.SPAN_LAST, with_balances: bool = False,
                          seed_date=marts.SEED_DATE):
    """Start the stream; returns the ``StreamingQuery``.

    With ``with_balances``, every batch also re-rolls balances from its
    earliest affected day to ``last`` (seeding the mart first).
    """
    a, b = as_day(first), as_day(last)
    if with_balances and not mc.store.exists("dm_account_balance_f"):
        mc.seed(seed_date)

    def each(batch: DataFrame, batch_id: int) -> None:
        days = apply_turnover_batch(mc, batch, batch_id, f"{checkpoint}/sums", a, b)
        if with_balances and days:
            # Days before the first batch's earliest day have no balances yet: start after the seed.
            known = not mc.stored_balances(days[0] - dt.timedelta(days=1)).isEmpty()
            mc.balance(days[0] if known else as_day(seed_date) + dt.timedelta(days=1), b)

    return postings_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).start()
