"""Account marts: opening seed, daily turnover and daily balance.

All three are set computations over a whole date range.  The postings table is
scanned once, each posting split into its credit and debit legs, and summed
per (day, account) before any join: the partial (map-side) aggregate absorbs
hot correspondent accounts, so the shuffle carries at most one row per map
task, day and account.  Balances are rolled forward with a running sum over a
per-account window of what changes them, instead of a day-by-day loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import as_day, day_lit
from ledgerkit.functions.codes import side_sign
from ledgerkit.functions.money import MONEY, or_zero, to_roubles, zero
from ledgerkit.operators.rates import attach_rate, rate_grid
from ledgerkit.operators.versions import overlapping

SEED_DATE = dt.date(2017, 12, 31)
SPAN_FIRST = dt.date(2018, 1, 1)
SPAN_LAST = dt.date(2018, 3, 31)

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]


def seed_opening_balances(balances: DataFrame, rates: DataFrame, seed_date=SEED_DATE) -> DataFrame:
    """Balance-mart rows for ``seed_date`` straight from the snapshot.

    The snapshot's own currency gives the rate; accounts are not consulted.
    """
    s = as_day(seed_date)
    snap = balances.where(F.col("on_date") == day_lit(s)).select(
        "on_date", "account_rk", "currency_rk", F.col("balance_out").cast(MONEY).alias("balance_out"))
    rated = attach_rate(snap, rate_grid(rates, s, s), "currency_rk", "on_date")
    return rated.select(
        "on_date", "account_rk", "balance_out",
        to_roubles(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"))


def posting_legs(postings: DataFrame, first, last) -> DataFrame:
    """Each posting as a credit leg and a debit leg; the other amount is 0."""
    p = postings.where(F.col("oper_date").between(day_lit(first), day_lit(last)))
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").cast(MONEY).alias("credit_amount"),
                 zero().alias("debet_amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"),
                 zero().alias("credit_amount"),
                 F.col("debet_amount").cast(MONEY).alias("debet_amount")),
    )
    return p.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def daily_sides(postings: DataFrame, first, last) -> DataFrame:
    """Native credit and debit sums per (day, account) over both legs.

    Summing legs gives the turnover rules directly: NULL amounts are ignored, the
    absent side is 0, and a side is NULL only when all its amounts are NULL
    and the account has no leg on the other side.
    """
    return posting_legs(postings, first, last).groupBy("on_date", "account_rk").agg(
        F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
        F.sum("debet_amount").cast(MONEY).alias("debet_amount"),
    )


def account_versions_by_day(accounts: DataFrame, sides: DataFrame) -> DataFrame:
    """Attach, to each (day, account) row, the account version valid that day.

    Rows without a valid version drop out (inner point-in-time join); with
    overlapping versions the latest start wins.  An account has few versions, so
    each row looks through them in one array.  Both sides are dealt by account:
    files of versions are small, but in memory they grow with the accounts, so
    no task may have to hold them all.
    """
    fields = ("data_actual_date", "data_actual_end_date", "currency_rk", "currency_code", "char_type", "account_number")
    v = accounts.groupBy(F.col("account_rk").alias("_v_rk")).agg(F.collect_list(F.struct(*fields)).alias("_versions"))
    valid = F.array_max(F.filter("_versions", lambda v: F.col("on_date").between(v.data_actual_date, v.data_actual_end_date)))
    j = sides.join(v.hint("merge"), F.col("account_rk") == F.col("_v_rk")).select(*sides.columns, valid.alias("_version"))
    return j.where(F.col("_version").isNotNull()).select(*sides.columns, "_version.*")


def account_turnover_range(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                           first=SPAN_FIRST, last=SPAN_LAST, with_version: bool = False) -> DataFrame:
    """Daily turnover per account for every day of [first, last].

    Rouble figures multiply the day's sum (not each posting) by the rate of
    the account version's currency on that day, rounded to 8 places.
    """
    sides = daily_sides(postings, first, last)
    acc = overlapping(accounts, "data_actual_date", "data_actual_end_date", first, last)
    t = account_versions_by_day(acc, sides)
    t = attach_rate(t, rate_grid(rates, first, last), "currency_rk", "on_date")
    out = t.select(
        "on_date", "account_rk", "credit_amount",
        to_roubles(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
        "debet_amount",
        to_roubles(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"),
        *(["currency_rk", "currency_code", "char_type", "account_number", "rate", "rate_found"]
          if with_version else []),
    )
    return out


def account_turnover_day(postings, accounts, rates, on_date) -> DataFrame:
    return account_turnover_range(postings, accounts, rates, on_date, on_date)


def version_changes(accounts: DataFrame, first, last) -> DataFrame:
    """(account_rk, on_date, version) for every day of [first, last] on which another account version takes over.

    ``version`` is the latest-starting one valid from that day, its fields NULL where
    none is.  An account has few versions, so they are compared in one array.
    """
    a, b = day_lit(first), day_lit(last)
    fields = [F.col(c) for c in ("data_actual_date", "data_actual_end_date", "char_type", "currency_code", "account_number")]
    held = overlapping(accounts, "data_actual_date", "data_actual_end_date", first, last).groupBy("account_rk").agg(
        F.collect_list(F.struct(*fields)).alias("versions"))

    def valid_from(day):
        return F.array_max(F.filter("versions", lambda v: day.between(v.data_actual_date, v.data_actual_end_date)))

    starts = F.transform("versions", lambda v: F.greatest(v.data_actual_date, a))
    ends = F.transform("versions", lambda v: F.date_add(v.data_actual_end_date, 1))
    days = F.filter(F.array_union(starts, ends), lambda day: day.between(a, b))
    changes = held.select("account_rk", F.inline(F.transform(days, lambda day: F.struct(day.alias("on_date"), valid_from(day).alias("v")))))
    return changes.select("account_rk", "on_date", F.struct(
        F.col("v").isNotNull().alias("valid"), *[F.col(f"v.{c}") for c in ("char_type", "currency_code", "account_number")]).alias("version"))


def balance_spans(seed: DataFrame, turnover: DataFrame, accounts: DataFrame, first, last) -> DataFrame:
    """Closing balances of [first, last] as runs of days on which nothing changes, ``first_day`` to ``last_day``.

    ``seed`` holds the balances of ``first - 1`` (the opening snapshot, or a
    stored mart day); ``turnover`` the turnover mart for the range.

    For each account version valid on ``d`` (latest start wins)::

        balance(d) = balance(d-1) + sign(d) * (debet(d) - credit(d))

    where ``balance(d-1)`` counts only if the account has a row for exactly
    ``d-1``.  Version changes, the seed and turnovers are stacked and shuffled
    once by account; every window reuses that order.  A balance is the running
    sum less what it was when the account was last without a version.  Days
    between two changes never become rows here, so the work grows with the turnovers.
    ``seed_out`` is the account's balance in the seed, NULL without one.
    """
    a, b = as_day(first), as_day(last)
    nothing = F.lit(None).cast(MONEY)
    changes = version_changes(accounts, a, b)
    # Of one day's rows the version comes first and the turnover last.
    rows = changes.select("account_rk", "on_date", F.lit(0).alias("kind"), "version",
                          *[nothing.alias(c) for c in ("deb", "cre", "net", "net_rub")])
    no_version = F.lit(None).cast(changes.schema["version"].dataType).alias("version")
    opening = seed.where(F.col("on_date") == day_lit(a - dt.timedelta(days=1))).select(
        "account_rk", day_lit(a).alias("on_date"), F.lit(1).alias("kind"), no_version, nothing.alias("deb"), nothing.alias("cre"),
        F.col("balance_out").cast(MONEY).alias("net"), F.col("balance_out_rub").cast(MONEY).alias("net_rub"))
    moves = turnover.where(F.col("on_date").between(day_lit(a), day_lit(b))).select(
        "account_rk", "on_date", F.lit(2).alias("kind"), no_version, F.col("debet_amount").alias("deb"), F.col("credit_amount").alias("cre"),
        (or_zero(F.col("debet_amount")) - or_zero(F.col("credit_amount"))).alias("net"),
        (or_zero(F.col("debet_amount_rub")) - or_zero(F.col("credit_amount_rub"))).alias("net_rub"))

    by_account = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    so_far = by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.unionByName(opening).unionByName(moves).repartition("account_rk").select(
        "account_rk", "on_date", "kind", "deb", "cre", "net", "net_rub", F.last("version", ignorenulls=True).over(so_far).alias("version"),
        F.date_sub(F.lead("on_date", 1, b + dt.timedelta(days=1)).over(by_account), 1).alias("last_day"))
    valid, sign = F.coalesce("version.valid", F.lit(False)), side_sign(F.col("version.char_type"))
    factor = F.when(~valid, 0).when(F.col("kind") == 1, 1).otherwise(sign)
    measures = {"balance_out": "net", "balance_out_rub": "net_rub"}
    rows = rows.withColumns({name: F.sum(factor * or_zero(F.col(c))).over(so_far) for name, c in measures.items()})
    before = {name: F.last(F.when(~valid, F.col(name)), ignorenulls=True).over(so_far) for name in measures}
    seed_out = F.last(F.when(F.col("kind") == 1, F.col("net")), ignorenulls=True).over(so_far)
    return rows.select(
        "account_rk", F.col("on_date").alias("first_day"), "last_day", valid.alias("valid"),
        *[(F.col(name) - F.coalesce(total, F.lit(0))).cast(MONEY).alias(name) for name, total in before.items()],
        "version.char_type", "version.currency_code", "version.account_number",
        or_zero(F.col("deb")).alias("debet_amount"), or_zero(F.col("cre")).alias("credit_amount"), sign.alias("sign"), seed_out.cast(MONEY).alias("seed_out"),
    ).where(F.col("valid") & (F.col("first_day") <= F.col("last_day"))).drop("valid")


def span_days(spans: DataFrame, with_version: bool = False) -> DataFrame:
    """A balance-mart row for every day of the spans; turnovers belong to a span's first day."""
    def that_day(c: str):
        return F.when(F.col("on_date") == F.col("first_day"), F.col(c)).otherwise(zero()).alias(c)

    extra = ["char_type", "currency_code", "account_number", that_day("debet_amount"), that_day("credit_amount"), "sign"]
    return spans.withColumn("on_date", F.explode(F.sequence("first_day", "last_day"))).select(
        *BALANCE_COLUMNS, *(extra if with_version else []))


def previous_days(spans: DataFrame, first) -> DataFrame:
    """Every day of the spans with its balance and that of exactly one day earlier, NULL if there was none.

    Within a span the balance is that of the day before, so only the spans are
    compared with each other, in the order they already have.
    """
    account = Window.partitionBy("account_rk").orderBy("first_day")
    goes_on = F.lag("last_day").over(account) == F.date_sub("first_day", 1)
    before = F.when(F.col("first_day") == day_lit(first), F.col("seed_out")).when(goes_on, F.lag("balance_out").over(account))
    days = spans.withColumn("_before", before).withColumn("on_date", F.explode(F.sequence("first_day", "last_day")))
    return days.select("on_date", "account_rk", "balance_out",
                       F.when(F.col("on_date") == F.col("first_day"), F.col("_before")).otherwise(F.col("balance_out")).alias("previous_balance_out"))


def weekly_spans(spans: DataFrame) -> DataFrame:
    """The spans cut at week ends and brought together by week.

    Written by day, each task then fills the files of a few days only, and
    spans are shuffled instead of all their days.
    """
    weeks = F.sequence(F.trunc("first_day", "week"), F.trunc("last_day", "week"), F.expr("interval 7 days"))
    return spans.select("account_rk", "first_day", "last_day", "balance_out", "balance_out_rub", F.explode(weeks).alias("week")).withColumns({
        "first_day": F.greatest("first_day", "week"), "last_day": F.least("last_day", F.date_add("week", 6))}).hint("rebalance", "week")


def account_balance_range(seed: DataFrame, turnover: DataFrame, accounts: DataFrame,
                          first, last, with_version: bool = False) -> DataFrame:
    """Closing balances per valid account and day of [first, last]; see ``balance_spans``."""
    return span_days(balance_spans(seed, turnover, accounts, first, last), with_version)


def balance_range_from_tables(balances, postings, accounts, rates,
                              seed_date=SEED_DATE, last=SPAN_LAST, with_version: bool = False) -> DataFrame:
    """Balance mart for (seed_date, last] computed from the detail tables."""
    s = as_day(seed_date)
    first = s + dt.timedelta(days=1)
    seed = seed_opening_balances(balances, rates, s)
    turnover = account_turnover_range(postings, accounts, rates, first, last)
    return account_balance_range(seed, turnover, accounts, first, last, with_version)
