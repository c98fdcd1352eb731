"""Monthly trial balance (Form 101) per ledger account.

For the calendar month before ``i``: reporting accounts are the account
versions valid on the month's last day whose five-digit ledger prefix has a
chart-of-accounts version valid that day.  Their rouble figures (opening
balance, month turnover, closing balance) are summed per ledger, split into
rouble-currency (``_rub``) and foreign-currency (``_val``) accounts.

Several months are computed in one job: facts are tagged with the months they
belong to (a month-end balance closes one month and opens the next), joined
once to the reporting accounts of each month and aggregated once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.calendar import as_day, report_period
from ledgerkit.functions.codes import ACTIVE_SIDE, currency_class, ledger_code, ledger_number, side_sign
from ledgerkit.functions.money import MONEY, or_zero
from ledgerkit.operators.versions import keep_latest
from ledgerkit.schemas import MEASURES

REPORT_COLUMNS = ["from_date", "to_date", "chapter", "ledger_account", "characteristic", *MEASURES]
DIFFERENCE = "decimal(24,8)"


def _periods_frame(spark, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    rows = [(a, b, a - dt.timedelta(days=1)) for a, b in periods]
    return spark.createDataFrame(rows, "from_date date, to_date date, open_date date")


def chart_by_month(ledgers: DataFrame, periods: DataFrame) -> DataFrame:
    """The chart of accounts as it stands on each month's last day: its rows with the month's ``from_date``."""
    p = F.broadcast(periods.select("from_date", "to_date"))
    led = ledgers.join(p, (ledgers.start_date <= p.to_date) & (p.to_date <= ledgers.end_date))
    return keep_latest(led, ["from_date", "ledger_account"], "start_date")


def reporting_accounts(accounts: DataFrame, ledgers: DataFrame, periods: DataFrame) -> DataFrame:
    """(from_date, account_rk, ledger_account, chapter, char_type, currency_class) per month."""
    p = F.broadcast(periods.select("from_date", "to_date"))
    acc = accounts.select("account_rk", "account_number", "char_type", "currency_code",
                          "data_actual_date", "data_actual_end_date")
    valid = acc.join(p, (acc.data_actual_date <= p.to_date) & (p.to_date <= acc.data_actual_end_date))
    valid = keep_latest(valid, ["from_date", "account_rk"], "data_actual_date")
    led = chart_by_month(ledgers, periods).select(F.col("from_date").alias("_l_from"), F.col("ledger_account").alias("_ledger"), "chapter")
    j = valid.join(led, (valid.from_date == led._l_from)
                   & (ledger_number(valid.account_number) == led._ledger))
    return j.select(
        "from_date", "to_date", "account_rk", ledger_code(F.col("account_number")).alias("ledger_account"),
        "chapter", "char_type", currency_class(F.col("currency_code")).alias("currency_class"))


def month_facts(balance_mart: DataFrame, turnover_mart: DataFrame, periods: DataFrame) -> DataFrame:
    """Per (from_date, account_rk): opening, debit, credit and closing in roubles.

    The marts hold one row per account and day, so summing before the shuffle would
    save little, and each reading task would keep all accounts of a day in memory.
    """
    p = F.broadcast(periods)
    months = [(r.from_date, r.to_date, r.open_date) for r in periods.collect()]  # a row for each requested month
    # Literal dates prune the marts' day partitions; the joins below would read every stored day.
    balance_mart = balance_mart.where(F.col("on_date").isin({d for _, last, before in months for d in (last, before)}))
    turnover_mart = turnover_mart.where(reduce(or_, (F.col("on_date").between(F.lit(a), F.lit(z)) for a, z, _ in months), F.lit(False)))
    bal = balance_mart.select("on_date", "account_rk", "balance_out_rub")
    opening = bal.join(p, bal.on_date == p.open_date).select(
        "from_date", "account_rk", F.col("balance_out_rub").alias("bin"),
        *[F.lit(None).cast(MONEY).alias(c) for c in ("deb", "cre", "bout")])
    closing = bal.join(p, bal.on_date == p.to_date).select(
        "from_date", "account_rk", *[F.lit(None).cast(MONEY).alias(c) for c in ("bin", "deb", "cre")],
        F.col("balance_out_rub").alias("bout"))
    tv = turnover_mart.select("on_date", "account_rk", "debet_amount_rub", "credit_amount_rub")
    moves = tv.join(p, tv.on_date.between(p.from_date, p.to_date)).select(
        "from_date", "account_rk", F.lit(None).cast(MONEY).alias("bin"),
        F.col("debet_amount_rub").alias("deb"), F.col("credit_amount_rub").alias("cre"),
        F.lit(None).cast(MONEY).alias("bout"))
    return (opening.unionByName(closing).unionByName(moves)
            .repartition("from_date", "account_rk")
            .groupBy("from_date", "account_rk")
            .agg(*[F.sum(c).alias(c) for c in ("bin", "deb", "cre", "bout")]))


def trial_balance(accounts: DataFrame, ledgers: DataFrame, balance_mart: DataFrame,
                  turnover_mart: DataFrame, on_dates: Sequence) -> DataFrame:
    """Trial balance rows for the months before each of ``on_dates``.

    ``balance_mart`` must hold the seed or the previous month's last day, and
    every closing day; ``turnover_mart`` every day of the months.
    """
    spark = accounts.sparkSession
    periods = _periods_frame(spark, [report_period(d) for d in on_dates])
    rep = reporting_accounts(accounts, ledgers, periods)
    facts = month_facts(balance_mart, turnover_mart, periods)
    j = rep.join(facts, ["from_date", "account_rk"], "left")

    parts = {f"{m}_{suffix}": F.when(F.col("currency_class") == cls, F.col(src))
             for m, src in (("balance_in", "bin"), ("turn_deb", "deb"), ("turn_cre", "cre"), ("balance_out", "bout"))
             for suffix, cls in (("rub", "RUB"), ("val", "VAL"))}
    # The least text of a group needs sorted rows, so amounts are summed per text first, which leaves few rows to sort.
    sums = j.groupBy("from_date", "ledger_account", "to_date", "chapter", "char_type").agg(*[F.sum(c).alias(name) for name, c in parts.items()])
    agg = sums.groupBy("from_date", "ledger_account").agg(
        F.first("to_date").alias("to_date"),
        F.first("chapter").alias("chapter"),
        F.min("char_type").alias("characteristic"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name) for name in parts],
    )
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        agg = agg.withColumn(f"{m}_total", (F.col(f"{m}_rub") + F.col(f"{m}_val")).cast(MONEY))
    return agg.select(*REPORT_COLUMNS)


#: Columns that a level of the full statement is grouped by, besides month and side.
LEVELS = {"total": (), "chapter": ("chapter",), "section": ("chapter", "section_number"),
          "ledger1": ("chapter", "section_number", "ledger1_account"),
          "ledger": ("chapter", "section_number", "ledger1_account", "ledger_account")}


def subtotals(report: DataFrame, ledgers: DataFrame) -> DataFrame:
    """The report's rows with subtotals up to each side's total, all levels in one aggregate.

    A column that a level is not grouped by is NULL there.  A value that the
    chart itself leaves NULL is a group of its own; ``level`` tells the two apart.
    """
    chart = chart_by_month(ledgers, report.select("from_date", "to_date").distinct()).select(
        "from_date", F.col("ledger_account").alias("_ledger"), "section_number", "ledger1_account")
    rows = report.withColumn("_ledger", ledger_number(F.col("ledger_account"))).join(chart, ["from_date", "_ledger"])
    fixed, detail = ["from_date", "characteristic"], LEVELS["ledger"]
    sums = rows.groupingSets([[*fixed, *level] for level in LEVELS.values()], *fixed, *detail).agg(
        F.grouping_id().alias("_set"), *[F.sum(m).cast(MONEY).alias(m) for m in MEASURES])
    level = F.element_at(F.create_map(*[F.lit(x) for name, columns in LEVELS.items()
                                        for x in (2 ** (len(detail) - len(columns)) - 1, name)]), F.col("_set").cast("int"))
    return sums.select("from_date", "characteristic", level.alias("level"), *detail, *MEASURES)


def omissions(accounts: DataFrame, ledgers: DataFrame, balance_mart: DataFrame, turnover_mart: DataFrame, on_dates: Sequence) -> DataFrame:
    """Accounts with balances or turnovers that no row of the month's report holds, and why."""
    periods = _periods_frame(accounts.sparkSession, [report_period(d) for d in on_dates])
    reported = reporting_accounts(accounts, ledgers, periods).select("from_date", "account_rk")
    names = {"bin": "balance_in", "deb": "turn_deb", "cre": "turn_cre", "bout": "balance_out"}
    left_out = month_facts(balance_mart, turnover_mart, periods).join(reported, ["from_date", "account_rk"], "left_anti").select(
        "from_date", "account_rk", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(name) for c, name in names.items()])
    left_out = left_out.where(reduce(or_, (F.col(c) != 0 for c in names.values())))
    known = accounts.select("account_rk", F.lit(True).alias("_known")).distinct()
    valid = accounts.join(F.broadcast(periods), F.col("to_date").between(F.col("data_actual_date"), F.col("data_actual_end_date"))).select(
        "from_date", "account_rk", F.lit(True).alias("_valid")).distinct()
    reason = F.when(F.col("_known").isNull(), "unknown").when(F.col("_valid").isNull(), "not_valid").otherwise("not_in_chart")
    return (left_out.join(known, "account_rk", "left").join(valid, ["from_date", "account_rk"], "left")
            .select("from_date", "account_rk", reason.alias("reason"), *names.values()))


def unreconciled(report: DataFrame, left_out: DataFrame, balance_mart: DataFrame, turnover_mart: DataFrame, on_dates: Sequence) -> DataFrame:
    """Months whose report and omissions do not add up to the marts; none if all is well."""
    periods = _periods_frame(report.sparkSession, [report_period(d) for d in on_dates])
    names = {"bin": "balance_in", "deb": "turn_deb", "cre": "turn_cre", "bout": "balance_out"}
    marts = month_facts(balance_mart, turnover_mart, periods).select("from_date", *[(-F.col(c)).alias(name) for c, name in names.items()])
    rows = marts.unionByName(left_out.select("from_date", *names.values())).unionByName(
        report.select("from_date", *[F.col(f"{name}_total").alias(name) for name in names.values()]))
    sums = rows.groupBy("from_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names.values()])
    return sums.where(reduce(or_, (F.col(c) != 0 for c in names.values())))


def consistency(report: DataFrame) -> DataFrame:
    """Roll-forward and total checks per report row."""
    s = F.when(F.col("characteristic") == ACTIVE_SIDE, F.lit(1)).otherwise(F.lit(-1))

    def roll(x):
        return (F.col(f"balance_out_{x}")
                - (F.col(f"balance_in_{x}") + s * (F.col(f"turn_deb_{x}") - F.col(f"turn_cre_{x}")))).cast(MONEY)

    total = sum(F.abs(F.col(f"{m}_total") - (F.col(f"{m}_rub") + F.col(f"{m}_val")))
                for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"))
    return report.select("from_date", "ledger_account", roll("rub").alias("roll_diff_rub"),
                         roll("val").alias("roll_diff_val"), total.cast(MONEY).alias("total_diff"))


def roll_difference_causes(accounts: DataFrame, ledgers: DataFrame, balance_mart: DataFrame, turnover: DataFrame, on_dates: Sequence) -> DataFrame:
    """Each reporting account's share of its report row's roll difference, by cause.

    ``turnover`` carries the ``char_type`` valid on its day.  The report rolls a
    row forward by one side, that of the ledger account; balances roll by each
    account's own.  ``side_part`` is what this makes of the month's movements.
    The rest, ``gap_part``, was lost or gained where the account had no balance
    on the day before.
    """
    periods = _periods_frame(accounts.sparkSession, [report_period(d) for d in on_dates])
    reported = reporting_accounts(accounts, ledgers, periods)
    sides = reported.groupBy("from_date", "ledger_account").agg(side_sign(F.min("char_type")).alias("_side"))
    net = or_zero(F.col("debet_amount_rub")) - or_zero(F.col("credit_amount_rub"))
    own = turnover.groupBy(F.trunc("on_date", "MM").alias("from_date"), "account_rk").agg(
        F.sum(side_sign(F.col("char_type")) * net).cast(DIFFERENCE).alias("_own"))
    rows = (reported.join(sides, ["from_date", "ledger_account"])
            .join(month_facts(balance_mart, turnover, periods), ["from_date", "account_rk"], "left")
            .join(own, ["from_date", "account_rk"], "left"))
    change, own = or_zero(F.col("bout")) - or_zero(F.col("bin")), F.coalesce("_own", F.lit(0).cast(DIFFERENCE))
    expected = F.col("_side") * (or_zero(F.col("deb")) - or_zero(F.col("cre")))
    parts = {"difference": change - expected, "side_part": own - expected, "gap_part": change - own}
    return rows.select("from_date", "account_rk", "ledger_account", "currency_class",
                       *[part.cast(DIFFERENCE).alias(name) for name, part in parts.items()]).where("side_part != 0 or gap_part != 0")


def month_on_dates(first_month, last_month) -> list[dt.date]:
    """The ``i`` parameters closing every month from first_month to last_month."""
    a, b = as_day(first_month).replace(day=1), as_day(last_month).replace(day=1)
    out = []
    while a <= b:
        nxt = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(nxt)
        a = nxt
    return out
