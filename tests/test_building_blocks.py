"""Each building block over a small hand-made ledger, with the rows it must give."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerkit import schemas as S
from ledgerkit.jobs import operators as op

END = dt.date(2050, 12, 31)
RUB, USD, EUR = "30102810000000000001", "30111840000000000002", "40502978000000000005"


def d(month, day):
    return dt.date(2018, month, day)


SEED = dt.date(2017, 12, 31)
ACCOUNTS = [(1, d(1, 1), END, RUB, "А", 643, "643"), (2, d(1, 1), d(1, 30), USD, "П", 840, "840"),
            (2, d(1, 31), END, USD, "П", 840, "840"), (5, d(2, 1), d(2, 10), EUR, "А", 978, "978")]
# Account 9 is unknown; the last posting has no debit amount.
POSTINGS = [(d(1, 2), 2, 1, 1, 60), (d(1, 31), 1, 2, 30, "0.5"), (d(2, 3), 5, 9, 7, 7), (d(2, 3), 5, 1, 2, None)]
TURNOVERS = [(d(1, 2), 1, 0, 0, 60, 60), (d(1, 2), 2, 1, 60, 0, 0), (d(1, 31), 1, 30, 30, 0, 0), (d(1, 31), 2, 0, 0, "0.5", 30),
             (d(2, 3), 1, 0, 0, None, None), (d(2, 3), 5, 9, 9, 0, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("ledger")
    tables = {
        S.ACCOUNTS: ACCOUNTS, S.CURRENCIES: [], S.RATES: [(SEED, END, 840, Decimal(60), "840")],
        S.LEDGERS: [(n, d(1, 1), END, "А", None, 1, None, None, n // 100, None, None, side) for n, side in ((30102, "А"), (30111, "П"))],
        S.BALANCES: [(SEED, 1, 643, Decimal(100)), (SEED, 2, 840, Decimal(10))],
        S.POSTINGS: [(*p[:3], *(None if x is None else Decimal(x) for x in p[3:])) for p in POSTINGS]}
    for spec, rows in tables.items():
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(f"{root}/{spec.name}.parquet")
    return str(root)


def same(rows, want):
    def plain(row):
        return tuple(Decimal(x).normalize() if isinstance(x, (int, Decimal)) and not isinstance(x, bool) else x for x in row)
    assert sorted(map(plain, rows), key=repr) == sorted(map(plain, want), key=repr)


def money(rows, first=3):
    """Rows whose amounts may be written as text."""
    return [(*r[:first], *(Decimal(x) if x is not None else None for x in r[first:])) for r in rows]


@pytest.mark.parametrize("job, want", [
    (op.filter_on_date, money(POSTINGS[1:2])), (op.filter_period, money(POSTINGS[2:])),
    (op.snapshot_valid_at, [ACCOUNTS[0], ACCOUNTS[2]]), (op.filter_in_list, ACCOUNTS[:1]),
    (op.union_posting_legs, money([r for day, c, e, x, y in POSTINGS for r in ((day, c, x, 0), (day, e, 0, y))], 2)),
    (op.sum_by_side, money([(d(1, 2), "credit", 2, 1), (d(1, 2), "debit", 1, 60), (d(1, 31), "credit", 1, 30), (d(1, 31), "debit", 2, "0.5"),
                            (d(2, 3), "credit", 5, 9), (d(2, 3), "debit", 9, 7), (d(2, 3), "debit", 1, None)])),
    (op.join_valid_version, [(*money([(day, k, c, e)], 2)[0], *{1: (643, "А"), 2: (840, "П"), 5: (978, "А")}[k]) for day, k, c, _, e, _ in TURNOVERS]),
    (op.join_rate_or_default, [(day, k, *{1: (643, 1, True), 2: (840, 60, False), 5: (978, 1, True)}[k]) for day, k, *_ in TURNOVERS]),
    (op.sum_converted, money(TURNOVERS, 2)), (op.project_columns, [(d(4, 1), *r) for r in money(TURNOVERS, 2)]),
    (op.money_round, money([(day, k, e, rub, rub) for day, k, _, _, e, rub in TURNOVERS], 2)),
    (op.signed_movement, money([(d(1, 2), 1, "А", 60), (d(1, 2), 2, "П", 1), (d(1, 31), 1, "А", -30), (d(1, 31), 2, "П", "-0.5"),
                                (d(2, 3), 1, "А", 0), (d(2, 3), 5, "А", -9)])),
    (op.join_ledger_prefix, [(1, RUB, 30102, "А"), (2, USD, 30111, "А")]),
    (op.distinct_accounts, [(1, "30102", "А", "А", "RUB"), (2, "30111", "А", "П", "VAL")]),
    (op.join_fact_accounts, [(d(1, 1), 1, "30102", "RUB", 100, 60, 30, 130), (d(1, 1), 2, "30111", "VAL", 600, 30, 60, 630)]),
    (op.min_attributes, [("30102", "А", "А"), ("30111", "А", "П")]),
    (op.sum_by_currency_class, [(d(1, 1), "30102", 100, 0, 60, 0, 30, 0, 130, 0), (d(1, 1), "30111", 0, 600, 0, 30, 0, 60, 0, 630),
                                *((d(m, 1), "30102", 130, 0, 0, 0, 0, 0, 130, 0) for m in (2, 3)),
                                *((d(m, 1), "30111", 0, 630, 0, 0, 0, 0, 0, 630) for m in (2, 3))]),
    *((job, [(d(1, 1), "30102", 100, 60, 30, 130), (d(1, 1), "30111", 600, 30, 60, 630), *((d(m, 1), "30102", 130, 0, 0, 130) for m in (2, 3)),
             *((d(m, 1), "30111", 630, 0, 0, 630) for m in (2, 3))]) for job in (op.join_report_sections, op.null_safe_totals)),
    (op.sort_report, [(1, d(1, 1), d(1, 31), "А", "30102", "А", 100, 0, 100, 60, 0, 60, 30, 0, 30, 130, 0, 130),
                      (2, d(1, 1), d(1, 31), "А", "30111", "П", 0, 600, 600, 0, 30, 30, 0, 60, 60, 0, 630, 630)]),
    (op.ledger_code, [(a[0], a[1], a[3], a[3][:5], int(a[3][:5])) for a in ACCOUNTS]),
    (op.currency_class, [(a[0], a[1], a[6], "RUB" if a[0] == 1 else "VAL") for a in ACCOUNTS]),
    (op.report_period, [*((day, dt.date(2017, 12, 1), SEED, dt.date(2017, 11, 30)) for day in (d(1, 2), d(1, 31))), (d(2, 3), d(1, 1), d(1, 31), SEED)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_rows(spark, folder, job, want):
    same(job(spark, folder).collect(), want)


def test_days(spark, folder):
    spine = [tuple(r) for r in op.date_spine(spark, folder).collect()]
    days = {(a, start): sorted(day for k, s, day in spine if (k, s) == (a, start)) for a, start, _ in spine}
    assert {k: (v[0], v[-1], len(v)) for k, v in days.items()} == {
        (1, d(1, 1)): (d(1, 1), d(3, 31), 90), (2, d(1, 1)): (d(1, 1), d(1, 30), 30), (2, d(1, 31)): (d(1, 31), d(3, 31), 60), (5, d(2, 1)): (d(2, 1), d(2, 10), 10)}
    rows = op.join_day_turnover(spark, folder).collect()
    assert len(rows) == len(spine)
    same([r for r in rows if r.debet_amount or r.credit_amount], money([(day, k, e or 0, c) for day, k, c, _, e, _ in TURNOVERS if e or c], 2))


def test_balances(spark, folder):
    balances = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in op.running_balance(spark, folder).collect()}
    assert len(balances) == 190 and balances[d(1, 1), 2] == (10, 600) and balances[d(1, 2), 2] == (11, 660)
    assert balances[d(3, 31), 2] == (Decimal("10.5"), 630) and balances[d(3, 31), 1] == (130, 130) and balances[d(2, 10), 5] == (-9, -9)
    before = {(r.on_date, r.account_rk): r.previous_balance_out for r in op.join_previous_day(spark, folder).collect()}
    assert (before[d(1, 1), 1], before[d(1, 3), 1], before[d(2, 1), 5], before[d(2, 4), 5]) == (100, 160, None, -9)
