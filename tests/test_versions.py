"""Repaired account versions against a day-by-day reading of the same versions."""

import datetime as dt
import random

import pytest
from ledgerkit.operators.versions import one_version_a_day, overlaps

SCHEMA = "account_rk bigint, first date, last date, side string, currency bigint"
KEYS = ("account_rk", "first", "last")


def day(n):
    return dt.date(2018, 1, 1) + dt.timedelta(days=n)


def by_day(rows):
    """{(account, day): attributes} under the rule that the latest start wins."""
    out = {}
    for account, first, last, *now in sorted(rows, key=lambda r: r[1]):
        if last is not None:
            out |= {(account, first + dt.timedelta(days=i)): tuple(now) for i in range((last - first).days + 1)}
    return out


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(7)
    rows = {(a, s): (a, day(s), None if rng.random() < 0.05 else day(s + rng.choice([-2, 0, 3, 10, 25, 60])), rng.choice("AB"), rng.choice([1, None]))
            for a in range(60) for s in rng.sample(range(40), rng.randint(1, 9))}
    rows = [*rows.values(), (99, day(0), dt.date(2050, 12, 31), "A", 1), (99, day(5), day(9), "B", 1), (99, day(7), day(8), "A", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_each_day_keeps_its_version(versions):
    rows, df = versions
    repaired = one_version_a_day(df, *KEYS)
    got = [tuple(r) for r in repaired.collect()]
    short = [r for r in got if r[0] != 99]
    assert by_day(short) == by_day([r for r in rows if r[0] != 99])
    assert overlaps(repaired, *KEYS).isEmpty() and not overlaps(df, *KEYS).isEmpty()
    assert sorted(r[1:4] for r in got if r[0] == 99) == [
        (day(0), day(4), "A"), (day(5), day(6), "B"), (day(7), day(8), "A"), (day(9), day(9), "B"), (day(10), dt.date(2050, 12, 31), "A")]
    # Neighbours with equal attributes are one row, so no row could be longer, and repairing again changes nothing.
    starts = {(r[0], r[1]): r[3:] for r in got}
    assert all(starts.get((r[0], r[2] + dt.timedelta(days=1))) != r[3:] for r in got)
    assert sorted(map(tuple, one_version_a_day(repaired, *KEYS).collect()), key=repr) == sorted(got, key=repr)
