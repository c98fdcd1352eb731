"""Extract decoding and splitting against a plain-Python reading of the same bytes.

The Python side decodes each file with the first codec that accepts every
line and splits with the ``csv`` module; Spark must agree cell by cell.
Small files built here cover each dirty case.
"""

from __future__ import annotations

import csv
import re
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerkit import schemas as S
from ledgerkit.plans import loading
from ledgerkit.sources import extracts as X


def brute_force(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], bytes(r["line"])))
    enc, dialect, cells = {}, {}, set()
    for fn, ls in files.items():
        ls.sort()
        for e in X.ENCODINGS:
            try:
                texts = {n: b.decode(e) for n, b in ls}
                break
            except UnicodeDecodeError:
                continue
        enc[fn] = (e, len(ls))
        texts = {n: t[:-1] if t.endswith("\r") else t for n, t in texts.items()}
        head = re.sub(r'"[^"]*"', "", texts[1])
        d = next((x for x in X.DELIMITERS if x in head), ",")
        dialect[fn] = (d, len(head.split(d)))
        names = [h.lower() for h in next(csv.reader([texts[1]], delimiter=d))]
        for n, t in texts.items():
            if n == 1 or t == "":
                continue
            f = next(csv.reader([t], delimiter=d))
            for i, name in enumerate(names):
                v = f[i] if i < len(f) else None
                cells.add((fn, n, name, v if v != "" else None))
    return enc, dialect, cells


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scan_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/extract_lines.parquet").to_pylist()
    enc, dialect, cells = brute_force(rows)
    lines = spark.read.parquet(f"{path}/extract_lines.parquet")
    assert {r[0]: (r[1], r[2]) for r in X.file_encodings(lines).collect()} == enc
    assert {r[0]: (r[1], r[2]) for r in X.file_dialects(lines).collect()} == dialect
    assert set(tuple(r) for r in X.scan_long(X.parsed_lines(lines)).collect()) == cells


def made_up_lines(spark, files: dict[str, list[bytes]]):
    rows = [(name, i + 1, bytearray(b)) for name, ls in files.items() for i, b in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_dirty_files(spark):
    # Invented extract files, one per dirty case.
    cyr = "Счета, прочие"
    files = {
        "d1/md_ledger_account_s.csv": [b"LEDGER_ACCOUNT;START_DATE;END_DATE;CHAPTER;LEDGER_ACCOUNT_NAME\r",
                                       ("30102;1.1.2008;;А;\"" + cyr + "\"\r").encode("cp1251"),
                                       ("30110;2008-01-01;31.12.2050;Б;" + "x" * 300 + "\r").encode("cp1251")],
        "d1/md_currency_d.csv": [b"CURRENCY_RK\tDATA_ACTUAL_DATE\tDATA_ACTUAL_END_DATE\tCURRENCY_CODE\tCODE_ISO_CHAR",
                                 b"1\t2008-01-01\t2050-12-31\t643\t" + "руб".encode("koi8-r") + b"\x98"],
        "d1/ft_balance_f.csv": [b"on_date,account_rk,currency_rk,balance_out",
                                b"31.12.2017,7,1,\"1,5\"", b"31.02.2018,8,1,2.5", b"", b"31.12.2017,9,,"],
    }
    lines = made_up_lines(spark, files)
    enc = {r[0]: r[1] for r in X.file_encodings(lines).collect()}
    assert enc == {"d1/md_ledger_account_s.csv": "cp1251", "d1/md_currency_d.csv": "koi8-r",
                   "d1/ft_balance_f.csv": "utf-8"}
    cells = {(r[0], r[1], r[2]): r[3] for r in X.scan_long(X.parsed_lines(lines)).collect()}
    assert cells[("d1/md_ledger_account_s.csv", 2, "ledger_account_name")] == cyr
    assert cells[("d1/md_currency_d.csv", 2, "code_iso_char")] == ("руб".encode("koi8-r") + b"\x98").decode("koi8-r")
    assert cells[("d1/ft_balance_f.csv", 2, "balance_out")] == "1,5"
    assert ("d1/ft_balance_f.csv", 4, "on_date") not in cells
    parsed = X.parse_extracts(lines)
    bal = loading.load_table(parsed, S.BALANCES)
    got = {r.line_no: (r.on_date.isoformat(), r.balance_out) for r in bal.cleansed.collect()}
    # One dotted date decides the column's format; 31.02.2018 does not exist.
    assert got == {2: ("2017-12-31", D("1.5")), 3: ("2018-01-01", D("2.5")), 5: ("2017-12-31", None)}
    led = loading.load_table(parsed, S.LEDGERS)
    row = {r.line_no: r for r in led.cleansed.collect()}
    assert row[2].end_date.isoformat() == "2018-01-01"          # empty end date closes at the default
    assert row[3].start_date.isoformat() == "2018-01-01"        # ISO date in a dotted column
    assert len(row[3].ledger_account_name) == 255


def test_keep_last_line_and_quarantine(spark):
    # Invented account extracts: a repeated key, an unknown column, a 21-digit number.
    head = b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
    a = "01.01.2018;31.12.2050;5;30102643000000000005;{};1;643".format
    files = {
        "d1/md_account_d.csv": [head, a("П").encode(), a("А").encode()],
        "d2/md_account_d.csv": [head + b";EXTRA", (a("А") + ";x").encode()],
        "d3/md_account_d.csv": [head, b"01.01.2018;31.12.2050;6;301026430000000000061;A;1;643"],
    }
    lines = made_up_lines(spark, files)
    l = loading.load_table(X.parse_extracts(lines), S.ACCOUNTS)
    table = l.table.collect()
    assert [(r.account_rk, r.char_type, r.file_name, r.line_no) for r in table] == [(5, "А", "d1/md_account_d.csv", 3)]
    rejected = {r.file_name: r.reason for r in l.rejected.collect()}
    assert rejected == {"d2/md_account_d.csv": "unknown_column", "d3/md_account_d.csv": "too_long"}
    report = {(r.drop_name, r.table_name): (r.status, r.lines_read, r.rows_kept)
              for r in loading.load_report(lines, [l]).collect()}
    assert report[("d1", "md_account_d")] == ("loaded", 2, 1)
    assert report[("d2", "md_account_d")] == ("rejected", 1, 0)


def test_postings_keep_identical_lines(spark):
    # Invented posting extract with two identical lines.
    files = {"d1/ft_posting_f.csv": [b"oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount",
                                     b"2018-01-02;1;2;10,00;10,00", b"2018-01-02;1;2;10,00;10,00"]}
    l = loading.load_table(X.parse_extracts(made_up_lines(spark, files)), S.POSTINGS)
    assert l.table.count() == 2
    assert l.table.agg(F.sum("credit_amount")).first()[0] == D("20")
