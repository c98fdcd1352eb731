"""Load raw extracts into the six typed detail tables.

Per table: scan its files, cleanse every field, keep the last line per key
within each file, check constraints, quarantine whole files that fail the
schema match or any check, pool the accepted files and keep the last line
per key in (file_name, line_no) order.  All of it is one lazy plan per table;
de-duplication is an aggregate (``max_by``), so a key repeated on a third of
all lines is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerkit import schemas as S
from ledgerkit.plans.cleanse import cleanse_wide
from ledgerkit.session import together, written
from ledgerkit.sources import extracts as X

TABLES = (S.ACCOUNTS, S.CURRENCIES, S.RATES, S.LEDGERS, S.BALANCES, S.POSTINGS)
TOO_LONG_COLUMNS = ("account_number", "currency_code", "code_iso_char", "code_iso_num", "chapter", "characteristic")


def raw_wide(parsed: DataFrame, spec: S.TableSpec) -> DataFrame:
    """One text column per declared column, matched by lower-cased header name."""
    raw_keys = [k for k in spec.key if not isinstance(spec.col(k).dtype, DateType)]
    cols = [X.field(F.col("names"), F.col("fields"), c).alias(c) for c in spec.names]
    key_text = F.struct(*[X.field(F.col("names"), F.col("fields"), k).alias(k) for k in raw_keys]) \
        if raw_keys else F.lit(None)
    return parsed.select("file_name", "line_no", *cols, key_text.alias("_raw_key"))


def keep_last(df: DataFrame, by: list[Column], order: Column) -> DataFrame:
    """Per ``by``, the row with the largest ``order``; a map-side combinable aggregate."""
    cols = [c for c in df.columns]
    return (df.groupBy(*by).agg(F.max_by(F.struct(*cols), order).alias("_r")).select("_r.*"))


def dedup_in_file(clean: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Keep the last line per key within each file; postings keep every line."""
    if not spec.key:
        return clean
    by = [F.col("file_name")] + [
        F.col(k) if isinstance(spec.col(k).dtype, DateType) else F.col("_raw_key").getField(k) for k in spec.key]
    return keep_last(clean, by, F.col("line_no"))


def rule_breaks(rows: DataFrame, spec: S.TableSpec) -> dict[str, Column]:
    """For each rule, how many values of a cleansed row break it."""
    def missing(c: str):
        # An unreadable integer is present (a bad_integer), not missing.
        bad = f"_bad_{c}"
        return F.col(c).isNull() & ~F.col(bad) if bad in rows.columns else F.col(c).isNull()

    def values(tests) -> Column:
        return sum((F.coalesce(t, F.lit(False)).cast("long") for t in tests), F.lit(0).cast("long"))

    return {"null_required": values(missing(c) for c in spec.required),
            "too_long": values(F.length(F.col(c)) > spec.col(c).max_len for c in TOO_LONG_COLUMNS if c in spec.names and spec.col(c).max_len),
            "bad_integer": values(F.col(f"_bad_{c}") for c in spec.names if f"_bad_{c}" in rows.columns)}


def violations(kept: DataFrame, spec: S.TableSpec) -> DataFrame:
    """(file_name, rule, violations): values that break a rule, after in-file dedup; only rules that are broken."""
    breaks = rule_breaks(kept, spec)
    agg = kept.groupBy("file_name").agg(*[F.sum(count).alias(rule) for rule, count in breaks.items()])
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in breaks])
    return agg.select("file_name", F.inline(rules)).where(F.col("violations") > 0)


def conformance(headers: DataFrame, spec: S.TableSpec) -> DataFrame:
    """(file_name, table_name, unknown, omitted, status) for the table's files."""
    target = F.array(*[F.lit(c) for c in spec.names])
    unknown = F.filter("names", lambda n: ~F.array_contains(target, n))
    omitted = F.filter(target, lambda t: ~F.array_contains(F.col("names"), t))
    return headers.select(
        "file_name", F.lit(spec.name).alias("table_name"),
        F.array_join(unknown, ",").alias("unknown"), F.array_join(omitted, ",").alias("omitted"),
        F.when(F.size(unknown) == 0, F.lit("ok")).otherwise(F.lit("unknown_column")).alias("status"))


@dataclass
class TableLoad:
    spec: S.TableSpec
    headers: DataFrame       # file_name, headers, names, encoding, delimiter
    cleansed: DataFrame      # every data line, cleansed
    kept_in_file: DataFrame  # after in-file de-duplication
    conform: DataFrame
    checks: DataFrame
    rejected: DataFrame      # file_name, reason
    table: DataFrame         # declared columns + file_name, line_no
    line_counts: DataFrame   # file_name, lines_read

    def table_rows(self) -> DataFrame:
        """The rows of accepted files, before those of several files are merged by key."""
        return self.kept_in_file.join(self.rejected, "file_name", "left_anti").select(*self.spec.key_first, "file_name", "line_no")


def with_faults(rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Cleansed rows with ``faults``: the rules that each one breaks, comma-separated, empty for a good row."""
    named = [F.when(count > 0, rule) for rule, count in rule_breaks(rows, spec).items()]
    return rows.withColumn("faults", F.concat_ws(",", *named))


def merge_rows(current: DataFrame, files: DataFrame, rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """``current`` with these files' rows replaced by ``rows``; of equal keys the last line stays."""
    return add_rows(current.join(files, "file_name", "left_anti"), rows, spec)


def add_rows(current: DataFrame, rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """``current`` and ``rows`` together; of equal keys the last line stays."""
    pool = current.select(*rows.columns).unionByName(rows)
    return keep_last(pool, [F.col(k) for k in spec.key], F.struct("file_name", "line_no")).select(*rows.columns) if spec.key else pool


def accepted_rows(kept: DataFrame, rejected: DataFrame, spec: S.TableSpec) -> DataFrame:
    """The table's rows: those of files not rejected, the last one per key."""
    out_cols = [*spec.key_first, "file_name", "line_no"]
    accepted = kept.join(rejected, "file_name", "left_anti").select(*out_cols)
    if not spec.key:
        return accepted
    return keep_last(accepted, [F.col(k) for k in spec.key], F.struct("file_name", "line_no")).select(*out_cols)


def change_log(load: TableLoad) -> DataFrame:
    """What each accepted file changed in a keyed table, against what earlier files had left.

    Files count in the order of their names, and of a file the last line per
    key.  A line that repeats its key's values changes nothing and gives no row.
    """
    spec = load.spec
    values = sorted(set(spec.names) - set(spec.key))
    accepted = load.kept_in_file.join(load.rejected, "file_name", "left_anti").select("file_name", "line_no", *spec.names)
    rows = keep_last(accepted, [F.col("file_name"), *[F.col(k) for k in spec.key]], F.col("line_no"))
    before = F.lag(F.struct("file_name", "line_no", *values)).over(Window.partitionBy(*spec.key).orderBy("file_name"))
    rows = rows.withColumn("_before", before)
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in values])
    added = F.col("_before").isNull()
    return rows.withColumn("_differing", differing).where(added | (F.col("_differing") != "")).select(
        "file_name", "line_no", F.when(added, "added").otherwise("changed").alias("change"),
        F.when(~added, F.col("_differing")).alias("changed_columns"),
        F.col("_before.file_name").alias("previous_file"), F.col("_before.line_no").alias("previous_line"))


def load_tables_once(extracts: X.ParsedExtracts, specs: Sequence[S.TableSpec]) -> list[TableLoad]:
    """The loads of several tables, each with its cleansed lines written, so that checks and rows have short plans."""
    return together(lambda spec: load_table(extracts, spec, stored=True), specs)


def load_table(extracts: X.ParsedExtracts, spec: S.TableSpec, stored: bool = False) -> TableLoad:
    files = extracts.of_table(spec.name)
    headers, parsed = files.headers, files.data
    cleansed = cleanse_wide(raw_wide(parsed, spec), spec)
    kept = dedup_in_file(cleansed, spec)
    if stored:
        kept = written(kept, f"cleansed-{spec.name}")
    conform = conformance(headers, spec)
    checks = violations(kept, spec)
    rejected = (conform.where(F.col("status") != "ok").select("file_name", F.col("status").alias("reason"))
                .unionByName(checks.select("file_name", F.col("rule").alias("reason")))
                .groupBy("file_name").agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reason")))
    table = accepted_rows(kept, rejected, spec)
    counts = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"))
    return TableLoad(spec, headers, cleansed, kept, conform, checks, rejected, table, counts)


def file_facts(loads: list[TableLoad]) -> DataFrame:
    """(file_name, table_name, lines_read, reason): a row per file; the reason is NULL for accepted files."""
    facts = [l.headers.select("file_name").join(l.line_counts, "file_name", "left").join(l.rejected, "file_name", "left")
             .select("file_name", F.lit(l.spec.name).alias("table_name"),
                     F.coalesce("lines_read", F.lit(0)).cast("long").alias("lines_read"), "reason") for l in loads]
    return reduce(DataFrame.unionByName, facts)


def settle(loads: list[TableLoad]) -> tuple[list[TableLoad], DataFrame]:
    """Decide every file's fate once: the file facts are written, and the tables read them instead of checking again.

    Each table's facts have a query of their own: adaptive execution plans a query
    anew after each of its shuffles, which takes long for all tables in one.
    """
    facts = together(lambda l: written(file_facts([l]), f"file-facts-{l.spec.name}"), loads)
    facts = written(reduce(DataFrame.unionByName, facts).coalesce(1), "file-facts")
    settled = []
    for l in loads:
        rejected = facts.where((F.col("table_name") == l.spec.name) & F.col("reason").isNotNull()).select("file_name", "reason")
        settled.append(replace(l, rejected=rejected, table=accepted_rows(l.kept_in_file, rejected, l.spec)))
    return settled, facts


def load_report(lines: DataFrame, loads: list[TableLoad], facts: DataFrame | None = None) -> DataFrame:
    """(drop_name, table_name, status, lines_read, rows_kept) per drop and table."""
    drops = lines.select(X.drop_name(F.col("file_name")).alias("drop_name")).distinct()
    grid = drops.select("drop_name", F.explode(F.array(*[F.lit(l.spec.name) for l in loads])).alias("table_name"))
    kept = reduce(DataFrame.unionByName, [l.table.select("file_name") for l in loads]).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_kept"))
    per_file = (facts or file_facts(loads)).join(kept, "file_name", "left").select(
        X.drop_name(F.col("file_name")).alias("drop_name"), "table_name", "lines_read", "rows_kept",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"))
    j = grid.join(per_file, ["drop_name", "table_name"], "left")
    return j.select("drop_name", "table_name", F.coalesce("status", F.lit("missing")).alias("status"),
                    F.coalesce("lines_read", F.lit(0)).cast("long").alias("lines_read"),
                    F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"))
