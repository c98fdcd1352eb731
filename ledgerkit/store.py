"""A folder of parquet tables with the write patterns the marts need.

* ``replace_days``: replace whole day partitions.  Days that produce rows are
  overwritten dynamically; requested days that produce none are emptied, so a
  rerun after postings were withdrawn leaves no stale rows.
* ``append``: add rows, never rewriting existing files.
* ``publish``: replace a whole table atomically.  Each version is written to
  its own folder and becomes current only when a commit row is appended
  afterwards, so readers see the old version or the new one, never a half
  written or empty table.
* ``publish_part`` and ``publish_buckets``: a version may consist of several
  folders, joined by ``+`` in its name.  New rows, or the buckets of keys that a
  merge touches, are written to folders of their own; the rest is taken over as
  it is.
* ``tidy``: remove what is no longer current, as far as this object wrote it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerkit.session import settings, small_tasks

COMMITS = "table_name string, version string, committed long"
READERS = "reader string, table_name string, version string, since timestamp, open boolean"
#: Appended parts of a table before they are merged into one.
MOST_PARTS = 50


@contextmanager
def open_days(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Let each task write up to ``most`` days side by side; otherwise it first sorts all its rows by day."""
    with small_tasks(spark), settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": most}):
        yield


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()  # folders that this object wrote, the only ones it may remove

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, table: str, schema=None) -> DataFrame:
        """The table's rows; with ``schema``, an empty table when none was written yet."""
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], schema)

    def _folder(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _found(self, name: str) -> bool:
        files, path = self._folder(name)
        return files.exists(path)

    def discard(self, name: str) -> None:
        """Remove a folder that this object wrote; any other stays."""
        if name in self.made:
            files, path = self._folder(name)
            files.delete(path, True)
            self.made.remove(name)

    def finished(self, table: str) -> bool:
        """Whether the folder's write ran to its end; one that was stopped may leave files, but no success mark."""
        return self._found(f"{table}/_SUCCESS")

    # -- day slices ---------------------------------------------------------
    def replace_days(self, df: DataFrame, table: str, day_col: str,
                     days: Iterable[dt.date], gathered: bool = False) -> dict[dt.date, int]:
        """Make ``table`` hold exactly ``df``'s rows for each of ``days``.

        ``gathered`` says that each partition of ``df`` holds few days already.
        Returns rows written per requested day (0 for emptied days).
        """
        days = sorted(set(days))
        lo, hi = days[0], days[-1]
        rows = df.where(F.col(day_col).isin(days)) if len(days) < (hi - lo).days + 1 \
            else df.where(F.col(day_col).between(F.lit(lo), F.lit(hi)))
        seen = Observation(f"written_{table}_{time.time_ns()}")
        # Rebalancing on the day lets adaptive execution size the files of each
        # day: small days are coalesced, large ones split.
        rows = rows if gathered else rows.hint("rebalance", day_col)
        with open_days(df.sparkSession):
            (rows.observe(seen, F.collect_set(day_col).alias("days"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
                 .partitionBy(day_col).parquet(self.path(table)))
        produced = set(seen.get["days"] or [])
        empty_schema = df.drop(day_col).schema
        for d in days:
            if d not in produced:
                (self.spark.createDataFrame([], empty_schema).write.mode("overwrite")
                 .parquet(f"{self.path(table)}/{day_col}={d.isoformat()}"))
        counts = dict.fromkeys(days, 0)
        if produced:
            got = (self.read(table).where(F.col(day_col).between(F.lit(lo), F.lit(hi)))
                   .groupBy(day_col).count().collect())
            counts.update({r[0]: r[1] for r in got if r[0] in counts})
        return counts

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    # -- whole-table versions ------------------------------------------------
    def version(self, table: str, version: str, schema=None) -> DataFrame:
        """The rows of a stored version; with a known ``schema``, no file is opened to find it."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[f"{self.path(table)}/version={part}" for part in version.split("+")])

    def write_version(self, df: DataFrame, table: str, version: str | None = None) -> tuple[str, int]:
        """Write ``df`` as a new, not yet current version of ``table``; returns (version, rows).

        The version gets another name if a stopped write has left something under the given one.
        """
        if not version or self._found(f"{table}/version={version}"):
            version = f"{time.time_ns():020d}"
        written = Observation(f"version_{table}_{version}")
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.path(table)}/version={version}")
        self.made.add(f"{table}/version={version}")
        return version, int(written.get["rows"])

    def commit(self, versions: dict[str, str]) -> None:
        """Make the given versions current together: one appended file of commit rows."""
        now = time.time_ns()
        rows = [(table, version, now) for table, version in sorted(versions.items())]
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def publish(self, df: DataFrame, table: str) -> int:
        """Write ``df`` as a new version of ``table`` and commit it; returns rows written."""
        version, rows = self.write_version(df, table)
        self.commit({table: version})
        return rows

    def write_part(self, df: DataFrame, table: str, part: str) -> tuple[str, int]:
        """Write ``df`` in addition to the current rows of ``table``; returns the (version, rows added), not yet current.

        Current rows are not written again; a repeated part replaces itself.
        """
        parts = [p for p in self.parts(table) if not p.startswith(f"{part}.")]
        version, rows = self.write_version(df, table, f"{part}.{time.time_ns():020d}")
        if len(parts) >= MOST_PARTS:
            parts = [self.write_version(self.version(table, "+".join(parts)), table)[0]]
        return "+".join([*parts, version]), rows

    def publish_part(self, df: DataFrame, table: str, part: str) -> int:
        """Add ``df`` to ``table`` as ``write_part`` does and commit it; returns rows added."""
        version, rows = self.write_part(df, table, part)
        self.commit({table: version})
        return rows

    def publish_buckets(self, df: DataFrame, table: str, bucket: str, replaced: Iterable[str]) -> None:
        """Write ``df`` in a folder for each value of ``bucket``, in place of the ``replaced`` parts of the table."""
        kept, version = [p for p in self.parts(table) if p not in set(replaced)], f"{time.time_ns():020d}"
        seen = Observation(f"buckets_{table}_{version}")
        (df.hint("rebalance", bucket).observe(seen, F.collect_set(bucket).alias("values"))
         .write.partitionBy(bucket).parquet(f"{self.path(table)}/version={version}"))
        new = [f"{version}/{bucket}={value}" for value in sorted(seen.get["values"])]
        self.made.update(f"{table}/version={part}" for part in new)
        if kept or new:
            self.commit({table: "+".join([*kept, *new])})

    def current_version(self, table: str) -> str | None:
        if not self._found("_commits"):
            return None
        # Rows of stores written before commits had a time get none, and come first.
        commits = self.spark.read.schema(COMMITS).parquet(self.path("_commits"))
        order = F.struct(F.coalesce("committed", F.lit(0)), "version")
        return commits.where(F.col("table_name") == table).agg(F.max_by("version", order)).first()[0]

    def parts(self, table: str) -> list[str]:
        """The folders of the current version; none if the table was never committed."""
        version = self.current_version(table)
        return version.split("+") if version else []

    def current(self, table: str, schema=None) -> DataFrame:
        version = self.current_version(table)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version of {table}")
            return self.spark.createDataFrame([], schema)
        return self.version(table, version, schema)

    # -- old versions --------------------------------------------------------
    @contextmanager
    def reading(self, table: str) -> Iterator[DataFrame]:
        """The current rows, which stay readable until the block ends, whatever is stored and tidied meanwhile."""
        entry = (uuid.uuid4().hex, table, self.current_version(table))

        def note(is_open: bool) -> None:
            row = (*entry, dt.datetime.now(dt.timezone.utc), is_open)
            self.append(self.spark.createDataFrame([row], READERS).coalesce(1), "_readers")

        note(True)
        try:
            yield self.version(table, entry[2])
        finally:
            note(False)

    def _read_parts(self, table: str, longest: dt.timedelta) -> set[str]:
        """Parts that somebody is reading; a reader that never said it had finished counts for ``longest``."""
        since = dt.datetime.now(dt.timezone.utc) - longest
        readers = self.read("_readers", READERS).where(F.col("table_name") == table)
        open_ = readers.groupBy("reader", "version").agg(F.bool_and("open").alias("open"), F.min("since").alias("since"))
        return {part for r in open_.where(F.col("open") & (F.col("since") > F.lit(since))).collect() for part in r["version"].split("+")}

    def tidy(self, table: str, longest_read: dt.timedelta = dt.timedelta(days=1)) -> None:
        """Merge a table's appended parts, then remove its superseded ones.

        Only folders that this object wrote are removed, and none that is being read.
        """
        parts = self.parts(table)
        if len(parts) > 1 and not any("/" in part for part in parts):
            self.publish(self.version(table, "+".join(parts)), table)
            parts = self.parts(table)
        in_use = {f"{table}/version={part}" for part in {*parts, *self._read_parts(table, longest_read)}}
        for name in [m for m in self.made if m.startswith(f"{table}/version=") and m not in in_use]:
            self.discard(name)

    def stored_versions(self, table: str) -> int:
        """How many versions of the table are stored, the current one included."""
        files, path = self._folder(table)
        return sum(f.getPath().getName().startswith("version=") for f in files.listStatus(path)) if files.exists(path) else 0
