"""Where jobs keep their tables: the cluster's shared checkpoint folder.

Jobs write marts, reports, audit events and lineage cuts under the folder
named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).  Only a
local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerkit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession, source_dir: str, job: str, fresh: bool = False) -> str:
    """A store folder for ``job`` over ``source_dir``; ``fresh`` gives an empty one."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    suffix = f"/{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_root(spark)}/ledgerkit/{tag}/{job}{suffix}"


_scratch = threading.local()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that are written inside the block; its results must be stored by its end."""
    outer, _scratch.paths = getattr(_scratch, "paths", None), []
    try:
        yield
    finally:
        for name in _scratch.paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _scratch.paths = outer


def together(work: Callable, items: Sequence) -> list:
    """``work`` on every item at the same time; what it writes in between belongs to the caller's ``scratch`` block."""
    paths = getattr(_scratch, "paths", None)

    def run(item):
        _scratch.paths = paths
        return work(item)

    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        return list(pool.map(run, items))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """The session's settings changed inside the block, and as they were after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_tasks(spark: SparkSession, parts: int = 400):
    """Give tables that grow more tasks, not larger ones, for what runs inside the block.

    Shuffles start with at least ``parts`` partitions, which adaptive execution
    joins up to 16 MB; of files, a task reads up to 32 MB.
    """
    first_cut = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    usual = spark.conf.get(first_cut, None) or spark.conf.get("spark.sql.shuffle.partitions")
    return settings(spark, {first_cut: max(parts, int(usual)), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
                            "spark.sql.files.maxPartitionBytes": "32MB"})


def computed(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed now, by small tasks, and read back from the shared folder.

    The caller's session decides how many tasks a query gets that runs later, and
    with few of them each task's memory grows with the tables.
    """
    with small_tasks(df.sparkSession):
        return written(df, name)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps do not recompute it."""
    path = f"{shared_root(df.sparkSession)}/ledgerkit/written/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if getattr(_scratch, "paths", None) is not None:
        _scratch.paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
