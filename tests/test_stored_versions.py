"""What a merge, a batch and a tidying leave of a table's files.  Extract files are made up for the test."""

from pathlib import Path

import pytest
from ledgerkit.session import scratch, written
from ledgerkit.store import Store
from ledgerkit.streaming.extracts import apply_extract_batch
from tests.test_extract_load import FILES
from tests.test_extracts import made_up_lines

POSTINGS = "ft_posting_f"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def files(store, table):
    """Each stored data file and when it was written."""
    return {str(f): f.stat().st_mtime_ns for f in Path(store.path(table)).rglob("*.parquet")}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_batch_adds_postings_without_rewriting(spark, store):
    lines = made_up_lines(spark, {**FILES, "d2/ft_posting_f.csv": FILES["d1/ft_posting_f.csv"]})
    apply_extract_batch(store, lines.where("file_name like 'd1%'"), 0)
    first = files(store, POSTINGS)
    for _ in range(2):  # a replay changes nothing
        apply_extract_batch(store, lines.where("file_name like 'd2%'"), 1)
        assert files(store, POSTINGS).items() >= first.items() and store.current(POSTINGS).count() == 6
    apply_extract_batch(store, lines.where("file_name like 'd1%' and line_no < 3"), 2)  # a file that lands again replaces its rows
    assert store.current(POSTINGS).count() == 4


def test_many_parts_are_merged(spark, store, monkeypatch):
    monkeypatch.setattr("ledgerkit.store.MOST_PARTS", 3)
    for i in range(5):
        store.publish_part(spark.range(i, i + 1), "t", f"batch-{i}")
    assert rows(store.current("t")) == [(i,) for i in range(5)] and len(store.parts("t")) == 3


def test_intermediate_tables_go_when_their_block_ends(spark):
    kept = written(spark.range(2), "kept")
    with scratch(spark):
        inner = written(spark.range(3), "inner")
        [folder] = {Path(f.removeprefix("file:")).parent for f in inner.inputFiles()}
        assert inner.count() == 3
    assert not folder.exists() and kept.count() == 2


def test_only_own_folders_are_removed(spark, store):
    store.publish(spark.range(3), "t")
    other = Store(spark, store.root)
    other.publish(spark.range(5), "t")
    other.publish(spark.range(7), "t")
    other.tidy("t")
    assert other.stored_versions("t") == 2 and other.current("t").count() == 7


def rows_of(store, spec, columns):
    return store.current(spec.name).select(*columns).collect()
