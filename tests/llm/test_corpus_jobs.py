"""Whole jobs over a sample folder with nulls and repeated rows, against plain Python versions."""

import zlib
from collections import Counter

import pytest

from ledgerkit.llm import jobs
from tests.llm import brute


@pytest.fixture(scope="module")
def folders(spark, small_dir, odd_dir):
    def docs(folder, table="documents", columns=("doc_id", "text")):
        return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]
    return [(f, docs(f), docs(f, "benchmark", ("item_id", "text"))) for f in (small_dir, odd_dir)]


def test_contaminated_documents(spark, folders):
    for folder, docs, items in folders:
        want = {k: (n, h, len(i), brute.sha(",".join(i)), h > 0) for k, (n, h, i) in brute.contamination(docs, items).items()}
        got = {r[0]: tuple(r[1:]) for r in jobs.contaminated_documents(spark, folder).collect()}
        assert got == want
        assert any(w[4] for w in want.values())


def test_shared_line_drops(spark, folders):
    for folder, docs, _ in folders:
        want = {k: (len(a), len(a) - len(b), brute.sha("\n".join(b))) for k, (a, b) in brute.shared_lines(docs).items()}
        assert {r[0]: tuple(r[1:]) for r in jobs.shared_line_drops(spark, folder).collect()} == want


def test_document_shards(spark, folders):
    for folder, docs, _ in folders:
        rows = jobs.document_shards(spark, folder).collect()
        sizes = sorted((k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in docs)
        assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == sizes
        held = Counter()
        for r in rows:
            held[r.shard] += r["size"]
        assert sorted(held) == list(range(8))
        largest = max(s for _, s, _ in sizes)
        assert max(held.values()) - min(held.values()) <= 2 * largest + 0.02 * sum(held.values())
        for shard in held:
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_document_tokens(spark, folders):
    import tiktoken

    from ledgerkit.llm.byte_bpe import PATTERN, ByteBpe
    with open(jobs.tokenizer_file(jobs.RANKS), "rb") as file:
        bpe = ByteBpe(file.read())
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.rank, special_tokens={})
    for folder, docs, _ in folders:
        want = {}
        for k, t in docs:
            ids = encoding.encode_ordinary(t or "")
            want[k] = (len(ids), brute.sha(",".join(map(str, ids))), brute.sha(t or ""))
        assert {r[0]: tuple(r[1:]) for r in jobs.document_tokens(spark, folder).collect()} == want


def test_repeated_passages(spark, folders):
    for folder, docs, _ in folders:
        want = {k: (n, n - len(kept), brute.sha(" ".join(kept))) for k, (n, kept) in brute.repeated_passages(docs).items()}
        assert {r[0]: tuple(r[1:]) for r in jobs.repeated_passages(spark, folder).collect()} == want
        assert any(w[1] for w in want.values())


def test_near_copy_groups(spark, folders):
    for folder, docs, _ in folders:
        assert {r[0]: tuple(r[1:]) for r in jobs.near_copy_groups(spark, folder).collect()} == brute.near_copies(docs)


def test_document_quality(spark, folders):
    for folder, docs, _ in folders:
        rows = jobs.document_quality(spark, folder).collect()
        assert {r[0]: tuple(r[1:7]) for r in rows} == {k: brute.quality(t) for k, t in docs}
        assert not any(r.kept and r.base_failed for r in rows)


def test_secret_spans(spark, folders):
    for folder, docs, _ in folders:
        for r in jobs.secret_spans(spark, folder).collect():
            want = brute.secrets(dict(docs)[r.doc_id])
            assert r.base_sha256 == brute.sha(",".join(want))
            assert set(want) <= set(r.spans.split(",")) | {""}
