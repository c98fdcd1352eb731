"""Nulls in every column, empty tables, repeated rows, and extra columns whose names the operators use themselves."""

import pytest

import corpus_pipeline
from ledgerkit.llm import (byte_bpe, chat_format, decontamination, fertility, jobs, line_dedup, near_copies,
                           secret_scan, sharding, substring_dedup, url_rules)
from tests.llm import brute

#: Names that the operators give to columns of their own.
CLASHING = ("size", "shard", "slot", "node", "key", "line", "lines", "rank", "hash", "doc", "keep", "kept", "spans", "clean", "row_key",
            "position", "set", "component", "component_id", "n_shingles", "id", "cut", "shared", "text_hash", "word", "count", "row", "_row", "_passages",
            "_fertility", "found", "fingerprint")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING) + ", `a.b c` string"

PROSE = "the quick river carries seven small boats past old stone bridges while children count every painted sail at noon today"
SHARED = "This line is long enough and stands in many documents."
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
TEXTS = [
    (1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE + " again"), (4, None), (5, ""), (6, " \n\n "), (None, PROSE), (None, None),
    (7, "word"), (8, f"Before it came {ITEM} and then many other words followed it here until the end of the text was near enough"),
    (9, "x" * 300_000), (10, "é漢字 \U0001f600 " * 50), *((i, f"{SHARED}\nOwn text number {i} has words of its own: {i * 7} {i * 11} {i * 13} {i * 17} done")
                                                        for i in range(20, 27)),
]


@pytest.fixture(scope="module")
def docs(spark):
    extra = tuple("kept as it is" for _ in (*CLASHING, "a.b c"))
    rows = [(k, t, None if k == 3 else "en", None, None if t is None else len(t), *extra) for k, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([("a", ITEM), ("b", None), ("c", ""), (None, None)], "item_id string, text string")


def identified(rows):
    return sorted((tuple(r) for r in rows if r[0] is not None), key=repr)


def test_line_dedup_keeps_other_columns(docs):
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(TEXTS) and all(r[c] == "kept as it is" for r in rows for c in CLASHING)
    assert [r.doc_id for r in rows if r.text and SHARED in r.text] == [26]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_passages(docs, items):
    out = decontamination.remove_passages(docs, items)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(TEXTS) and not any(ITEM in (r.text or "") for r in rows)
    untouched = [(k, t) for k, t in TEXTS if k != 8]
    assert identified((r.doc_id, r.text) for r in rows if r.doc_id != 8) == identified(untouched)
    assert decontamination.remove_passages(docs, items.limit(0)).count() == len(TEXTS)


def test_near_copies(docs):
    rows = near_copies.near_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    want = brute.near_copies([(k, t) for k, t in TEXTS if k is not None])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == want
    assert {r.component_id for r in rows if r.doc_id is None} == {1, None}


def test_repeated_passages(docs):
    rows = substring_dedup.remove_repeats(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id for r in rows if r.intervals and r.doc_id is not None} >= {2, 3}


def test_shards(docs):
    rows = sharding.kd_shards(docs, shards=4).collect()
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode()) + 1 for _, t in TEXTS)
    assert {r.shard for r in rows} <= {0, 1, 2, 3}


def test_columns_added_to_documents(docs):
    ranks = jobs.tokenizer_file(jobs.RANKS)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in decoded) == sorted(t or "" for _, t in TEXTS)
    measured = fertility.measure(docs, jobs.tokenizer_file(jobs.PIECES)).withColumn("ok", fertility.accepted()).collect()
    assert {r.doc_id for r in measured if r.ok} >= {1, 2, 3, 8} and not {r.doc_id for r in measured if r.ok} & {4, 5, 6, 7, 9}
    # An invented credential.
    one = docs.where("doc_id = 1").selectExpr("*").withColumn("text", docs.text.substr(1, 3)).unionByName(docs.where("doc_id = 4"))
    assert {r.doc_id: r.spans for r in secret_scan.find_secrets(one).collect()} == {1: [], 4: []}


def test_page_addresses(spark):
    # Made-up addresses, some of them no addresses at all.
    urls = [(1, "http://A.example.org/es/x?y"), (2, None), (3, ""), (4, "no scheme"), (5, "http://"), (5, "http://"), (None, "ftp://b.com/de/1#z"),
            (6, "https://example.org/en/12"), (7, "https://example.org/en/2")]
    pages = spark.createDataFrame([(*u, "x", "y") for u in urls], "page_id bigint, url string, token string, mined string")
    labelled = spark.createDataFrame([], "url string, bad boolean")
    rows = url_rules.judge(pages, labelled).collect()
    assert identified(rows) == identified([
        (1, "a.example.org", "/es/x", "example.org/es/", "block"), *((k, "", "", None, "allow") for k in (2, 3, 4, 5, 5)),
        (6, "example.org", "/en/12", "example.org/en/1", "block"), (7, "example.org", "/en/2", "org/", "allow")])
    assert [tuple(r)[1:] for r in rows if r.page_id is None] == [("b.com", "/de/1", "com/de/", "block")]


def test_mined_address_rules(spark):
    """Pages under one path are bad, whatever their host; made-up addresses."""
    rows = [(i, f"http://site{i % 7}.net/{'casino' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, bad boolean")
    verdicts = {r.page_id: r.verdict for r in url_rules.judge(pages, pages.where("page_id < 300")).collect()}
    assert verdicts == {i: "block" if bad else "allow" for i, _, bad in rows}


def test_conversations_are_restored(spark):
    """Made-up chat turns, with control strings in texts and roles, nulls, and rows out of order."""
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (2, 0, None, None),
             (2, 1, "assistant", None), (3, 0, "user", "<\\|im_end|> <\\\\s>"), (3, 1, "assistant", "a\nb"), (3, 2, "assistant", "again")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, segment string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(df)).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for _, _, r, t in sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])]
        trained = "".join(t for r, t in mine if r == "assistant")
        assert got[conv].turns_sha256 == brute.sha("".join(f"{r}\n{t}\n" for r, t in mine))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(mine), len(trained), brute.sha(trained))
    assert {k: r.allowed for k, r in got.items()} == {1: True, 2: False, 3: False}


def test_empty_tables(spark, docs, items):
    none, ranks = docs.limit(0), jobs.tokenizer_file(jobs.RANKS)
    for out in (line_dedup.drop_shared_lines(none), decontamination.remove_passages(none, items), near_copies.near_copies(none),
                substring_dedup.remove_repeats(none), sharding.kd_shards(none, shards=4), byte_bpe.decode(byte_bpe.encode(none, ranks), ranks),
                fertility.measure(none, jobs.tokenizer_file(jobs.PIECES)), secret_scan.find_secrets(none)):
        assert out.isEmpty()
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_format.read_back(chat_format.format_conversations(turns)).isEmpty()


def test_pipeline_stages(spark, docs, items, tmp_path):
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for start in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, start, str(tmp_path)).columns == docs.columns
        start.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
        assert all(r.exact for r in rows)
        if start is docs:
            assert {r.doc_id for r in rows} >= {1, 8, *range(20, 27)} and not {r.doc_id for r in rows} & {2, 3, 4, 5, 6, 7}
