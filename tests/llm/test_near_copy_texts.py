"""Only texts that may belong to a group are shuffled to be compared."""

from ledgerkit.llm.near_copies import _held_by


def test_other_texts_are_left_out(spark):
    docs = spark.range(1000).selectExpr("id - 500 as doc_id", "cast('text' as binary) as text")
    groups = docs.where("doc_id % 100 = 0").select("doc_id")
    found = {r.doc_id for r in _held_by(docs, groups).collect()}
    assert found >= {*range(-500, 500, 100)} and len(found) < 20
