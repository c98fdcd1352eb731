"""Removal of passages when the items need several automata."""

from ledgerkit.llm import decontamination


def words(prefix, n):
    return [f"{prefix}{i}" for i in range(n)]


def test_results_do_not_depend_on_the_number_of_automata(spark, monkeypatch):
    a, b, own = words("a", 40), words("b", 30), words("own", 60)
    overlap = words("c", 12)
    items = [("a", a), ("b", b), ("c", overlap), ("d", overlap[6:] + words("d", 8))]
    texts = [
        a + own[:30] + b,  # 70 of 100 words, from two items
        own[:30] + overlap + words("d", 8) + own[30:],  # two items that overlap
        own[:30] + a[:6] + b[:15] + a[6:12] + own[30:],  # removing one passage joins up another
        own, [],
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in items], "item_id string, text string")

    def cleaned():
        return {r.doc_id: (r.text or "").split() for r in decontamination.remove_passages(docs, table).collect()}

    want = {1: own, 2: own, 3: own, 4: []}
    assert cleaned() == want
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 10)
    assert decontamination._automata(table, 10).count() == 4
    assert cleaned() == want
