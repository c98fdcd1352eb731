"""Fingerprints add up like paragraphs, and tell how much two texts have in common.  All texts are made up."""

from pyspark.sql import functions as F

from ledgerkit.llm import fingerprints as fp

A = "the river carries seven small boats\npast old stone bridges\nwhile children count every sail"
TEXTS = {"a": A, "same": A, "turned": "\n".join(reversed(A.split("\n"))), "shorter": A.rsplit("\n", 1)[0], "last": A.rsplit("\n", 1)[1],
         "twice": A + "\n" + A, "blank": A + "\n", "spaced": A.replace(" ", "  ", 1), "other": "nothing in common with any of it here", "empty": "", "null": None,
         "spaces": "  ", "long": ("word after word " * 20_000).strip()}


def prints(spark):
    rows = [(k, t, "x") for k, t in TEXTS.items()]
    df = fp.with_fingerprint(spark.createDataFrame(rows, "name string, text string, pairs string").repartition(3))
    return df, {r.name: bytes(r.fingerprint) for r in df.collect()}


def test_equal_only_for_the_same_paragraphs(spark):
    _, got = prints(spark)
    assert got["a"] == got["same"] == got["turned"] and got["empty"] == got["null"]
    assert len(set(got.values())) == len(TEXTS) - 3


def test_paragraphs_are_added_and_taken_away(spark):
    df, got = prints(spark)
    pair = df.select(*(F.max(F.when(F.col("name") == k, F.col("fingerprint"))).alias(k) for k in TEXTS))
    row = pair.select(fp.plus("shorter", "last").alias("sum"), fp.minus("a", "last").alias("rest"), fp.minus("twice", "a").alias("once"),
                      fp.plus("a", "empty").alias("blank"), fp.plus("a", F.lit(None).cast("binary")).alias("a")).first()
    assert bytes(row["sum"]) == got["a"] and bytes(row["rest"]) == got["shorter"] and bytes(row["once"]) == got["a"]
    assert bytes(row["blank"]) == got["blank"] and bytes(row["a"]) == got["a"]


def test_likeness(spark):
    df, _ = prints(spark)
    a = df.where("name = 'a'").select(F.col("fingerprint").alias("first"))
    got = {r.name: r.likeness for r in df.crossJoin(a).select("name", fp.likeness("fingerprint", "first").alias("likeness")).collect()}
    assert got["a"] == got["turned"] == 1 and got["twice"] > 0.99 and got["spaced"] > 0.99
    assert 0.6 < got["shorter"] < 0.95 and got["other"] < 0.4 and got["empty"] == got["spaces"] == 0
    assert fp.with_fingerprint(df.limit(0).drop("fingerprint")).isEmpty()
