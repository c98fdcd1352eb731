"""One row of each group of near copies stays, whatever the ids are."""

import corpus_pipeline


def test_missing_and_repeated_ids(spark):
    one, two, three = (" ".join(f"{p}{i}" for i in range(40)) for p in "xyz")
    rows = [(None, one), (None, one), (5, two), (5, two), (5, three), (7, two + " more"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(None, one), (5, two), (5, three), (None, None), (None, None)], key=repr)
