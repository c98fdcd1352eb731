"""Verdicts of the fertility bands against labelled documents that the bands were not fitted on."""

import os

from ledgerkit.llm import jobs
from tests.conftest import sample


def test_bands_reject_poor_documents_and_keep_good_ones(spark):
    folder = sample("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = jobs.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id").collect()
    poor, good = ([r.kept for r in rows if r.quality == q] for q in (0, 1))
    print(f"poor kept {sum(poor)} of {len(poor)}, good kept {sum(good)} of {len(good)}")
    assert sum(poor) <= 0.2 * len(poor)
    assert sum(good) >= 0.98 * len(good)
