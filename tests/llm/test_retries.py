"""Test that results are correct when every task reading the documents fails its first attempt."""

import random

from tests.llm.corpus import sort_by_id, documents, random_text
from tests.test_retries import inject_task_failures
from waitscope.llm.jaccard_join import jaccard_join
from waitscope.llm.lm_scoring import fit_ngram_model, score_texts
from waitscope.llm.warc import ArchiveLayout, read_warc, write_warc

TEXTS = [f"{random_text(random.Random(i % 20), 80)} {i}" for i in range(60)]


def test_recomputed_batches_stay_aligned_with_their_results(spark, small_batches):
    docs_df = documents(spark, TEXTS)
    assert [
        row.component_id
        for row in sort_by_id(jaccard_join(inject_task_failures(docs_df)))
    ] == [*range(20)] * 3
    model = fit_ngram_model(inject_task_failures(docs_df))
    assert model.totals.n_tokens == 60 * 82
    shuffled_df = score_texts(inject_task_failures(docs_df), model, broadcast_bytes=0)
    assert sort_by_id(shuffled_df) == sort_by_id(score_texts(docs_df, model))


def test_manifest_excludes_files_from_failed_attempts(spark, small_batches, tmp_path):
    pages_df = documents(spark, TEXTS).selectExpr(
        "doc_id AS page_id", "'a' AS url", "text AS html"
    )
    manifest_df = write_warc(
        inject_task_failures(pages_df), str(tmp_path), ArchiveLayout(file_bytes=2000)
    )
    records = sort_by_id(
        read_warc(manifest_df).filter("record_type != 'warcinfo'"), "page_id"
    )
    assert [row.payload.decode() for row in records] == TEXTS
