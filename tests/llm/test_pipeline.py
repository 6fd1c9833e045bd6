"""Test that each pipeline stage is applied and that all jobs accept empty tables. The toxic terms are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from listwright.llm import jobs
from listwright.llm.corpus import load
from listwright.sources.workspace import stage
from tests.comparison import rows
from tests.llm.texts import generate_text

JOBS = [
    jobs.near_duplicates,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.quality_rule_verdicts,
    jobs.packed_sequences,
    jobs.license_notices,
    jobs.url_verdicts,
    jobs.document_fingerprints,
    jobs.language_model_scores,
    jobs.token_round_trip,
    corpus_pipeline.run,
]


def generate_corpus():
    """Yield documents in tens: one junk, one toxic, six clean, then an exact and a near duplicate of the last clean one."""
    rng = random.Random(10)
    for _ in range(120):
        original = generate_text(rng, 120)
        yield generate_text(rng, 80).upper().replace(" ", "!! ")
        yield f"{generate_text(rng, 50)} zyxqel {generate_text(rng, 50)} wuhjing"
        yield from (generate_text(rng, 100) for _ in range(5))
        yield from (original, original, f"{original} and one more line")


def test_packs_only_clean_deduplicated_documents(spark, corpus_dir):
    labels = [(n, int(n % 10 != 0), int(n % 10 == 1)) for n in range(700)]
    chunks = corpus_pipeline.run(
        spark, corpus_dir(documents=enumerate(generate_corpus()), labels=labels)
    )
    assert rows(chunks.select("doc_id").distinct()) == [
        (n,) for n in range(1200) if 2 <= n % 10 <= 7
    ]


def test_stages_preserve_schema_with_edge_case_and_duplicate_rows(
    spark, corpus_dir, odd_texts
):
    documents = [*enumerate(odd_texts), (20, odd_texts[20]), (None, odd_texts[21])]
    data_dir = corpus_dir(
        documents=documents,
        labels=[(n, 1, 0) for n in range(12, 40)] + [(1, None, None)],
    )
    docs = load(spark, data_dir, "documents").withColumns(
        dict.fromkeys(["score", "kept", "row", "shard"], lit("x"))
    )
    expected_dtypes = docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        docs = stage(apply_filter(spark, docs, data_dir), name)
        assert docs.dtypes == expected_dtypes
    expected_ids = [None, *(n for n, text in enumerate(odd_texts) if text != "ONE\n")]
    assert rows(docs.select("doc_id", "score")) == [(n, "x") for n in expected_ids]
    assert pack(spark, docs, data_dir).filter("start = 0").count() == len(expected_ids)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, corpus_dir, job):
    assert job(spark, corpus_dir()).collect() == []
