"""Test the corpus pipeline end to end, and every job on an empty corpus."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from loadbay.llm.jobs import JOBS
from loadbay.llm.tables import SCHEMAS
from loadbay.sinks.workspace import materialise
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus
from tests.support import make_df
from tests.test_lost_executors import simulate_executor_loss


def test_each_stage_produces_expected_output_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(spark)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    long_text = generate_text(99, 30_000)
    clean = [
        (n, generate_text(n), "xx", "big" if n > 2 else None, None) for n in range(40)
    ]
    # The email address is synthetic.
    retained = [
        (40, long_text, None, "big", 1),
        (41, f"{generate_text(41)} a@b.example", "xx", None, 1),
    ]
    duplicates = [
        clean[0],
        (50, generate_text(1).upper(), "xx", "big", 1),
        (51, f"{long_text} ka", "xx", "big", 1),
    ]
    non_alphabetic = [
        (n, text, "xx", "big", 1) for n, text in enumerate([None, "", "12 #"], 60)
    ]
    docs = make_df(
        spark, SCHEMAS["documents"], clean + retained + duplicates + non_alphabetic
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, SCHEMAS["documents"], []).dtypes
        docs = materialise(
            stage(
                spark, with_conflicting_columns(docs, "score", "size"), str(tmp_path)
            ),
            name,
        )
        results.append(docs.collect())

    identified, deduplicated, redacted, mixed, packed = results
    assert Counter(map(tuple, identified)) == Counter(clean + retained + duplicates)
    assert Counter(map(tuple, deduplicated)) == Counter(clean + retained)
    expected_texts = {doc_id: text for doc_id, text, *_ in clean + retained} | {
        41: f"{generate_text(41)} [EMAIL]"
    }
    assert {
        row.doc_id: row.text for row in redacted if row.n_chars == len(row.text)
    } == expected_texts
    copy_counts = Counter(row.doc_id for row in mixed)
    assert [copy_counts[doc_id] for doc_id in (0, 1, 2, 41)] == [3] * 4 and len(
        copy_counts
    ) < len(expected_texts)
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == copy_counts


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
