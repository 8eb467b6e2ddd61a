"""Check mixing targets against an iterative reference and samples against inclusion probabilities."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.llm.mixing import assign_cyclic_weights, mix_to_weights, explode_copies
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, get_executed_plan, make_df, to_row_multiset

DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {
        "": 40,
        "Z": 2,
        "a": 3000,
        "b": 110,
        "c": 260,
        "￮": 5,
        "😀": 700,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, int(rng.lognormvariate(4, 1))) for n, source in enumerate(sources)
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    weights = dict(zip(counts, [1, 2, 3] * 3))
    assert_rows(assign_cyclic_weights(docs, [1, 2, 3]), weights.items())

    mixed = mix_to_weights(docs, make_df(spark, WEIGHTS_SCHEMA, weights.items()))
    by_source = defaultdict(list)
    for row in mixed.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        source_rows = by_source[source]
        assert source_rows[0].source_size == sizes[source] and source_rows[
            0
        ].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
    remixed = mix_to_weights(
        docs.repartition(7), make_df(spark, WEIGHTS_SCHEMA, weights.items())
    )
    assert_rows(remixed, to_row_multiset(mixed))
    assert "Python" not in get_executed_plan(remixed)


def test_samples_fixed_number_of_documents_with_unequal_probabilities(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(doc_id, "only", 1) for doc_id in range(20_000)]
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("only", 1.0)])
    mixed = mix_to_weights(
        docs, weights, preference=F.col("doc_id") % 3 / 2, total_share=1.3
    )
    groups = mixed.groupBy("inclusion").agg(F.avg("copies"), F.sum("copies")).collect()
    assert sorted(round(inclusion, 2) for inclusion, *_ in groups) == [0.15, 0.3, 0.45]
    assert all(abs(mean - 1 - inclusion) < 0.02 for inclusion, mean, _ in groups)
    assert sum(total for *_, total in groups) == 26_000


def test_edge_case_rows_get_well_defined_targets(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "a", -4),
        (3, "unweighted", 90),
    ]
    docs = make_df(spark, DOCS_SCHEMA, [*rows, (4, "blank", 0)])
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("blank", 2.0), ("absent", 9.0)]
    )
    mixed = mix_to_weights(
        with_conflicting_columns(docs, "target", "weight", "plan"), weights
    )
    assert_rows(
        mixed.select("doc_id", "target", "taken", "weight"),
        [(1, 30, 15, "mine")] * 2
        + [
            (None, 30, 0, "mine"),
            (2, 30, 0, "mine"),
            (3, 0, 0, "mine"),
            (4, 0, 0, "mine"),
        ],
    )
    assert_rows(
        explode_copies(mixed).filter("doc_id >= 2").select("copy_no"), zip([1, 2, 3])
    )
