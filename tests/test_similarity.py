"""Test the edit distance join against a brute-force pairwise comparison of synthetic strings."""

import itertools
import random
import re

import pytest

from loadbay.operators import joins, similarity
from loadbay.operators.similarity import find_similar_records
from loadbay.sinks.workspace import materialise
from tests.support import assert_rows, get_executed_plan, make_df

ALPHABET = "ab é📦"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *ALPHABET])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    lengths = [0, 1, 2, 3, 4, 5, 7, 12, 63, 65, 67]
    base_texts = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths]
    texts = [add_typos(rng, base_text) for base_text in base_texts for _ in range(16)]
    return [
        (record_id, rng.choice("xxy"), text) for record_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def all_pairs(records):
    return [
        (left[0], right[0], left[1], edit_distance(left[2], right[2]))
        for left, right in itertools.combinations(records, 2)
        if left[1] == right[1]
    ]


@pytest.mark.parametrize("deletion_cost", [0, 0.2, 10_000])
@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_each_similar_pair_is_found_once(
    spark, records, all_pairs, max_distance, deletion_cost
):
    df = make_df(spark, "id int, place string, name string", records)
    matches = find_similar_records(
        df, "id", "place", "name", max_distance, deletion_cost
    )
    assert_rows(matches, [pair for pair in all_pairs if pair[3] <= max_distance])


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def count_candidates(indexed, probes, max_distance, verify=similarity._verified):
        candidate_counts.append(
            indexed.join(probes.drop("text"), ["signature", "block"]).count()
        )
        return verify(indexed, probes, max_distance)

    rng, candidate_counts = random.Random(1), []
    monkeypatch.setattr(similarity, "_verified", count_candidates)
    prefix = "association of the owners and tenants of the estate by the old harbour, "
    names = [f"{prefix}{rng.getrandbits(48):012x}" for _ in range(2_000)]
    records = [
        (n, "x", name) for n, name in enumerate([*names, names[0][1:], names[1][:-1]])
    ]
    df = make_df(spark, "id int, place string, name string", records)
    matches = find_similar_records(df, "id", "place", "name", 1)
    assert_rows(matches, [(0, 2000, "x", 1), (1, 2001, "x", 1)])
    assert sum(candidate_counts) < 100 * len(names)


@pytest.mark.parametrize(
    ("room", "broadcast_joins"),
    [(joins.MAX_BROADCAST_BYTES, {"LeftSemi", "LeftAnti"}), (0, set())],
)
def test_broadcasts_only_hot_signatures_within_size_limit(
    spark, records, all_pairs, monkeypatch, room, broadcast_joins
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    small_df = materialise(
        make_df(spark, "id int, place string, name string", records), "names"
    )
    matches = find_similar_records(small_df, "id", "place", "name", 2, 0.2)
    plan = get_executed_plan(matches)
    assert (
        set(re.findall(r"BroadcastHashJoin .*?\], (\w+), Build", plan))
        == broadcast_joins
    )
    assert "ShuffledHashJoin" not in plan
    assert_rows(matches, [pair for pair in all_pairs if pair[3] <= 2])
