"""Tests for SimHash grouping against a brute-force baseline, and for the pigeonhole search."""

import itertools

import numpy as np
import pytest
import xxhash

from fitloom.execution import materialize, create_small_dataframe
from fitloom.llm import hamming, pigeonhole
from fitloom.llm.components import connected_components, contract_edges
from fitloom.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.support import collect_sorted, make_documents, lose_shuffle_output, prose


def brute_force_components(fingerprints: list[int], distance: int) -> list[int]:
    """Link fingerprints within Hamming `distance` and label each with its component's min index."""
    values = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (
            "A\tb\x0bÉ\xa0  a B É\xa0",
            ["a b É\xa0", "b É\xa0 a", "É\xa0 a b", "a b É\xa0"],
        ),
        ("a b c d", ["a b c", "b c d"]),
        (" Just two\n", ["just two"]),
        (" \r\n", []),
        ("la " * 70_000, ["la la la"]),
    ],
    ids=["repeats", "tied votes", "short", "blank", "long"],
)
def test_simhash_sets_bits_by_strict_majority_of_shingles(text, shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    assert simhash(text) % 2**64 == sum(1 << bit for bit in bits)


def test_min_cost_allocation_matches_brute_force():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    allocations = [
        alloc for alloc in itertools.product(range(5), repeat=3) if sum(alloc) == 4
    ]
    totals = np.array([costs[range(3), alloc].sum(axis=0) for alloc in allocations])
    expected = [allocations[best] for best in totals.argmin(axis=0)]
    assert list(map(tuple, pigeonhole.find_min_cost_allocation(costs))) == expected


def test_correlated_bits_are_grouped_together():
    matrix = np.tile(np.random.default_rng(1).integers(0, 2, (2000, 4)), 16)
    groups = pigeonhole.group_correlated_bits(matrix.T @ matrix, 2000, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.part_count(count, 3) for count in (0, 10**5, 10**8, 10**11)
    ] == [4, 4, 3, 2]


@pytest.mark.parametrize(("distance", "parts"), [(3, 4), (3, 2), (6, 3), (0, 1)])
def test_link_fingerprints_matches_brute_force_on_skewed_buckets(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(hamming, "part_count", lambda *_: parts)
    monkeypatch.setattr(hamming, "ROWS_PER_TILE", 64)
    monkeypatch.setattr(hamming, "CANDIDATES_AT_ONCE", 5000)
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(-(2**63), 2**63, 100).tolist()
    for _ in range(300):
        flipped_bits = rng.choice(
            64, rng.integers(1, distance + 3), replace=False
        ).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ pigeonhole.signed_mask(flipped_bits)
        )
    fingerprints = sorted(
        {*fingerprints, *(fingerprints[0] ^ rng.integers(0, 2**18, 300)).tolist()}
    )

    df = materialize(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    )
    edges = hamming.link_fingerprints(df, distance).toArrow()
    roots = dict(
        zip(*contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy()))
    )
    expected = [
        fingerprints[root_index]
        for root_index in brute_force_components(fingerprints, distance)
    ]
    assert [roots.get(value, value) for value in fingerprints] == expected


def test_search_plan_skips_skewed_part(spark):
    fingerprints = np.random.default_rng(2).integers(-(2**47), 2**47, 6000) << 16
    fingerprints[::2] |= 0xFFFF
    df = materialize(
        create_small_dataframe(
            spark, zip(fingerprints.tolist()), "fingerprint long"
        ).coalesce(2)
    )
    plan = pigeonhole.plan_search(df, len(fingerprints), distance=3, parts=4)
    thresholds = plan.thresholds(fingerprints)
    assert sorted(plan.parts[0].bits) == list(range(16))
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 0).all()


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = np.random.default_rng(3).permutation(60).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(100, 900)),
        (-1, -1),
    ]
    roots = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 900), 5000], 100
    )
    assert sorted(roots.collect()) == list(expected.items())


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [prose(seed, 600) for seed in range(30)]
    texts = [
        *originals,
        *(f"{text} extra" for text in originals),
        *[originals[7].upper()] * 30,
    ]
    texts += [None, "", " "]
    groups = near_duplicate_groups(
        make_documents(spark, texts).selectExpr("*", "1 AS fingerprint")
    )
    rows = collect_sorted(groups)
    lose_shuffle_output(spark)
    assert collect_sorted(groups) == rows
    fingerprints = [simhash(text or "") for text in texts]
    assert [row.fingerprint for row in rows] == fingerprints
    assert [row.component_id for row in rows] == brute_force_components(fingerprints, 3)
    assert len({row.component_id for row in rows}) < len(set(fingerprints))


def test_drop_near_duplicates_handles_null_and_duplicate_keys(spark):
    first, second, third = (prose(seed, 50) for seed in range(3))
    expected = [(1, first, "a"), (1, second, "b"), (None, third, "c"), (4, None, "d")]
    duplicates = [*expected, (2, first, "e"), (None, first, "f"), (9, "", "g")]
    df = create_small_dataframe(
        spark, duplicates + expected, "doc_id long, text string, identity string"
    )
    assert (
        sorted(drop_near_duplicates(df).collect(), key=lambda row: row.identity)
        == expected
    )


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
