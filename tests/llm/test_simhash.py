from random import Random

import pytest

from pacehouse.llm.simhash import drop_near_duplicates, simhash_components
from pacehouse.llm.trie_join import error_budget, find_spanning_edges
from pacehouse.operators.components import connected_components
from pacehouse.scratch import materialize
from tests.llm.brute_force import compute_simhash, group_by_hamming_distance
from tests.llm.corpora import sort_rows, check_and_collect_rows
from tests.support import values

UINT64_MODULUS = 2**64


def flip_random_bits(value: int, n_bits: int, rng: Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def make_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        [
            ((fingerprint + 2**63) % UINT64_MODULUS - 2**63,)
            for fingerprint in fingerprints
        ],
        "fingerprint bigint",
    )


def group_rows_by_simhash(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints, 4)
    return [
        [
            (*row, fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        for group in set(groups.values())
    ]


def min_doc_id(group):
    return min((doc_id for doc_id, _, _ in group if doc_id is not None), default=None)


def test_fingerprints_and_components_match_brute_force(documents, odd):
    expected = [
        (doc_id, fingerprint, min_doc_id(group))
        for group in group_rows_by_simhash(odd)
        for doc_id, _, fingerprint in group
    ]
    actual = [
        (doc_id, fingerprint % UINT64_MODULUS, component_id)
        for doc_id, fingerprint, component_id in values(
            simhash_components(documents(odd))
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert any(
        len({fingerprint for _, _, fingerprint in group}) > 1
        for group in group_rows_by_simhash(odd)
    )


def test_dedup_keeps_exactly_one_row_per_group(documents, odd, in_small_pieces):
    docs_df = documents(odd)
    groups = group_rows_by_simhash(odd)
    expected = [
        next(row[:2] for row in group if row[0] == min_doc_id(group))
        for group in groups
    ]
    assert check_and_collect_rows(drop_near_duplicates(docs_df), docs_df) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "task_leaves"), [(0, 100), (4, 10**6), (4, 150), (7, 10**6)]
)
def test_trie_join_preserves_connectivity_in_chains_and_dense_clusters(
    spark, max_distance, task_leaves
):
    rng = Random(max_distance)
    fingerprints = [0, 1, UINT64_MODULUS - 1, UINT64_MODULUS - 2, 2**63]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1],
                rng.choice([max_distance, max_distance, max_distance + 1, 30]),
                rng,
            )
        )
    fingerprints += [
        flip_random_bits(fingerprints[50], rng.randint(2, 6), rng) for _ in range(600)
    ]
    edges_df = find_spanning_edges(
        make_fingerprint_df(spark, set(fingerprints)), max_distance, task_leaves
    )
    nodes_by_component: dict[int, set[int]] = {}
    for node, component in values(connected_components(edges_df), "node", "component"):
        nodes_by_component.setdefault(component, set()).add(node % UINT64_MODULUS)
    expected = {
        group
        for group in group_by_hamming_distance(fingerprints, max_distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_edge_count_is_linear_for_dense_cluster(spark):
    fingerprints = {1 << i | 1 << j for i in range(64) for j in range(64)}
    edges_df = materialize(
        find_spanning_edges(make_fingerprint_df(spark, fingerprints), 4, 10**6)
    )
    assert edges_df.count() < 5 * len(fingerprints)
    assert values(connected_components(edges_df).select("size").distinct(), "size") == [
        len(fingerprints)
    ]


@pytest.mark.parametrize("max_distance", range(1, 12))
def test_allowed_bit_differences_fit_error_budget_of_at_least_one_trie(max_distance):
    rng, n_tries = Random(0), max_distance + 1
    for _ in range(2000):
        differing_bits = rng.sample(range(64), max_distance)
        rotations = [
            sorted((bit - trie * 64 // n_tries) % 64 for bit in differing_bits)
            for trie in range(n_tries)
        ]
        assert any(
            all(
                n < error_budget(bit + 1, max_distance)
                for n, bit in enumerate(rotated_bits)
            )
            for rotated_bits in rotations
        )
