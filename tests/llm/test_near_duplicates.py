"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity of shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.components import connected_components, union_find
from statloom.llm.hashing import mix
from statloom.llm.linking import SimilarityLinker, link_similar
from statloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from statloom.llm.ragged import Ragged
from statloom.llm.superminhash import compute_signatures
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    add_conflicting_columns,
    words_of,
)

SMALL_SETS = st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1)


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_component_labels(sets: list[set], threshold_pct: int) -> list[int]:
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_rows() -> list[tuple]:
    base = generate_text(1, 150)
    chain = [generate_text(2, 120)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 1))
    texts = [apply_random_edits(base, n, n % 5) for n in range(60)] + chain[::-1]
    texts += [
        apply_random_edits(apply_random_edits(base, 77, 4), n, n % 2)
        for n in range(100, 106)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(300 + n, 9 + n)}" for n in range(12)
    ]
    boundary_text = " ".join(f"w{n}" for n in range(104))
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 15)[0],
        boundary_text.split(" ", 16)[-1],
    ]
    texts += ["Two Words", "two\n\twords", "two words more", "É", "é"]
    return list(enumerate(texts, 1000))


def assert_groups_match_brute_force(actual: list, rows: list[tuple]) -> None:
    distinct_rows = deduplicate_and_sort(rows)
    sets = [shingles(text) for _, text in distinct_rows]
    expected = {
        row: (len(shingle_set), distinct_rows[root][0], distinct_rows[root] == row)
        for row, shingle_set, root in zip(
            distinct_rows, sets, brute_force_component_labels(sets, 85)
        )
    }
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(row[-3:] == expected[row[:2]] for row in actual)


def test_groups_match_brute_force(table, small):
    rows = make_near_duplicate_rows() + make_edge_case_rows() + load_sample_rows(small)
    actual = group_near_duplicates(
        table(*add_conflicting_columns(rows)), 0.85
    ).collect()
    assert_groups_match_brute_force(actual, rows)
    assert [actual[0][name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_groups_exceeding_block_size_match_brute_force(table, as_if_large):
    actual = group_near_duplicates(
        table(DOCUMENTS_SCHEMA, make_near_duplicate_rows()), 0.85, block_size=900
    ).collect()
    assert_groups_match_brute_force(actual, make_near_duplicate_rows())


def test_variants_similar_only_to_original_skip_pairwise_tiling(table, monkeypatch):
    words = [f"w{n}" for n in range(100)]
    variants = [[*words[:pos], "changed", *words[pos + 1 :]] for pos in range(5, 95, 3)]
    rows = list(enumerate(map(" ".join, [*variants, words])))
    assert brute_force_component_labels(
        [shingles(text) for _, text in rows[:-1]], 85
    ) == list(range(len(variants)))
    monkeypatch.delattr(SimilarityLinker, "_tiles_among")
    actual = group_near_duplicates(
        table(DOCUMENTS_SCHEMA, rows), 0.85, block_size=900
    ).collect()
    assert [row.component_id for row in actual] == [0] * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
    ]
    assert collect_sorted_rows(drop_near_duplicates(table(DOCUMENTS_SCHEMA, rows))) == [
        rows[1],
        rows[3],
        rows[5],
    ]


def test_empty_input_returns_empty_result(table):
    result = group_near_duplicates(table(f"{DOCUMENTS_SCHEMA}, kept string", []))
    assert result.columns == ["doc_id", "text", "n_shingles", "component_id", "kept"]
    assert result.count() == 0


def test_long_chain_across_partitions_forms_one_component(table, as_if_large):
    nodes = random.Random(0).sample(range(1, 10**6), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(-1, -2)]
    expected = [(-1, -2)] + [(node, min(nodes)) for node in sorted(nodes)[1:]]
    assert (
        collect_sorted_rows(connected_components(table("node long, root long", edges)))
        == expected
    )


def test_early_termination_does_not_change_signatures():
    sets = Ragged.of_rows([range(size) for size in (1, 3, 40, 500)], np.uint64)
    expected = np.full((len(sets), 16), 2**64 - 1, np.uint64)
    for row, element in zip(sets.owners(), sets.values):
        permutation = list(range(16))
        for j in range(16):
            high, low = divmod(int(mix(np.array([element]), seed=j)[0]), 2**32)
            swap_index = j + high * (16 - j) // 2**32
            permutation[j], permutation[swap_index] = (
                permutation[swap_index],
                permutation[j],
            )
            expected[row, permutation[j]] = min(
                expected[row, permutation[j]], j << 32 | low
            )
    assert np.array_equal(compute_signatures(sets, 16), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rows = [
        range(base + n, base + n + 30)
        for base in range(0, 60_000, 100)
        for n in (0, 10)
    ]
    signatures = compute_signatures(Ragged.of_rows(rows, np.uint64), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@given(st.lists(SMALL_SETS, min_size=1, max_size=4))
@settings(deadline=None)
def test_link_similar_matches_brute_force_components_per_group(groups):
    sets = [elements for group in groups for elements in group]
    group_ids = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    neighbors = link_similar(
        group_ids, Ragged.of_rows(sets, np.uint64), Fraction(60, 100)
    )
    keyed_sets = [
        {(group_id, element) for element in elements}
        for group_id, elements in zip(group_ids, sets)
    ]
    assert union_find(
        len(sets), np.arange(len(sets)), neighbors
    ).tolist() == brute_force_component_labels(keyed_sets, 60)
