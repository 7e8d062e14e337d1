from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, sample_dir
from tillhouse.llm.bk_tree import build_tree, search
from tillhouse.llm.corpus import read_table
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        while frontier:
            components |= dict.fromkeys(frontier, root)
            unvisited = fingerprints.keys() - components.keys()
            frontier = [
                b
                for b in unvisited
                if any(
                    (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
                    for a in frontier
                )
            ]
    return components


def generate_nearby_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping up to three bits of earlier ones, forming chains, clusters and near misses."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
    return fingerprints


def test_bk_tree_search_matches_brute_force():
    fingerprints = np.unique(np.array(generate_nearby_fingerprints(900), np.uint64))
    nodes = fingerprints[::2].copy()
    probes = fingerprints[::3].copy()
    matches = [
        pair
        for block in search(nodes, build_tree(nodes), probes, 3)
        for pair in zip(*block)
    ]
    assert sorted(matches) == sorted(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ nodes) <= 3))
    )


@pytest.mark.parametrize(("radius", "tree_size"), [(2, 16), (3, 8192), (0, 64)])
def test_groups_match_brute_force_even_with_oversized_buckets(spark, radius, tree_size):
    fingerprints = dict(enumerate(generate_nearby_fingerprints(400)))
    signed = {n: value - (value >> 63 << 64) for n, value in fingerprints.items()}
    groups = group_fingerprints(
        create_df(spark, signed.items(), "id long, fingerprint long"), radius, tree_size
    )
    assert collect_multiset(groups) == Counter(
        {
            (signed[n], group)
            for n, group in brute_force_components(fingerprints, radius).items()
        }
    )


def test_sample_corpus_matches_brute_force(spark):
    rows = read_table(spark, sample_dir("sf0.001"), "documents").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in rows}
    expected = Counter(
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in brute_force_components(fingerprints, 2).items()
    )
    assert (
        collect_multiset(near_duplicate_groups(spark, sample_dir("sf0.001")))
        == expected
    )


def test_assigns_fingerprint_and_component_to_edge_case_and_very_long_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "Two WORDS"),
        (2, "two\twords"),
        (3, generate_text(3, 70_000)),
    ]
    component_ids = {
        fingerprint(text): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -(row[0] or 10**9))
    }
    actual = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected = Counter(
        (doc_id, fingerprint(text), component_ids[fingerprint(text)])
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    corpus = with_conflicting_columns(
        create_documents_df(
            spark, [(5, text), (4, text + " more"), (6, text), *edge_case_rows()]
        )
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [4, 9001, None, 9005, 9006, 9006, -9008]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
