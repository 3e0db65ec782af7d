"""SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyloom.llm.components import EDGE_SCHEMA, connected_components
from tallyloom.llm.queries import simhash_groups
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    collect_multiset,
    corpus,
    make_numbered_corpus,
    generate_text,
    stored,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_component_labels(labels, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def assert_components_match(spark, fingerprints, max_distance, **options):
    fingerprints = sorted(set(fingerprints))
    nodes = [to_signed_int64(value) for value in fingerprints]
    edges_df = link_fingerprints(
        corpus(spark, zip(nodes), "fingerprint long"), max_distance, **options
    )
    expected = [
        pair
        for pair in zip(
            nodes, reference_component_labels(nodes, fingerprints, max_distance)
        )
        if pair[0] != pair[1]
    ]
    assert collect_multiset(connected_components(edges_df)) == Counter(expected)


def test_links_all_pairs_at_hamming_distance_two_but_not_three(spark):
    rng, fingerprints = random.Random(0), []
    for bits in [
        *combinations(range(64), 2),
        *[rng.sample(range(64), 3) for _ in range(100)],
    ]:
        fingerprints += [
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in bits),
        ]
    assert_components_match(spark, fingerprints, 2)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, None), (1, 2), (3, 4), (4, None)]
)
def test_matches_reference_for_other_distances_and_segment_counts(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    assert_components_match(spark, fingerprints, distance, segments=segments)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    fingerprints = [0xABCD << 48 | rng.getrandbits(19) for _ in range(1500)] + [
        rng.getrandbits(64) for _ in range(500)
    ]
    assert_components_match(spark, fingerprints, 2, max_bucket=4)


def test_connected_components_handles_long_chain_and_hub_across_tasks(spark):
    chain = random.Random(2).sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 1400)],
        (7000, 7000),
    ]
    expected = [(node, -300) for node in range(-299, 300)] + [
        (node, 1000) for node in [*range(1001, 1400), 5000]
    ]
    assert collect_multiset(
        connected_components(corpus(spark, edges, EDGE_SCHEMA), links_per_task=200)
    ) == Counter(expected)


def test_edge_case_fingerprints_match_reference(spark):
    long_text = generate_text(random.Random(3), 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "É é\xa0x y",
        "a b c d",
        "a b c " * 9,
        long_text,
    ]
    rows = sorted(
        find_near_duplicate_groups(make_numbered_corpus(spark, texts)).collect()
    )
    assert [row.fingerprint for row in rows] == [
        to_signed_int64(reference_simhash(text)) for text in texts
    ]
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    first, second, third, fourth = (generate_text(rng, 3000) for _ in range(4))
    assert (
        reference_simhash(first) ^ reference_simhash(first + " more")
    ).bit_count() <= 2
    rows = [
        (7, first),
        (3, first + " more"),
        (None, first),
        (5, second),
        (5, second),
        (5, third),
        (None, fourth),
    ]
    docs = corpus(
        spark,
        [
            *rows,
            (None, fourth),
            (8, None),
            (9, ""),
            *[(i, second.title()) for i in range(10, 20)],
        ],
    )
    deduplicated = collect_multiset(
        drop_near_duplicates(docs.filter("doc_id is null or doc_id < 10"))
    )
    assert deduplicated == Counter([rows[1], rows[3], rows[5], rows[6], (8, None)])
    assert collect_multiset(
        drop_near_duplicates(docs.filter("doc_id >= 10")), "doc_id"
    ) == Counter([(10,)])


def test_simhash_groups_query_matches_reference(spark, data_dir):
    ids, texts = zip(*stored(data_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        ids,
        [f"{value:016x}" for value in fingerprints],
        reference_component_labels(ids, fingerprints, 2),
    )
    assert collect_multiset(simhash_groups(spark, data_dir)) == Counter(expected)
