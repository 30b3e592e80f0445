"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import fetch_sql_rows
from trackpulse.llm import pigeonring, queries, simhash
from trackpulse.llm.pigeonring import PigeonringConfig, find_spanning_edges
from trackpulse.sources.inputs import create_small_dataframe


def reference_fingerprint(text):
    words = words_of(text, lower=True)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(left, right, max_distance=4):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def make_near_duplicate(text, seed):
    return f"{text} {generate_text(seed, 1)}"


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        pytest.param(generate_text(1, 70_000, 3), id="long"),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(0),
        PigeonringConfig(1),
        PigeonringConfig(4, 1),
        PigeonringConfig(4, 3),
        PigeonringConfig(4, 5),
        PigeonringConfig(6, 4),
    ],
)
def test_fingerprints_within_max_distance_share_a_blocking_key(ring):
    half_masks = ring.halves(0, ring.segments)
    key_masks = [mask for _, mask in ring.keys()]
    assert sum(half_masks) == 2**64 - 1
    for differing_halves in combinations(half_masks, ring.max_distance):
        assert any(mask & sum(differing_halves) == 0 for mask in key_masks)


def test_key_length_scales_with_corpus_size_up_to_full_ring():
    configs = [
        PigeonringConfig().suited_to(size)
        for size in (0, 10**9, 10**10, 10**13, 10**30)
    ]
    assert configs == [
        PigeonringConfig(keyed_links=num_links) for num_links in (3, 3, 4, 5, 5)
    ]


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(4, 1, block_size=40),
        PigeonringConfig(4, 4),
        PigeonringConfig(4, 5),
        PigeonringConfig(7, 2),
        PigeonringConfig(1),
    ],
)
def test_spanning_edges_give_same_components_as_all_pairs(spark, monkeypatch, ring):
    monkeypatch.setattr(pigeonring, "_LINKS_HELD", 50)
    rng = random.Random(4)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_hashes = [rng.getrandbits(64) for _ in range(400)]
    boundary_hashes = [
        flip_bits(value, ring.max_distance + i % 2)
        for i, value in enumerate(random_hashes)
    ]
    clustered_hashes = [flip_bits(2**64 - 1, rng.randrange(6)) for _ in range(400)]
    nodes = {
        value - 2**63 for value in (*random_hashes, *boundary_hashes, *clustered_hashes)
    }
    edges = find_spanning_edges(
        create_small_dataframe(spark, zip(nodes), "fingerprint bigint"), ring
    ).collect()

    similar_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if is_within_hamming_distance(*pair, ring.max_distance)
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, similar_pairs)
    assert len(edges) <= len(nodes) * spark.sparkContext.defaultParallelism


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    first, second, third = (generate_text(seed, 3_000) for seed in range(3))
    rows = [
        *[
            (4, first),
            (4, first),
            (None, make_near_duplicate(first, 1)),
            (9, first.upper()),
        ],
        *[(None, second), (None, second)],
        *[(4, third), (6, make_near_duplicate(third, 2))],
        *[(8, None), (7, " ")],
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "component_id", "leads"
    )
    groups_df = simhash.find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert Counter(groups_df.collect()) == Counter(
        zip(ids, [4, 4, 4, 4, None, None, 4, 4, 7, 7])
    )
    input_rows = docs_df.collect()
    deduped_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert sorted(map(str, deduped_rows)) == sorted(
        str(input_rows[i]) for i in (0, 4, 6, 9)
    )


def test_dedup_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    docs = fetch_sql_rows(sample_dir, "FROM documents ORDER BY doc_id")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    assert sorted(queries.group_near_duplicates(spark, sample_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
