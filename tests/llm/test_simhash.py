"""Check SimHash fingerprints, Golay keys and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from daybook.errors import SettingsError
from daybook.llm import golay, simhash
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    collect_by_id,
    make_docs_df,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in nodes]


def is_near_duplicate(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 3


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def test_words_at_hamming_distance_one_share_golay_key():
    # With the leading bits fixed, these words cover every possible syndrome.
    words = np.arange(1 << golay.CHECK_BITS) | (0xA53 << golay.CHECK_BITS)

    def get_indexed_keys(values):
        indices, keys = golay.decoder().keys(values)
        assert np.bincount(indices).max() <= 6
        return set(zip(indices.tolist(), keys.tolist()))

    original_keys = get_indexed_keys(words)
    for bit in range(golay.WORD_BITS):
        assert len(
            {index for index, _ in original_keys & get_indexed_keys(words ^ (1 << bit))}
        ) == len(words)


def test_links_only_pairs_within_hamming_distance_three(spark):
    rng = random.Random(4)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in (1, 2, 3)
        for bits in combinations(range(0, 64, 3), count)
    ]
    flip_masks += [
        sum(1 << bit for bit in rng.sample(range(64), count))
        for count in (3, 4)
        for _ in range(500)
    ]
    pairs = [
        tuple(sorted((signed(value := rng.getrandbits(64)), signed(value ^ mask))))
        for mask in flip_masks
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for pair in pairs for value in pair]
    )
    assert collect_sorted(simhash.links(fingerprints_df)) == sorted(
        pair for pair in pairs if is_near_duplicate(*pair)
    )


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = sorted(
        {signed(base_fingerprint ^ rng.getrandbits(18)) for _ in range(300)}
    )
    edges = collect_sorted(
        simhash.links(
            make_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
            part_size=20,
        )
    )
    expected = find_connected_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)],
    )
    assert find_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected)) < len(fingerprints)


def test_groups_match_all_pairs_comparison(spark):
    generator = TextGenerator(2)
    mutated_words, texts = generator.words(1500), [
        *EDGE_CASE_TEXTS,
        generator.text(51_000),
        "two words",
    ]
    for _ in range(40):
        for _ in range(3):
            mutated_words[generator.random.randrange(1500)] = "changed"
        texts += [" ".join(mutated_words), generator.text(40)]
    texts += [texts[20].upper()] * 40
    fingerprints = list(
        map({text: fingerprint(text) for text in set(texts)}.get, texts)
    )
    doc_ids = range(len(texts))
    component_ids = find_connected_components(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if is_near_duplicate(fingerprints[a], fingerprints[b])
        ],
    )
    assert any(
        not is_near_duplicate(fingerprints[doc_id], fingerprints[root_id])
        for doc_id, root_id in enumerate(component_ids)
    )

    rows = collect_by_id(simhash.find_near_duplicates(make_docs_df(spark, texts)))
    assert [(row.fingerprint, row.component_id) for row in rows] == list(
        zip(map(signed, fingerprints), component_ids)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (None, "a b c"),
        (5, "other"),
        *[(5, "twice"), (None, "x")] * 2,
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, DOCS_SCHEMA, [*rows, (8, ""), (7, None)])
    )
    assert collect_sorted(deduplicated_df) == [
        (None, "x"),
        (2, "A B C"),
        (5, "other"),
        (5, "twice"),
        (7, None),
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(SettingsError):
        simhash.links(make_df(spark, "fingerprint long", []), max_distance=4)
