"""Tests spaced-seed overlap detection against a brute-force comparison of all window pairs."""

from itertools import combinations

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm import decontamination, documents
from daybook.llm.decontamination import MASKS, WINDOW
from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_docs_df,
    split_words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalize_words(text):
    return [
        word
        for raw in split_words(text)
        if (word := regex.sub(r"[^\p{L}\p{M}\p{N}]", "", raw.lower()))
    ]


def brute_force_matches(texts, items, max_mismatches):
    matches = {}
    hashed_docs = [
        np.array([hash(word) for word in normalize_words(text)]) for text in texts
    ]
    for item_id, item in sorted(items, key=lambda entry: -entry[0]):
        item_hashes = np.array([hash(word) for word in normalize_words(item)])
        width = min(len(item_hashes), WINDOW)
        for doc_id, doc_hashes in enumerate(hashed_docs):
            if 8 <= width <= len(doc_hashes):
                doc_windows, item_windows = (
                    sliding_window_view(hashes, width)
                    for hashes in (doc_hashes, item_hashes)
                )
                mismatches = (doc_windows[:, None] != item_windows).sum(axis=2)
                starts = np.flatnonzero(
                    mismatches.min(axis=1)
                    <= (max_mismatches if width == WINDOW else min(max_mismatches, 1))
                )
                matches |= {
                    (doc_id, int(start) + offset): item_id
                    for start in starts
                    for offset in range(width)
                }
    return sorted((*location, item_id) for location, item_id in matches.items())


def test_masks_tolerate_any_two_substitutions():
    placements = [
        {start + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    assert all(
        any(placement.isdisjoint(substituted) for placement in placements)
        for substituted in combinations(range(WINDOW), 2)
    )


@pytest.mark.parametrize("allowed", [2, 0])
def test_overlaps_match_brute_force(spark, allowed):
    generator = TextGenerator(3)
    rng = generator.random
    passages = [
        generator.words(length) for length in (7, 8, 12, 13, 14, 40, 70, 72, 200)
    ] + [["la"] * 100]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, " ".join(passages[5])),
        (21, None),
        (22, ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passages[5][:10]),
        " ".join(passages[5][10:20]),
        "la " * 3000,
    ]
    for _ in range(200):
        passage = rng.choice(passages)
        start = rng.choice([0, rng.randrange(len(passage))])
        substitution_rate = rng.choice([0, 0.1, 0.25])
        excerpt = passage[start : start + rng.choice([13, 20, 200])]
        edited = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        words = (
            generator.words(rng.choice([0, 3, 55, 62, 130]))
            + edited
            + generator.words(rng.choice([0, 9]))
        )
        texts.append(rng.choice([" ", ", ", " | ", "!\n"]).join(words).title())

    overlaps = decontamination.find_overlaps(
        make_docs_df(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items), allowed
    )
    expected = brute_force_matches(texts, items, allowed)
    assert collect_sorted(overlaps, "doc_id", "word", "item_id") == expected
    assert 30 < len({doc_id for doc_id, _, _ in expected}) < 180


def test_short_item_matches_with_one_substitution_but_not_two(spark):
    passages = {
        length: [f"w{length}x{pos}" for pos in range(length)]
        for length in range(8, WINDOW)
    }
    texts, expected = [], []
    for length, passage in passages.items():
        for substituted in [
            *combinations(range(length), 1),
            *combinations(range(length), 2),
        ]:
            edited = [
                "other" if pos in substituted else word
                for pos, word in enumerate(passage)
            ]
            # The longer prefixes make the passage span a tile boundary at every possible offset.
            for prefix_length in (0, *range(52, 65)):
                if len(substituted) == 1:
                    expected += [
                        (len(texts), prefix_length + pos, length)
                        for pos in range(length)
                    ]
                texts.append(" ".join(["filler"] * prefix_length + edited))

    docs = make_docs_df(spark, texts)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(length, " ".join(passage)) for length, passage in passages.items()],
    )
    assert (
        collect_sorted(
            decontamination.find_overlaps(docs, benchmark), "doc_id", "word", "item_id"
        )
        == expected
    )
    clean_ids = {
        row.doc_id for row in decontamination.decontaminate(docs, benchmark).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _, _ in expected}


def test_rows_with_duplicate_ids_are_scored_independently(spark):
    leaked_text = " ".join(TextGenerator(4).words(20))
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (None, leaked_text),
            (None, None),
        ],
    )
    assert collect_sorted(
        decontamination.score_contamination(
            docs, make_df(spark, BENCHMARK_SCHEMA, [(None, leaked_text)])
        )
    ) == [
        (None, False, 0, None),
        (None, True, 20, None),
        (1, False, 0, None),
        *[(1, True, 20, None)] * 2,
    ]


def test_empty_benchmark_removes_no_documents(spark):
    docs = make_docs_df(spark, EDGE_CASE_TEXTS)
    assert collect_sorted(
        decontamination.decontaminate(docs, make_df(spark, BENCHMARK_SCHEMA, []))
    ) == collect_sorted(docs)


def test_saturated_bitmap_drops_only_matching_rows(spark, monkeypatch):
    monkeypatch.setattr(documents, "_BITMAP_CELLS", 1)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (doc_id, text)
            for doc_id in [None, *range(60)]
            for text in ("leak", "clean", None)
        ],
    )
    keys_to_drop = docs.filter("text = 'leak'").select("doc_id", documents.text_hash())
    assert collect_sorted(documents.drop_rows(docs, keys_to_drop)) == collect_sorted(
        docs.filter("text is distinct from 'leak'")
    )
