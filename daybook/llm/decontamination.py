"""Benchmark contamination detection using spaced seeds (Burkhardt and Kärkkäinen, 2003).

A 13-word window of a document *overlaps* a benchmark item if it matches 13 consecutive words of the item with
at most two substitutions. Items of 8 to 12 words are matched in full, with at most one substitution. Matching
ignores case and punctuation.

A seed is a hash of the words at the positions where a mask is 1. For any two substitutions in a window, some
mask fits inside the window with neither substitution on a 1, so every overlap shares a seed with its item.
Documents and items are joined on their seeds, and each candidate match is verified by comparing the
surrounding words. A Bloom filter of the benchmark seeds prunes the corpus before the shuffle; it only affects
performance, never the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.llm import bloom
from daybook.llm.documents import (
    ROW_KEY,
    drop_rows,
    join_on_row_key,
    map_texts,
    text_hash,
)
from daybook.llm.words import TokenizedTexts, to_list_array, window_hashes
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

WINDOW = 13
MAX_SUBSTITUTIONS = 2
MASKS = ("11111111", "1110110111", "1111001111", "1101111011", "111010101011")

# Items shorter than a window use lower-weight masks: one of them skips any single substitution in eight words.
MIN_ITEM_WORDS = 8
SHORT_SUBSTITUTIONS = 1
SHORT_MASKS = ("1011111", "1110111", "1111101")

MAX_FILTER_BYTES = 64 << 20
_FILTER_BYTES_PER_SEED = 16

# Texts are shuffled as tiles: the seeds that start within one stride, plus enough context words to verify them.
_STRIDE = 64
_MARGIN = max(WINDOW - min(map(len, MASKS)), WINDOW - 1 - min(map(len, SHORT_MASKS)))
_TILE_WORDS = _MARGIN + _STRIDE + WINDOW - 1
_TILE_SCHEMA = (
    "first_word long, words binary, seeds array<struct<seed: long, place: int>>"
)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int = MAX_SUBSTITUTIONS
) -> DataFrame:
    """Return one row per word in ``docs`` that is part of an overlap with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``text_hash``, ``word`` (the zero-based index among the normalized words)
    and the smallest overlapping ``item_id``. Items of 8 to 12 words must match in full, with at most one
    substitution, or none if ``max_substitutions`` is 0. Shorter, empty and null items are not evidence of
    contamination and never match. Duplicate rows in either input are counted once.
    """
    if not 0 <= max_substitutions <= MAX_SUBSTITUTIONS:
        raise SettingsError(
            f"max_substitutions must be between 0 and {MAX_SUBSTITUTIONS}"
        )
    item_tiles = _build_tiles(
        benchmark, lambda mask, seeds, lengths: _mask_applies(mask, lengths), "item_id"
    )
    item_tiles = materialize(
        _distinct_tiles(item_tiles, F.min("item_id").cast("long").alias("item_id")),
        "benchmark-tiles",
    )
    item_seeds = item_tiles.select(
        F.col("tile").alias("item_tile"), F.inline("seeds").alias("seed", "item_place")
    )

    filter_bytes = min(item_seeds.count() * _FILTER_BYTES_PER_SEED, MAX_FILTER_BYTES)
    filter_entries = item_seeds.select(
        F.col("seed").alias("key"), F.lit(0).alias("level")
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.build(filter_entries, filter_bytes)
    )
    candidates = _build_tiles(
        docs,
        lambda mask, seeds, lengths: bloom.contains(bloom_filter.value, seeds),
        "doc_id",
        text_hash(),
    )
    candidates = materialize(candidates, "suspect-tiles")

    doc_tiles = _distinct_tiles(candidates)
    seed_matches = lookup_join(
        doc_tiles.select("tile", F.inline("seeds")), item_seeds, ["seed"], "inner"
    )
    alignments = seed_matches.select(
        "tile", "item_tile", (F.col("item_place") - F.col("place")).alias("shift")
    ).distinct()
    item_words = item_tiles.select(
        F.col("tile").alias("item_tile"), F.col("words").alias("item_words"), "item_id"
    )
    alignments = lookup_join(
        lookup_join(alignments, doc_tiles.drop("seeds"), ["tile"]),
        item_words,
        ["item_tile"],
    )
    overlaps = (
        _verify_alignments(alignments, max_substitutions)
        .groupBy("tile", "place")
        .agg(F.min("item_id").alias("item_id"))
    )
    return (
        lookup_join(
            candidates.select(*ROW_KEY, "tile", "first_word"),
            overlaps,
            ["tile"],
            "inner",
        )
        .groupBy(*ROW_KEY, (F.col("first_word") + F.col("place")).alias("word"))
        .agg(F.min("item_id").alias("item_id"))
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int = MAX_SUBSTITUTIONS
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and the smallest matching ``item_id`` per row.

    See :func:`find_overlaps` for the matching rules. Null and empty texts are never contaminated.
    """
    joined = join_on_row_key(
        docs, _summarize_overlaps(docs, benchmark, max_substitutions), "left"
    )
    n_words = F.coalesce("n_overlap_words", F.lit(0))
    return joined.select(
        "doc_id",
        (n_words > 0).alias("contaminated"),
        n_words.alias("n_overlap_words"),
        "item_id",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int = MAX_SUBSTITUTIONS
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`score_contamination` flags. An empty benchmark drops nothing."""
    contaminated = materialize(
        _summarize_overlaps(docs, benchmark, max_substitutions).select(*ROW_KEY),
        "contaminated",
    )
    return drop_rows(docs, contaminated)


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, max_substitutions: int
) -> DataFrame:
    overlaps = find_overlaps(docs, benchmark, max_substitutions)
    return overlaps.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_overlap_words"), F.min("item_id").alias("item_id")
    )


def _mask_applies(mask: str, lengths: np.ndarray) -> np.ndarray:
    """Return whether ``mask`` is used to seed an item of each of the given ``lengths``."""
    return (
        lengths >= WINDOW
        if mask in MASKS
        else (MIN_ITEM_WORDS <= lengths) & (lengths < WINDOW)
    )


def _build_tiles(
    df: DataFrame,
    seed_filter: Callable[..., np.ndarray],
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Split texts into tiles, keeping those with at least one seed that passes ``seed_filter``.

    ``tile`` is a content hash, so identical passages share it. ``seed_filter`` receives a mask, the seed
    starting at each word, and the length of the text containing that word.
    """

    def split_into_tiles(texts: pa.StringArray) -> dict:
        words = TokenizedTexts.of(texts)
        words = words.respelled(
            pc.replace_substring_regex(
                pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
            )
        )
        hashes = words.hashes()
        positions = words.positions()
        remaining = words.remaining()
        starts, seeds = _extract_seeds(
            hashes, remaining, positions + remaining, seed_filter
        )
        seed_offsets = positions[starts] % _STRIDE
        anchors, tile_indices = np.unique(starts - seed_offsets, return_inverse=True)

        word_offsets = np.arange(_TILE_WORDS) - _MARGIN
        in_bounds = (-positions[anchors, None] <= word_offsets) & (
            word_offsets < remaining[anchors, None]
        )
        tile_words = np.where(
            in_bounds,
            hashes.take(anchors[:, None] + word_offsets, mode="clip"),
            np.uint64(0),
        )
        seed_positions = (seed_offsets + _MARGIN).astype(np.int32)
        seed_structs = pa.StructArray.from_arrays(
            [seeds.view(np.int64), seed_positions], ["seed", "place"]
        )
        return {
            "owner": words.owners[anchors],
            "first_word": positions[anchors] - _MARGIN,
            "words": [tile.tobytes() for tile in tile_words],
            "seeds": to_list_array(seed_structs, tile_indices, len(anchors)),
        }

    return map_texts(df, split_into_tiles, _TILE_SCHEMA, *passthrough_cols).withColumn(
        "tile", F.unhex(F.md5("words"))
    )


def _extract_seeds(
    hashes: np.ndarray,
    remaining: np.ndarray,
    lengths: np.ndarray,
    seed_filter: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and values of seeds that fit within one text and pass ``seed_filter``, sorted by start."""
    seeds_per_mask = []
    for mask in MASKS + SHORT_MASKS:
        seeds = window_hashes(
            hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
        )
        seeds += np.uint64(int(mask, 2))
        starts = np.flatnonzero(
            (remaining >= len(mask)) & seed_filter(mask, seeds, lengths)
        )
        seeds_per_mask.append((starts, seeds[starts]))
    starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
    order = np.argsort(starts, kind="stable")
    return starts[order], seeds[order]


def _distinct_tiles(tiles: DataFrame, *extra_aggs: Column) -> DataFrame:
    return tiles.groupBy("tile").agg(
        F.first("words").alias("words"), F.first("seeds").alias("seeds"), *extra_aggs
    )


def _verify_alignments(alignments: DataFrame, max_substitutions: int) -> DataFrame:
    """Compare each pair of tiles at its ``shift`` and return the word positions that are part of an overlap."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_words, item_words = (
                np.frombuffer(b"".join(batch[name].to_pylist()), np.uint64).reshape(
                    -1, _TILE_WORDS
                )
                for name in ("words", "item_words")
            )
            row_indices, positions = np.nonzero(
                _overlap_mask(
                    doc_words, item_words, batch["shift"].to_numpy(), max_substitutions
                )
            )
            yield batch.select(["tile", "item_id"]).take(row_indices).append_column(
                "place", pa.array(positions)
            )

    return alignments.mapInArrow(
        verify_batches, "tile binary, item_id long, place long"
    )


def _overlap_mask(
    doc_words: np.ndarray,
    item_words: np.ndarray,
    shifts: np.ndarray,
    max_substitutions: int,
) -> np.ndarray:
    positions = np.arange(_TILE_WORDS)

    def count_between(
        flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.pad(flags.cumsum(axis=1, dtype=np.int16), [(0, 0), (1, 0)])
        start_sums, end_sums = (
            np.take_along_axis(prefix_sums, bound.clip(0, _TILE_WORDS), 1)
            for bound in (starts, ends)
        )
        return end_sums - start_sums

    # A tile with a seed has fewer than WINDOW words only if it contains the entire item.
    window = np.minimum(np.count_nonzero(item_words, axis=1, keepdims=True), WINDOW)
    min_matches = window - np.where(
        window == WINDOW, max_substitutions, min(max_substitutions, SHORT_SUBSTITUTIONS)
    )
    item_positions = (positions + shifts[:, None]).clip(-1, _TILE_WORDS)
    item_words = np.take_along_axis(
        np.pad(item_words, [(0, 0), (1, 1)]), item_positions + 1, 1
    )
    present = (doc_words != 0) & (item_words != 0)
    lookahead = (positions[None], positions + window)
    lookbehind = (positions + 1 - window, positions[None] + 1)
    is_start = (count_between(present, *lookahead) == window) & (
        count_between(present & (doc_words == item_words), *lookahead) >= min_matches
    )
    return count_between(is_start, *lookbehind) > 0
