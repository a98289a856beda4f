"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Documents match if their 64-bit fingerprints are within Hamming distance 3, and every such match is found.
Each fingerprint is split into two halves of three blocks. Of three differing bits, two must fall in one half,
and so within some pair of its blocks. The other four blocks form two segments with at most one differing bit in
total: one segment matches exactly, and the other shares a Golay key (see :mod:`daybook.llm.golay`). Fingerprints
are bucketed by each such 33- or 34-bit combination, and the exact distance is verified within each bucket.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.llm import golay
from daybook.llm.documents import ROW_KEY, join_on_row_key, map_texts, text_hash
from daybook.llm.words import hash_all
from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Buckets are split into parts of about this many fingerprints. A task compares at most two parts at a time.
PART_SIZE = 512

_BLOCK_BITS = (11, 11, 10, 11, 11, 10)
_HALVES = ((0, 1, 2), (3, 4, 5))
_SHINGLES_AT_ONCE = 50_000


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and SimHash ``fingerprint`` (a signed long).

    Text is ASCII-lowercased and split into space-joined shingles of ``shingle_words`` consecutive words. A
    fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0. A text
    with fewer words is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise SettingsError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.StringArray) -> dict:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _fingerprint(text.split(), shingle_words) for text in lowercased
        )
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return map_texts(
        docs_df, fingerprint_batch, "fingerprint long", "doc_id", text_hash()
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the :func:`compute_fingerprints` columns plus ``component_id``, the smallest id in the row's cluster.

    Clusters are the connected components of the match graph. Texts with no words are matched like any others.
    Null ids are ignored, so ``component_id`` is null only if every id in the cluster is null.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs_df, shingle_words), "fingerprints"
    )
    labels_df = _find_representatives(fingerprints_df, max_distance).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return lookup_join(fingerprints_df, labels_df, ["fingerprint"])


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`find_near_duplicates` cluster, keeping the smallest id.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs_df, shingle_words), "fingerprints"
    )
    representatives_df = _find_representatives(fingerprints_df, max_distance).filter(
        F.col("first") == F.col("leader")
    )
    representatives_df = materialize(
        representatives_df.select("leader.*"), "group-leaders"
    )
    # Only rows with a duplicate row key need to be aggregated.
    unique_df, duplicates_df = (
        join_on_row_key(docs_df, representatives_df.filter(condition), "left_semi")
        for condition in ("n_rows = 1", "n_rows > 1")
    )
    deduplicated_df = duplicates_df.groupBy(*ROW_KEY).agg(
        F.min_by("doc", F.xxhash64(F.col("doc").cast("string"))).alias("doc")
    )
    return unique_df.unionByName(deduplicated_df).select("doc.*")


def links(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all matching pairs.

    Each tile of a bucket emits at most one edge per fingerprint, however many matching pairs it contains.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise SettingsError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = np.hstack(
                [
                    _spanning_edges(tile.values.to_numpy(), max_distance)
                    for tile in batch["members"]
                ]
            )
            yield pa.record_batch({"a": a, "b": b})

    return (
        _build_tiles(_bucket_entries(fingerprints_df), part_size)
        .mapInArrow(verify_candidates, "a long, b long")
        .distinct()
    )


def _fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shifted = (
            words[offset : offset + _SHINGLES_AT_ONCE]
            for offset in range(start, start + width)
        )
        hashes = hash_all(map(b" ".join, zip(*shifted)))
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its own ``first`` row and its cluster's first row, ``leader``."""
    counts_df = fingerprints_df.groupBy("fingerprint", *ROW_KEY).agg(
        F.count("*").alias("n_rows")
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), *ROW_KEY, "n_rows")
    )
    distinct_df = materialize(
        counts_df.groupBy("fingerprint").agg(first_row.alias("first")),
        "distinct-fingerprints",
    )
    components_df = connected_components(
        links(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left"), "grouped-fingerprints"
    )
    matched_df = members_df.filter(F.isnotnull("component"))
    matched_df = lookup_join(
        matched_df,
        matched_df.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    return matched_df.unionByName(
        members_df.filter(F.isnull("component")).withColumn("leader", F.col("first"))
    )


def _segment_pairs(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the two remaining segments, in both orders, for each way to exclude two blocks from one half."""
    offsets = accumulate(_BLOCK_BITS, initial=0)
    blocks = [
        (fingerprints >> offset) & ((1 << bits) - 1)
        for offset, bits in zip(offsets, _BLOCK_BITS)
    ]
    for half in _HALVES:
        for excluded in combinations(half, 2):
            a, b, c, d = (
                block for index, block in enumerate(blocks) if index not in excluded
            )
            first = a << max(_BLOCK_BITS) | b
            second = c << max(_BLOCK_BITS) | d
            yield first, second
            yield second, first


def _bucket_entries(fingerprints_df: DataFrame) -> DataFrame:
    decoder = golay.decoder()

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for table_index, (exact, fuzzy) in enumerate(_segment_pairs(fingerprints)):
                row_indices, codewords = decoder.keys(fuzzy)
                buckets = (
                    table_index << golay.WORD_BITS | exact[row_indices]
                ) << golay.INDEX_BITS | codewords
                yield pa.record_batch(
                    {"bucket": buckets, "fingerprint": fingerprints[row_indices]}
                )

    return fingerprints_df.select("fingerprint").mapInArrow(
        assign_buckets, "bucket long, fingerprint long"
    )


def _build_tiles(entries_df: DataFrame, part_size: int) -> DataFrame:
    """Build bounded-size ``members`` arrays (tiles) that cover every pair of fingerprints in a bucket.

    An oversized bucket is split into parts by hash, and each pair of parts forms a tile.
    """
    sizes_df = entries_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / part_size).alias("n_parts")
    )
    oversized_df = materialize(sizes_df.filter(F.col("n_parts") > 1), "crowded-buckets")
    part = F.pmod(F.xxhash64("fingerprint"), "n_parts")
    other_part = F.col("other")
    return (
        lookup_join(entries_df, oversized_df, ["bucket"])
        .withColumn(
            "other",
            F.explode_outer(
                F.array_remove(F.sequence(F.lit(0), F.col("n_parts") - 1), part)
            ),
        )
        .groupBy("bucket", F.least(part, other_part), F.greatest(part, other_part))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def _spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a ``(2, n)`` array of edges from each connected component's smallest member to its other members."""
    members = np.sort(members)
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    indices = roots = np.arange(len(members))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(members)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return np.stack([members[roots], members])[:, roots != indices]
