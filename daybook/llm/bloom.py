"""A fixed-size blocked Bloom filter for 64-bit hashes, built in parallel on Spark.

An entry is a (key, *level*) pair; a plain set uses only level 0. The filter is an array of 64-bit cells, and
all of an entry's bits are in one cell, so a lookup is a single memory access (Putze, Sanders and Singler, 2007).
A key's high bits select its block of cells, so a task processing a key range writes to only a few blocks.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.words import mix64

_BLOCK_CELLS = 4096
BLOCK_BYTES = 8 * _BLOCK_CELLS
_BITS_SET_PER_KEY = 5

# Collect the filter in up to this many partitions so the driver never holds more than one full copy.
_PARTS = 16


def key_range_index(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each key to the index of one of ``n_ranges`` equal-width ranges of the unsigned 64-bit key space."""
    return (((keys >> 32) * np.uint64(n_ranges)) >> 32).view(np.int64)


def contains(cells: np.ndarray, keys: np.ndarray, level: int = 0) -> np.ndarray:
    """Test each key for membership at ``level``. False positives are possible; false negatives are not."""
    cell_indices, hashes = _locate_cells(len(cells), keys, level)
    cell_values = cells[cell_indices]
    # Most absent keys fail on the first bit, so compute full masks only for the remaining candidates.
    found = ((cell_values >> (hashes & 63)) & 1).astype(bool)
    candidates = np.flatnonzero(found)
    found[candidates] = (_bit_masks(hashes[candidates]) & ~cell_values[candidates]) == 0
    return found


def build(entries: DataFrame, size_bytes: float, first_level: int = 0) -> np.ndarray:
    """Build a filter containing each ``key`` in ``entries`` at every level from ``first_level`` through its ``level``.

    The filter size is ``size_bytes`` rounded up to whole blocks, regardless of the number of entries.
    """
    shape = (max(ceil(size_bytes / BLOCK_BYTES), 1), _BLOCK_CELLS)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros(shape, np.uint64)
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            levels = batch["level"].to_numpy()
            for level in range(first_level, int(levels.max(initial=-1)) + 1):
                keys = keys[levels >= level]
                levels = levels[levels >= level]
                cell_indices, hashes = _locate_cells(blocks.size, keys, level)
                np.bitwise_or.at(blocks.reshape(-1), cell_indices, _bit_masks(hashes))
        for block in np.flatnonzero(blocks.any(axis=1)):
            yield pa.record_batch(
                {"block": [block], "cells": [blocks[block].tobytes()]}
            )

    def merge(partials: pa.Table) -> pa.Table:
        cells = np.bitwise_or.reduce(
            [
                np.frombuffer(buffer, np.uint64)
                for buffer in partials["cells"].to_pylist()
            ]
        )
        return pa.table({"block": partials["block"][:1], "cells": [cells.tobytes()]})

    schema = "block long, cells binary"
    df = (
        entries.select("key", "level")
        .mapInArrow(build_blocks, schema)
        .groupBy("block")
        .applyInArrow(merge, schema)
    )
    bloom_filter = np.zeros(shape, np.uint64)
    for block, cells in df.coalesce(min(_PARTS, shape[0])).toLocalIterator(
        prefetchPartitions=True
    ):
        bloom_filter[block] = np.frombuffer(cells, np.uint64)
    return bloom_filter.reshape(-1)


def _locate_cells(
    n_cells: int, keys: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's cell index and the hash used to select both the cell and its bits."""
    hashes = mix64(keys + np.uint64(level))
    return (
        key_range_index(keys, n_cells // _BLOCK_CELLS) * _BLOCK_CELLS
        + key_range_index(hashes, _BLOCK_CELLS),
        hashes,
    )


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> (6 * i)) & 63)
    return masks
