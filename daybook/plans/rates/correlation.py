"""Pairwise correlation of currency returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.spread import repartition_by_keys, with_block_pairs
from daybook.plans.rates.quotes import PAIR_KEYS
from daybook.plans.rates.series import compute_returns
from daybook.sources.scratch import materialize

BLOCK_SIZE = 256

# A rate change beyond this factor, up or down, is treated as a data error.
MAX_RATIO = 2.0

_RESULT_SCHEMA = "base_currency string, code_a string, code_b string, n_moves bigint, correlation double"


def move_correlations(
    lake: DataFrame, min_moves: int = 20, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Correlate log returns per base, for currency pairs with at least ``min_moves`` returns in common.

    Returns are matched on both their start and end dates. Each currency's returns are shuffled as one array,
    and each task computes one tile of the correlation matrix, which avoids a self-join on daily rows.
    """
    period_key = F.shiftleft(F.unix_date("rate_date").cast("long"), 32) + F.unix_date(
        "prev_date"
    )
    series = (
        compute_returns(lake)
        .filter(F.col("ratio").between(1 / MAX_RATIO, MAX_RATIO))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.collect_list(
                F.struct(period_key.alias("dates"), F.log("ratio").alias("size"))
            ).alias("moves")
        )
        .filter(F.size("moves") >= min_moves)
    )
    replicated = with_block_pairs(
        materialize(series, "move-series"), "base_currency", "currency_code", block_size
    )
    tiled = replicated.withColumns(
        {
            "low": F.least("block", "other_block"),
            "high": F.greatest("block", "other_block"),
        }
    )
    tile_keys = ["base_currency", "low", "high"]
    return (
        repartition_by_keys(tiled, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _correlate_tile(tile, min_moves), _RESULT_SCHEMA)
    )


def _correlate_tile(tile: pa.Table, min_moves: int) -> pa.Table:
    """Compute one tile of the correlation matrix: currency pairs within one block or across two blocks."""
    tile = tile.sort_by("currency_code")
    matrix = _build_return_matrix(tile["moves"].combine_chunks())
    observed = (~np.isnan(matrix)).astype(np.int64)
    n_shared = observed @ observed.T
    in_tile = tile["block"].to_numpy()[:, None] == tile["other_block"].to_numpy()
    pair_mask = np.triu(in_tile & (n_shared >= min_moves), k=1)
    row_idx, col_idx = np.nonzero(pair_mask)
    correlations = np.concatenate(
        [_pearson(row, matrix[row_mask]) for row, row_mask in zip(matrix, pair_mask)]
    )
    return pa.table(
        {
            "base_currency": tile["base_currency"].take(row_idx),
            "code_a": tile["currency_code"].take(row_idx),
            "code_b": tile["currency_code"].take(col_idx),
            "n_moves": n_shared[row_idx, col_idx],
            "correlation": pa.array(correlations, mask=np.isnan(correlations)),
        }
    )


def _build_return_matrix(series: pa.ListArray) -> np.ndarray:
    """Build a matrix with one row per currency and one column per period, using NaN for missing returns."""
    returns = series.flatten()
    periods, col_idx = np.unique(returns.field("dates").to_numpy(), return_inverse=True)
    matrix = np.full((len(series), len(periods)), np.nan)
    matrix[series.value_parent_indices().to_numpy(), col_idx] = returns.field(
        "size"
    ).to_numpy()
    return matrix


def _pearson(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``series`` with each row of ``others`` on pairwise complete observations; NaN if either is constant."""
    mask = ~np.isnan(series) & ~np.isnan(others)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero.
        shifted = np.where(
            mask,
            values - values.min(axis=1, where=mask, initial=np.inf, keepdims=True),
            0,
        )
        return np.where(
            mask, shifted - shifted.mean(axis=1, where=mask, keepdims=True), 0
        )

    x = demean(np.broadcast_to(series, others.shape))
    y = demean(others)
    scale = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return np.divide(
        (x * y).sum(axis=1), scale, out=np.full(len(others), np.nan), where=scale > 0
    ).clip(-1, 1)
