"""Exact, skew-resistant window functions over each key's ordered rows.

A window partitioned by the key alone sends all of a key's rows to one task, and adaptive execution cannot
split it. Here a small, deterministic sample of rows provides *boundaries* (cut points) that range-partition
each key into consecutive *slices*. A key gets boundaries in proportion to its row count, so most keys get
none, and a burst within one second is split as evenly as sustained traffic. Windows run per slice, and state
is carried across boundaries exactly. The choice of boundaries affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.values import coalesce_zero
from daybook.operators.joins import join_null_safe

SLICE_ROWS_SETTING = "spark.daybook.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000

# Boundaries are randomly spaced, so oversample them by this factor relative to the target slice size.
_CUTS_PER_SLICE = 16

# Hard limit on everything this module broadcasts. On larger inputs the slices grow instead.
MAX_CUTS = 2**18 - 1

# A row's slice is null if its key has no boundaries. Only boundary rows have a cut number.
_SLICE, _CUT_NO = "_slice", "_cut_no"


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame sliced for per-key window functions. For example::

        OrderedRows.of(events, ["user"], ["time", "id"]).with_next(next_time="time").to_frame()

    is equivalent to ``lead("time")`` over each user's events.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        candidates: DataFrame | None = None,
    ) -> OrderedRows:
        """Slice ``df`` by ``order``, which must be unique within ``keys``.

        Sampling the boundaries takes an extra scan, so pass a materialized table rather than an expensive
        query. To skip that scan, pass rows already filtered by :func:`is_boundary_candidate` as
        ``candidates``. Every candidate must also be in ``df``.
        """
        boundaries = _sample_boundaries(
            df if candidates is None else candidates, [*keys, *order]
        )
        return cls(
            _assign_slices(df, boundaries, keys, order), tuple(keys), tuple(order)
        )

    def to_frame(self) -> DataFrame:
        """Return every input row exactly once, with the columns added so far."""
        return self._rows.drop(_SLICE, _CUT_NO)

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add columns computed from row-level expressions."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_next(self, **sources: Column | str) -> OrderedRows:
        """Add values from the key's next row (``lead``); null on its last row."""
        return self._with_neighbour(F.lead, sources, cut_row_slice=F.col(_CUT_NO))

    def with_previous(self, **sources: Column | str) -> OrderedRows:
        """Add values from the key's previous row (``lag``); null on its first row."""
        return self._with_neighbour(F.lag, sources, cut_row_slice=F.col(_CUT_NO) - 1)

    def with_max_before(self, name: str, value: Column) -> OrderedRows:
        """Add the running maximum of ``value`` over the key's preceding rows; null if they have no value."""
        return self._with_running(name, F.max, value, F.greatest)

    def with_row_number(self, name: str) -> OrderedRows:
        """Add a 1-based row number within each key."""
        one = F.lit(1).cast("long")
        return self._with_running(
            name,
            F.sum,
            one,
            lambda count, offset: coalesce_zero(count) + coalesce_zero(offset) + 1,
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)

    def _with_neighbour(
        self, offset_fn: Callable, sources: dict, cut_row_slice: Column
    ) -> OrderedRows:
        """Apply lead or lag, replicating each boundary row into both slices so adjacent rows always share one."""
        neighbours = {
            name: offset_fn(source).over(self._window)
            for name, source in sources.items()
        }
        boundary_number = F.col(_CUT_NO)
        slices = F.when(boundary_number.isNull(), F.array(_SLICE)).otherwise(
            F.array(boundary_number - 1, boundary_number)
        )
        df = self._rows.withColumn(_SLICE, F.explode(slices)).withColumns(neighbours)
        return replace(
            self,
            _rows=df.filter(
                boundary_number.isNull() | (F.col(_SLICE) == cut_row_slice)
            ),
        )

    def _with_running(
        self, name: str, agg_fn: Callable, value: Column, combine_fn: Callable
    ) -> OrderedRows:
        """Add a running aggregate that combines the slice's preceding rows with the key's preceding slices."""
        preceding_frame = (Window.unboundedPreceding, -1)
        within_slice = agg_fn(value).over(self._window.rowsBetween(*preceding_frame))
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE)
            .rowsBetween(*preceding_frame)
        )
        prefix_aggs = (
            self._rows.filter(F.isnotnull(_SLICE))
            .groupBy(*self._keys, _SLICE)
            .agg(agg_fn(value).alias("_carried"))
            .withColumn("_carried", agg_fn("_carried").over(preceding_slices))
            .withColumnRenamed(_SLICE, "_carried_into")
        )
        df = self._rows.withColumn(name, within_slice)
        df = join_null_safe(
            df,
            F.broadcast(prefix_aggs),
            self._keys,
            "left",
            F.col(_SLICE) == F.col("_carried_into"),
        )
        df = df.withColumn(name, combine_fn(name, "_carried"))
        return replace(self, _rows=df.drop("_carried", "_carried_into"))


def is_boundary_candidate(spark: SparkSession, position: Sequence[str]) -> Column:
    """Return whether a row is sampled as a possible boundary. ``position`` lists the key, then the order columns.

    Hash-based sampling selects the same rows when a lost task is recomputed.
    """
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    return (
        F.pmod(F.xxhash64(*position), F.lit(max(rows_per_slice // _CUTS_PER_SLICE, 1)))
        == 0
    )


def _sample_boundaries(df: DataFrame, position: Sequence[str]) -> DataFrame:
    candidates = df.select(*position).filter(
        is_boundary_candidate(df.sparkSession, position)
    )
    return candidates.orderBy(F.xxhash64(*position), *position).limit(MAX_CUTS)


def _assign_slices(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Set each row's slice to the number of its key's boundaries at or before it, using binary search."""
    position = F.struct(*keys, *order)
    slice_id = F.col(_SLICE)
    sorted_boundaries = F.sort_array(F.collect_set(position)).alias("_cuts")
    if keys:
        # A single hash is much faster to look up than the key columns. Hash collisions are harmless
        # because positions sort by the keys first.
        key_boundaries = boundaries.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
            sorted_boundaries
        )
        search_df = df.withColumn("_key_hash", F.xxhash64(*keys)).join(
            F.broadcast(key_boundaries), "_key_hash", "left"
        )
    else:
        search_df = df.withColumn("_cuts", boundaries.agg(sorted_boundaries).scalar())

    has_boundaries = F.isnotnull("_cuts")
    search_df = search_df.withColumns(
        {
            "_position": F.when(has_boundaries, position),
            _SLICE: F.when(has_boundaries, 0),
        }
    )
    for power in reversed(range(MAX_CUTS.bit_length())):
        probe = f"{_SLICE} + {2**power}"
        search_df = search_df.withColumn(
            _SLICE,
            F.expr(f"if(get(_cuts, {probe} - 1) <= _position, {probe}, {_SLICE})"),
        )
    boundary_number = F.when(
        F.get("_cuts", slice_id - 1) == F.col("_position"), slice_id
    )
    # The generator acts as an optimizer barrier. Tracing a plain column back through the search steps
    # would triple the size of its expression at each step.
    return search_df.select(
        *df.columns,
        F.inline(
            F.array(F.struct(slice_id.alias(_SLICE), boundary_number.alias(_CUT_NO)))
        ),
    )
