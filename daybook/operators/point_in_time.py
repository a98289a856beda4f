"""Point-in-time lookups on versioned dimensions.

Stored validity periods may overlap or be malformed. Of the versions whose period contains a timestamp, the
effective one is the one with the latest start, with ties broken by the greatest surrogate key.
Versions with a null key or bound are never effective.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import timestamp_ntz_literal
from daybook.functions.values import floor_div, coalesce_zero
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import OrderedRows
from daybook.operators.reduce import latest_per_key
from daybook.operators.scd import VALID_FROM, VALID_TO, DimensionSpec, is_current
from daybook.sources.scratch import materialize

# Histories with up to this many versions are resolved in one array; longer ones are never collected in full. This
# is also the page size for periods and index entries, so it bounds the comparisons per fact in a join.
SHORT_HISTORY_SETTING = "spark.daybook.shortHistory"
DEFAULT_SHORT_HISTORY = 100

# With a page size of 100, this supports 100 million periods per key. Beyond that the root page grows.
_INDEX_LEVELS = 3


def versions_at(versions: DataFrame, spec: DimensionSpec, as_of: datetime) -> DataFrame:
    """Return each key's effective version at ``as_of``."""
    return _latest_versions(
        versions.filter(_is_valid_at(timestamp_ntz_literal(as_of))), spec
    )


def current_versions(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each key's current version, choosing the latest start if there are several."""
    return _latest_versions(versions.filter(is_current()), spec)


def build_timeline(
    versions: DataFrame, spec: DimensionSpec, columns: Sequence[str]
) -> DataFrame:
    """Return non-overlapping periods per key, each with the ``columns`` of its effective version."""
    return _numbered_periods(versions, spec, columns).drop("_no")


def attach_version(
    facts: DataFrame,
    time_col: str,
    versions: DataFrame,
    spec: DimensionSpec,
    columns: Sequence[str],
) -> DataFrame:
    """Add to each fact the ``columns`` of its key's version as of ``time_col``; null if there is none.

    Facts are read once and never dropped, duplicated or replicated. A long timeline is split into pages,
    and each fact's page is found by traversing an index of their time ranges, one join per level. First
    pages need no entry, so the index is empty for short histories and small for long ones.
    """
    keys = list(spec.business_key)
    page_size = max(_short_history_threshold(versions), 2)
    periods = materialize(_numbered_periods(versions, spec, columns), "timeline")

    def lookup_in_page(
        df: DataFrame, entries: DataFrame, is_root: bool = False
    ) -> DataFrame:
        paged = entries.withColumn(
            "_page", F.lit(0) if is_root else floor_div(F.col("_no"), page_size)
        )
        return lookup_join(
            df, paged, [*keys, "_page"], also=_is_valid_at(F.col(time_col))
        ).drop(VALID_FROM, VALID_TO, "_page")

    sizes = [page_size**level for level in range(_INDEX_LEVELS, 0, -1)]
    index = (
        periods.withColumn("_size", F.explode(F.lit(sizes)))
        .filter(F.col("_no") >= F.col("_size"))
        .groupBy(*keys, "_size", _block_index(F.col("_no")).alias("_no"))
        .agg(F.min(VALID_FROM).alias(VALID_FROM), F.max(VALID_TO).alias(VALID_TO))
    )
    index = materialize(index, "timeline-index")
    facts = facts.withColumn("_page", F.lit(0))
    for size in sizes:
        facts = lookup_in_page(
            facts,
            index.filter(F.col("_size") == size).drop("_size"),
            is_root=size == sizes[0],
        )
        facts = facts.withColumn("_page", coalesce_zero("_no")).drop("_no")
    return lookup_in_page(facts, periods).drop("_no")


def _is_valid_at(as_of: Column) -> Column:
    return (F.col(VALID_FROM) <= as_of) & (as_of < F.col(VALID_TO))


def _latest_versions(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    keyed_versions = versions.dropna(subset=list(spec.business_key))
    return latest_per_key(
        keyed_versions, spec.business_key, [VALID_FROM, spec.surrogate_key]
    )


def _short_history_threshold(versions: DataFrame) -> int:
    return int(
        versions.sparkSession.conf.get(
            SHORT_HISTORY_SETTING, str(DEFAULT_SHORT_HISTORY)
        )
    )


def _numbered_periods(
    versions: DataFrame, spec: DimensionSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the timeline with a sequence number ``_no`` that increases in long histories and is 0 in short ones."""
    keys = list(spec.business_key)
    # The struct fields are in order of precedence, so the maximum candidate is the effective version.
    candidate = F.struct(
        VALID_FROM, spec.surrogate_key, VALID_TO, F.struct(*columns).alias("values")
    )
    valid_versions = versions.dropna(subset=keys).filter(
        F.col(VALID_FROM) < F.col(VALID_TO)
    )
    candidates = valid_versions.select(*keys, candidate.alias("_claim"))
    long_history_keys = (
        valid_versions.groupBy(*keys)
        .count()
        .filter(F.col("count") > _short_history_threshold(versions))
    )
    long_history_keys = materialize(long_history_keys, "long-histories")
    short_df, long_df = (
        lookup_join(candidates, long_history_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    resolved = (
        _resolve_in_arrays(short_df, keys)
        .withColumn("_no", F.lit(0))
        .unionByName(_resolve_in_blocks(long_df, keys))
    )
    return resolved.select(*keys, "_no", VALID_FROM, VALID_TO, "_claim.values.*")


def _resolve_in_arrays(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Split each key's timeline at every validity bound and pick the highest-precedence candidate per interval."""
    history = F.col("_claims")

    def resolve_interval(start: Column, index: Column) -> Column:
        covering = F.filter(
            history,
            lambda candidate: (candidate[VALID_FROM] <= start)
            & (start < candidate[VALID_TO]),
        )
        end = F.get("_bounds", index + 1)
        effective_version = F.array_max(covering)
        return F.struct(
            start.alias(VALID_FROM),
            end.alias(VALID_TO),
            effective_version.alias("_claim"),
        )

    return (
        candidates.groupBy(*keys)
        .agg(F.collect_list("_claim").alias("_claims"))
        .withColumn(
            "_bounds",
            F.sort_array(F.array_union(history[VALID_FROM], history[VALID_TO])),
        )
        .select(*keys, F.inline(F.transform("_bounds", resolve_interval)))
        .filter(F.isnotnull("_claim"))
    )


def _resolve_in_blocks(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Resolve histories of any length and overlap, using a segment tree built from aggregations and joins.

    A key's intervals are numbered from 1 and grouped into aligned blocks of 1, 2, 4, ... intervals. A candidate
    is assigned to the outermost blocks of each size that it fully covers, which together span its period.
    An interval's candidates are then found in the one block of each size that contains the interval.
    """
    endpoints = {
        "_first": F.col("_claim")[VALID_FROM],
        "_beyond": F.col("_claim")[VALID_TO],
    }
    bounds = candidates.select(
        *keys, F.explode(F.array(*endpoints.values())).alias(VALID_FROM)
    ).distinct()
    ordered = OrderedRows.of(materialize(bounds, "bounds"), keys, [VALID_FROM])
    intervals = materialize(
        ordered.with_next(**{VALID_TO: VALID_FROM}).with_row_number("_no").to_frame(),
        "stretches",
    )
    for name, bound in endpoints.items():
        interval_numbers = intervals.select(*keys, VALID_FROM, F.col("_no").alias(name))
        candidates = lookup_join(
            candidates.withColumn(VALID_FROM, bound),
            interval_numbers,
            [*keys, VALID_FROM],
        )

    block_keys = [*keys, "_size", "_block"]
    first_block = _block_index(F.col("_first") - 1) + 1
    last_block = _block_index(F.col("_beyond")) - 1
    segment_tree = (
        candidates.withColumn(
            "_size", _explode_block_sizes(F.col("_beyond") - F.col("_first"))
        )
        .filter(first_block <= last_block)
        .withColumn(
            "_block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .groupBy(*block_keys)
        .agg(F.max("_claim").alias("_claim"))
    )
    segment_tree = materialize(segment_tree, "filed-claims")

    probes = (
        intervals.withColumn(
            "_largest", F.least("_no", segment_tree.agg(F.max("_size")).scalar())
        )
        .withColumn("_size", _explode_block_sizes(F.col("_largest")))
        .withColumn("_block", _block_index(F.col("_no")))
    )
    matches = lookup_join(probes, segment_tree, block_keys, "inner")
    return matches.groupBy(*keys, "_no", VALID_FROM, VALID_TO).agg(
        F.max("_claim").alias("_claim")
    )


def _explode_block_sizes(length: Column) -> Column:
    """Generate one row for each power of two that does not exceed ``length``."""
    levels = F.sequence(F.lit(0), F.length(F.bin(length)) - 1)
    return F.explode(F.transform(levels, lambda level: F.pow(2, level).cast("long")))


def _block_index(interval_number: Column) -> Column:
    return F.call_function("div", interval_number, F.col("_size"))
