"""Compare consistent hashing with a sequential reference and check shard balance and data movement."""

from collections import Counter
from itertools import chain

import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.llm import sharding
from tests.build import collect_sorted


def get_shard_assignments(spark, n_rows, n_shards, **options):
    assigned_df = sharding.assign_shards(
        spark.range(n_rows), n_shards, key="id", **options
    )
    return collect_sorted(assigned_df, "row.id", "shard", "slot")


def test_assignments_match_sequential_reference(spark):
    nodes = sharding.ring_nodes(5, 4)
    loads = [0] * 5
    expected = []
    n_overflowed = 0
    capacities = [401, 401, 401, 400, 400]
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(key.to_bytes(8, "little"), 42), signed=True)
        for key in range(2003)
    ]
    for key in sorted(
        range(2003),
        key=lambda key: (
            sharding.turn_of(hashes[key] % sharding.RING_POINTS),
            hashes[key],
        ),
    ):
        successor_nodes = [
            node for node in nodes if node[0] >= hashes[key] % sharding.RING_POINTS
        ]
        clockwise_shards = [shard for _, shard in chain(successor_nodes, nodes)]
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
        n_overflowed += shard != clockwise_shards[0]
    assert get_shard_assignments(spark, 2003, 5, virtual_nodes=4) == sorted(expected)
    assert loads == capacities and n_overflowed > 100


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.13), (0.1, 0.09)])
def test_adding_shard_moves_few_rows(spark, slack, most_moved):
    before, after = (
        get_shard_assignments(spark, 16_000, n_shards, slack=slack)
        for n_shards in (16, 17)
    )
    assert (
        max(Counter(shard for _, shard, _ in before).values()) <= 1000 * (1 + slack) + 1
    )
    assert (
        sum(old[1] != new[1] for old, new in zip(before, after)) < most_moved * 16_000
    )


def test_skewed_key_overflows_to_other_shards_and_all_rows_are_written(
    spark, folder, configure
):
    configure({"spark.daybook.sliceRows": 100})
    skewed_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    input_df = spark.range(1001).select(
        skewed_key.alias("doc_id"), F.lit("mine").alias("shard")
    )
    sharding.write_shards(sharding.assign_shards(input_df, 8), f"{folder}/shards")
    written_df = spark.read.parquet(f"{folder}/shards")
    assert collect_sorted(written_df, "shard", "slot") == [
        (shard, slot) for shard in range(8) for slot in range(125 + (shard == 0))
    ]
    assert collect_sorted(written_df, "row.*") == collect_sorted(input_df)


@pytest.mark.parametrize("settings", [{"n_shards": 0}, {"n_shards": 2, "slack": -0.1}])
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(SettingsError):
        sharding.assign_shards(spark.range(1), key="id", **settings)
