"""Cross rates between currencies that are not quoted directly against each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.operators.spread import repartition_by_keys, with_block_pairs
from daybook.plans.rates.quotes import USD, get_latest_rates
from daybook.sources.rate_lake import REQUEST_KEYS
from daybook.sources.scratch import materialize, scratch_folder
from daybook.sources.tables import create_single_row_df

BLOCK_SIZE = 256


def cross_table(lake: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute cross rates between all of a base's currencies, including the base itself, on its latest date.

    The output is inherently quadratic per base. It is computed in tiles, so a base with many currencies
    is distributed across tasks and no intermediate result is larger than the output.
    """
    rates = materialize(get_latest_rates(lake), "latest-rates")
    identity_rates = rates.select(
        *REQUEST_KEYS,
        F.col("base_currency").alias("currency_code"),
        F.lit(1.0).alias("rate"),
    ).distinct()
    replicated = with_block_pairs(
        rates.unionByName(identity_rates), "base_currency", "currency_code", block_size
    )
    tile_keys = [*REQUEST_KEYS, "block", "other_block"]
    sources = replicated.withColumnsRenamed(
        {"currency_code": "from_currency", "rate": "from_rate"}
    )
    targets = replicated.select(
        *REQUEST_KEYS,
        F.col("other_block").alias("block"),
        F.col("block").alias("other_block"),
        F.col("currency_code").alias("to_currency"),
        F.col("rate").alias("to_rate"),
    )
    cross_rate = (F.col("to_rate") / F.col("from_rate")).alias("cross_rate")
    return (
        repartition_by_keys(sources, tile_keys)
        .join(repartition_by_keys(targets, tile_keys).hint("shuffle_merge"), tile_keys)
        .filter(F.col("from_currency") != F.col("to_currency"))
        .select(
            "base_currency", "from_currency", "to_currency", "logical_date", cross_rate
        )
    )


def build_conversion_edges(lake: DataFrame) -> DataFrame:
    """Build bidirectional ``(via_currency, currency_code, rate)`` edges from the latest rates.

    A direct quote takes precedence over an inverse rate.
    """
    base = F.col("base_currency")
    code = F.col("currency_code")
    rate = F.col("rate")
    edges = F.stack(
        F.lit(2), base, code, rate, F.lit(True), code, base, 1 / rate, F.lit(False)
    )
    return (
        get_latest_rates(lake)
        .select(edges.alias("via_currency", "currency_code", "rate", "is_quoted"))
        .groupBy("via_currency", "currency_code")
        .agg(F.max_by("rate", "is_quoted").alias("rate"))
    )


def find_routes_from_usd(lake: DataFrame) -> DataFrame:
    """Compute each currency's rate along the shortest conversion path from USD; null if it is unreachable.

    The breadth-first search writes each level to Parquet, so query plans stay small at any depth. Ties
    between shortest paths are broken by the lowest source currency code on the last edge.
    """
    spark = lake.sparkSession
    edges = materialize(build_conversion_edges(lake), "rate-links")
    routes_dir = scratch_folder(spark, "routes")
    schema = "currency_code string, via_currency string, units_per_usd double"

    def checkpoint_level(level: DataFrame, hops: int) -> DataFrame:
        level.write.parquet(f"{routes_dir}/hops={hops}")
        return spark.read.schema(schema).parquet(f"{routes_dir}/hops={hops}")

    start = create_single_row_df(
        spark,
        currency_code=USD,
        via_currency=F.lit(None).cast("string"),
        units_per_usd=1.0,
    )
    hops = 0
    previous = frontier = checkpoint_level(start, hops)
    while not frontier.isEmpty():
        sources = frontier.select(
            F.col("currency_code").alias("via_currency"), "units_per_usd"
        )
        route = F.struct(
            "via_currency",
            (F.col("units_per_usd") * F.col("rate")).alias("units_per_usd"),
        )
        outgoing_edges = lookup_join(edges, sources, ["via_currency"], "inner")
        neighbours = outgoing_edges.groupBy("currency_code").agg(
            F.min(route).alias("route")
        )
        # Edges are bidirectional, so any visited neighbour is in the current or previous level.
        unvisited = neighbours.join(
            frontier.union(previous), "currency_code", "left_anti"
        )
        hops += 1
        previous = frontier
        frontier = checkpoint_level(unvisited.select("currency_code", "route.*"), hops)

    routes = spark.read.schema(f"{schema}, hops int").parquet(routes_dir)
    currency_routes = (
        edges.select("currency_code").distinct().join(routes, "currency_code", "full")
    )
    return currency_routes.select(
        "currency_code", "hops", "via_currency", "units_per_usd"
    )
