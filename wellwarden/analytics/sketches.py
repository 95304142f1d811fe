"""Approximate analytics using bounded-size sketches and samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.columns import named_struct
from wellwarden.operators import cleaning
from wellwarden.sources.scratch import materialize

ENVELOPE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 registers: a standard error of 0.8% in 16 kB.
_HLL_BITS = 14


def sensor_quantiles(readings: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each asset's operating envelope (sensor percentiles while running) from mergeable quantile sketches."""

    def summarize_sensor(sensor: str) -> Column:
        quantiles = percentile_approx(
            sensor, list(ENVELOPE_QUANTILES.values()), round(1 / rank_error)
        )
        envelope = {
            name: quantiles[index] for index, name in enumerate(ENVELOPE_QUANTILES)
        }
        return named_struct(sensor=lit(sensor), samples=count(sensor), **envelope)

    summaries = array(*map(summarize_sensor, schemas.SENSORS))
    asset_summaries = (
        cleaning.filter_running(readings)
        .groupBy("asset_id")
        .agg(summaries.alias("sensors"))
    )
    return asset_summaries.select("asset_id", inline("sensors")).filter(
        col("samples") > 0
    )


def daily_cardinality_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of assets and readings. No deduplication is needed."""
    readings = cleaning.with_event_date(
        cleaning.drop_null_keys(cleaning.parse_timestamps(raw_df, "event_ts"))
    )
    # Hashing first also counts the empty ID, which the sketch would otherwise skip.
    return readings.groupBy("event_date").agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg(xxhash64("asset_id"), _HLL_BITS).alias("assets"),
        hll_sketch_agg(xxhash64(*schemas.READING_KEY), _HLL_BITS).alias("readings"),
    )


def cardinality_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct assets and readings per day, per week and overall by merging the daily sketches."""
    periods = array(
        named_struct(level=lit("day"), period_start=col("event_date")),
        named_struct(level=lit("week"), period_start=times.week_start("event_date")),
        named_struct(level=lit("all"), period_start=lit(None).cast("date")),
    )
    return (
        daily_sketches.select(inline(periods), "raw_rows", "assets", "readings")
        .groupBy("level", "period_start")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("assets", "readings")
            ),
        )
    )


def find_heavy_hitter_assets(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the assets that account for at least ``min_share`` of the rows with an asset ID.

    A frequent-items sketch with 2 / ``min_share`` counters has no false negatives, and only its candidates are then
    counted individually. Memory use and shuffle size are therefore independent of fleet size.
    """
    asset_ids = raw_df.select("asset_id").dropna()
    candidates = asset_ids.stat.freqItems(["asset_id"], min_share / 2).first()[0]
    candidate_id = when(col("asset_id").isin(candidates), col("asset_id"))
    counts = asset_ids.groupBy(candidate_id.alias("asset_id")).agg(
        count("*").alias("estimated_rows")
    )
    counts_with_total = counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    is_heavy_hitter = isnotnull("asset_id") & (
        col("estimated_rows") / col("total_rows") >= min_share
    )
    return counts_with_total.select(inline("counts"), "total_rows").filter(
        is_heavy_hitter
    )


def sample_per_asset(
    silver_df: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` readings per asset, adding its total reading count as ``asset_rows``.

    Rows with the lowest hashes are selected, so the sample does not depend on row order or partitioning, and each
    task shuffles only its local top ``sample_size`` rows per asset.
    """
    readings = materialize(
        cleaning.drop_null_keys(silver_df).select(schemas.SILVER.names)
    )
    hash_window = Window.partitionBy("asset_id").orderBy(
        xxhash64(lit(seed), *schemas.READING_KEY), "event_ts"
    )
    sampled_df = (
        readings.withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= sample_size)
        .drop("draw")
    )
    return sampled_df.join(
        readings.groupBy("asset_id").agg(count("*").alias("asset_rows")), "asset_id"
    )
