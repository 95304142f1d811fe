"""Mix sources to target weights by Poisson resampling, using only native Spark expressions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, by inverse transform sampling on a hash of its key. The copies are then shuffled
globally. The result is independent of input partitioning, so a retried task produces the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    explode,
    factorial,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    octet_length,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wellwarden.llm.sampling import uniform
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.operators.ranking import with_global_position
from wellwarden.schemas import DOUBLE, STRING, build_schema
from wellwarden.session import get_shuffle_partitions, create_local_df
from wellwarden.sources.scratch import materialize

# Approximate limit on copies of one document per task. Larger counts are split into batches and repartitioned first.
_COPIES_PER_BATCH = 64


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    size_expr: Column | None = None,
) -> DataFrame:
    """Compute each source's ``size``, ``target_weight`` and the sampling ``rate`` needed to reach that weight.

    The mix is ``epochs`` times the corpus size, measured by ``size_expr`` (default: the byte length of ``text``).
    ``weights`` are relative, and omitted sources get zero weight. If not given, a source's weight is its size to the
    power ``1 / temperature``, which upsamples small sources. Null is treated as a separate source. Null or negative
    sizes count as zero, and a source of size zero gets zero weight.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    doc_size = greatest(
        octet_length("text") if size_expr is None else size_expr, lit(0)
    )
    sizes = docs.select(
        col(source_col).cast("string").alias("source"), doc_size.alias("size")
    )
    sizes = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_local_df(
            docs.sparkSession,
            list(weights.items()),
            build_schema(name=STRING, weight=DOUBLE),
        )
        sizes = sizes.join(
            broadcast(weights_df), col("source").eqNullSafe(col("name")), "left"
        )
    weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sizes = materialize(sizes.select("source", "size", weight.alias("weight")))

    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(target_weight * epochs * (total_size or 0), "size"), lit(0.0)
    )
    return sizes.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Resample documents at the rates from ``source_rates`` and sort the copies globally by ``shuffle_key``.

    Each row has a zero-based ``copy`` index, the document's total ``copies``, and its source's ``target_weight`` and
    ``rate``. Documents that draw zero copies and sources without a rate are dropped. Texts pass through unchanged,
    including null and empty ones. Duplicate rows, and rows with duplicate or null keys, are sampled independently.
    Empty input gives an empty result.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    keyed = docs.select(
        struct("*").alias("row"),
        _null_safe_source_key(col(source_col)).alias("name"),
        xxhash64(
            lit(seed), col(key).cast("string"), col(source_col).cast("string")
        ).alias("identity"),
    )
    with_rates = join_per_key(
        _disambiguate_duplicates(keyed), _copy_count_cdfs(rates), "name"
    )
    draw = uniform("identity")
    with_counts = with_rates.withColumn(
        "copies", col("fewest") + size(F.filter("cumulative", lambda p: p < draw))
    )
    with_counts = with_counts.select(
        "row", "identity", "copies", "target_weight", "rate"
    )

    last_copy = col("copies") - 1
    batches = with_counts.withColumn(
        "lot",
        explode(
            when(last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH)))
        ),
    )
    if not rates.filter(col("rate") > _COPIES_PER_BATCH).isEmpty():
        batches = batches.repartition(num_partitions, "identity", "lot")
    copies = batches.withColumn(
        "copy",
        explode(sequence("lot", least(col("lot") + _COPIES_PER_BATCH - 1, last_copy))),
    )
    copies = copies.withColumn("shuffle_key", uniform("identity", "copy"))

    # Shuffle keys are uniform, so equal-width ranges give balanced partitions without a sampling pass over the texts.
    partitioned = copies.repartitionById(
        num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
    )
    row = col("row")
    for name in ("copy", "copies", "target_weight", "rate", "shuffle_key"):
        row = row.withField(name, col(name))
    return (
        partitioned.select(row.alias("row"))
        .select("row.*")
        .sortWithinPartitions("shuffle_key")
    )


def _disambiguate_duplicates(df: DataFrame) -> DataFrame:
    """Make duplicate ``identity`` values unique, so their rows are not all dropped together or sent to one task.

    Only duplicates are numbered, using a sort that can split them across partitions. They are ordered by content
    hash, so the numbering is independent of input partitioning, except among interchangeable rows.
    """
    duplicate_ids = materialize(df.groupBy("identity").count().filter(col("count") > 1))
    if duplicate_ids.isEmpty():
        return df
    flagged = join_per_key(df, duplicate_ids, "identity", "left")
    duplicates = flagged.filter(isnotnull("count")).withColumn(
        "content", xxhash64(col("row").cast("string"))
    )
    duplicates = with_global_position(duplicates, [col("identity"), col("content")])
    duplicates = duplicates.withColumn("identity", xxhash64("identity", "position"))
    return (
        flagged.filter(isnull("count"))
        .select(df.columns)
        .union(duplicates.select(df.columns))
    )


def _null_safe_source_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes null from every string."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _copy_count_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's Poisson CDF over all reachable copy counts, starting at ``fewest``."""
    rate = col("rate")
    half_width = 9 * sqrt(rate) + 12
    min_copies = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_copies, ceil(rate + half_width))
    pmf = transform(counts, lambda k: exp(k * ln(rate) - rate - _ln_factorial(k)))

    def append_cumulative_sum(acc: Column, probability: Column) -> Column:
        return array_append(
            acc, coalesce(try_element_at(acc, lit(-1)), lit(0.0)) + probability
        )

    return rates.filter(rate > 0).select(
        _null_safe_source_key(col("source")).alias("name"),
        "target_weight",
        "rate",
        min_copies.alias("fewest"),
        aggregate(pmf, array().cast("array<double>"), append_cumulative_sum).alias(
            "cumulative"
        ),
    )


def _ln_factorial(k: Column) -> Column:
    """Compute ln(k!) exactly while k! fits in 64 bits, and with Stirling's series otherwise."""
    n = k.cast("double")
    series = (
        n * ln(n)
        - n
        + ln(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(k <= 20, ln(factorial(k.cast("int")))).otherwise(series)
