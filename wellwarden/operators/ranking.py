"""Global row numbering without shuffling the whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wellwarden.functions.numbers import or_zero
from wellwarden.session import create_local_df
from wellwarden.sources.scratch import materialize


def top_n_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. Only each partition's top rows are merged."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column],
    cumulative: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a global 1-based ``position``. ``cumulative`` maps the names of running sums to their source columns.

    The rows are range-partitioned, sorted and materialized, which fixes each row's block and its index within it.
    Block offsets are then computed from one total per block, so at most one per shuffle partition.
    """
    cumulative = cumulative or {}
    # Break ties by source partition ID so that a large group of identical rows can span several blocks.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    id_cols = {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_cols))

    sums = [or_zero(F.sum(column)).alias(name) for name, column in cumulative.items()]
    block_totals = indexed_df.groupBy("_block").agg(
        F.min("_id").alias("_first"), count("*").alias("position"), *sums
    )
    with_offsets = indexed_df.join(
        broadcast(_exclusive_prefix_sums(block_totals)), "_block"
    )

    running_window = (
        Window.partitionBy("_block")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (col(name) + F.sum(column).over(running_window)).alias(name)
        for name, column in cumulative.items()
    ]
    position = col("position") + col("_id") - col("_first") + 1
    return with_offsets.select(position.alias("position"), *df.columns, *running_sums)


def _exclusive_prefix_sums(block_totals: DataFrame) -> DataFrame:
    """Replace each total in ``(block, first_id, *totals)`` rows with its sum over all preceding blocks."""
    offsets, prefix_sums = [], [0] * (len(block_totals.columns) - 2)
    for block, first_id, *totals in sorted(block_totals.collect()):
        offsets.append((block, first_id, *prefix_sums))
        prefix_sums = [acc + total for acc, total in zip(prefix_sums, totals)]
    return create_local_df(block_totals.sparkSession, offsets, block_totals.schema)
