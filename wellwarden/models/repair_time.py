"""Repair duration prediction at the time a work order is opened."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    substring_index,
    trim,
    upper,
    when,
)

from wellwarden.functions.numbers import clamp, is_finite, or_zero
from wellwarden.operators.hot_keys import join_per_key

# Bound on log durations that keeps exp() finite and positive.
_MAX_LOG = 700.0


def estimate_durations(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return orders starting at or after the cutoff, with ``predicted_minutes`` fitted on earlier orders.

    The prediction is the fleet baseline times an issue factor and an asset factor. Each factor is shrunk toward 1
    when it is based on few repairs, and is 1 for an unseen issue or asset. Durations are skewed, so the factors are
    fitted in log space, which targets the median.
    """
    # Issue codes are entered manually: case and whitespace vary, and a note may follow a comma.
    issue = upper(trim(substring_index("issue_code", ",", 1)))
    minutes = col("downtime_minutes")
    residual = col("residual")
    log_minutes = when((col("start_ts") < cutoff) & is_finite(minutes), log(minutes))
    fitted_df = orders.filter(isnotnull("start_ts")).withColumns(
        {"issue": issue, "known": log_minutes}
    )
    mean_log_minutes = fitted_df.agg(avg("known")).first()[0]
    fitted_df = fitted_df.withColumn("estimate", lit(mean_log_minutes).cast("double"))

    for key, prior_weight in (("issue", 0.5), ("asset_id", 3.0)):
        residuals_df = fitted_df.select(
            key, (col("known") - col("estimate")).alias("residual")
        ).dropna()
        effects_df = residuals_df.groupBy(key).agg(
            (F.sum(residual) / (count("*") + prior_weight)).alias("effect")
        )
        fitted_df = join_per_key(fitted_df, effects_df, key, "left")
        fitted_df = fitted_df.withColumn(
            "estimate", col("estimate") + or_zero("effect")
        ).drop("effect")

    predicted = exp(clamp(col("estimate"), -_MAX_LOG, _MAX_LOG))
    return fitted_df.filter(col("start_ts") >= cutoff).select(
        "work_order_id",
        "asset_id",
        "start_ts",
        "issue_code",
        minutes,
        predicted.alias("predicted_minutes"),
    )
