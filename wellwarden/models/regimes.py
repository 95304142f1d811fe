"""Operating regimes: k-means clustering of the fleet's readings on their four standardised sensor values."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegerType

from wellwarden import schemas
from wellwarden.functions.numbers import finite, or_zero, varies
from wellwarden.session import run_concurrently, create_local_df
from wellwarden.sources.scratch import materialize, materialize_in_chunks

CENTRES = schemas.build_schema(
    regime=IntegerType(), **dict.fromkeys(schemas.SENSORS, schemas.DOUBLE)
)

_SETTLED_SHARE = 0.001

# K-means caches points as objects several times their Parquet size, so size tasks by row count rather than bytes.
_POINTS_PER_TASK = 500_000


def operating_regimes(
    readings: DataFrame, centres_path: str, num_regimes: int = 6, num_starts: int = 3
) -> DataFrame:
    """Assign a ``regime`` to each reading with all four sensor values and write the centres to a new directory.

    K-means is fitted on all distinct points, weighted by reading count. Centres are written in sensor units.
    """
    complete_df = materialize(
        readings.select(*schemas.READING_KEY, *schemas.SENSORS).dropna()
    )
    values = [finite(col(name)) for name in schemas.SENSORS]
    stat_exprs = [
        struct(or_zero(avg(value)), or_zero(when(varies(value), stddev_pop(value))))
        for value in values
    ]
    sensor_stats = complete_df.agg(*stat_exprs).first()
    z_scores = [
        try_divide(value - mean, lit(stddev))
        for value, (mean, stddev) in zip(values, sensor_stats)
    ]
    scaled_df = complete_df.withColumns(
        {name: or_zero(finite(value)) for name, value in zip(schemas.SENSORS, z_scores)}
    )

    features = array_to_vector(array(*schemas.SENSORS))
    weighted_df = scaled_df.groupBy(*schemas.SENSORS).agg(count("*").alias("weight"))
    train_df = materialize_in_chunks(weighted_df, _POINTS_PER_TASK)
    centres, clustered_df = [], scaled_df.withColumn("regime", lit(0))
    if size := train_df.count():
        model = _fit_best_kmeans(
            train_df.withColumn("features", features), num_regimes, size, num_starts
        )
        centres, clustered_df = model.clusterCenters(), model.transform(
            scaled_df.withColumn("features", features)
        )

    unscaled_centres = [
        (
            regime,
            *(
                mean + stddev * float(value)
                for value, (mean, stddev) in zip(centre, sensor_stats)
            ),
        )
        for regime, centre in enumerate(centres)
    ]
    create_local_df(readings.sparkSession, unscaled_centres, CENTRES).write.parquet(
        centres_path
    )
    return clustered_df.select(*schemas.READING_KEY, "regime")


def _fit_best_kmeans(
    train_df: DataFrame, num_regimes: int, size: int, num_starts: int
) -> KMeansModel:
    """Return the best of several fits to avoid local minima, retrying with more init steps if a cluster is empty."""
    # An outlier compresses the other standardised values, so scale the tolerance by the 10th-90th percentile range.
    quantiles = train_df.approxQuantile(schemas.SENSORS, [0.1, 0.9], 0.01)
    tolerance = _SETTLED_SHARE * max(high - low for low, high in quantiles)

    def fit(seed: int, init_steps: int) -> KMeansModel:
        # Spark would choose the block solver, which fails when initialisation finds fewer than k centres.
        kmeans = KMeans(
            k=num_regimes,
            seed=seed,
            initSteps=init_steps,
            maxIter=100,
            tol=tolerance,
            solver="row",
        )
        return kmeans.setWeightCol("weight").setPredictionCol("regime").fit(train_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(cluster_size > 0 for cluster_size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    # Each fit caches its own copy of the points, so run fits sequentially once a single fit can use all cores.
    spark = train_df.sparkSession
    run_sequentially = size > _POINTS_PER_TASK * spark.sparkContext.defaultParallelism
    for steps in (2, num_regimes, 4 * num_regimes):
        fit_jobs = [
            partial(fit, steps * num_starts + seed, steps) for seed in range(num_starts)
        ]
        best_model = max(
            (
                [job() for job in fit_jobs]
                if run_sequentially
                else run_concurrently(spark, *fit_jobs)
            ),
            key=score_model,
        )
        if score_model(best_model)[0] >= min(num_regimes, size):
            break
    return best_model
