"""Batch pagination of a request log without a cross join between requests and KPI rows.

Each KPI row is indexed twice, once in the fleet-wide scope and once in its asset's scope, and numbered in page order.
Any combination of filters then maps to one contiguous range of row numbers. The range is found from one aggregate row
per day and fetched with an equi-join on the row number, so the cost scales with the table size and the output size.

Repeated requests are deduplicated: ranges are computed per distinct set of filters, and rows are fetched per distinct
block. Both are joined back to the requests with skew-aware joins that split hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    unix_date,
    when,
)

from wellwarden import schemas
from wellwarden.functions.columns import named_struct
from wellwarden.operators import ranking, reports
from wellwarden.operators.hot_keys import join_per_key

_ALL_ASSETS = ""
_BLOCK_LINES = 50

# Sentinel epoch days outside the range of real dates, for open bounds and for null dates, which sort first.
_OLDEST = -(2**40)
_NEWEST = 2**40
_UNDATED = 2**40 + 1


def _limit() -> Column:
    return coalesce("row_limit", lit(reports.DEFAULT_PAGE_ROWS))


def is_valid() -> Column:
    """Return a predicate that is true when a request's limit is in range."""
    return _limit().between(1, reports.MAX_PAGE_ROWS)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that are rejected because their limit is out of range."""
    return requests.filter(~is_valid())


def paginate_requests(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    """Return the page for each valid request as ``request_id``, ``position`` and the ten KPI columns."""
    scopes = array_compact(
        array(lit(_ALL_ASSETS), nullif(col("asset_id"), lit(_ALL_ASSETS)))
    )
    indexed_kpis = ranking.with_global_position(
        kpis.withColumn("scope", explode(scopes)),
        [asc("scope"), *reports.newest_first(kpis)],
    ).withColumnRenamed("position", "line")

    is_unbounded = col("start_date").isNull() & col("end_date").isNull()
    end_day = when(is_unbounded, _UNDATED).otherwise(
        coalesce(unix_date("end_date"), lit(_NEWEST))
    )
    start_day = coalesce(unix_date("start_date"), lit(_OLDEST))
    scope = coalesce("asset_id", lit(_ALL_ASSETS))
    filters = named_struct(scope=scope, newest=end_day, oldest=start_day)
    valid_requests = requests.filter(is_valid()).select(
        "request_id", _limit().alias("row_limit"), filters.alias("filters")
    )
    ranges = join_per_key(
        valid_requests,
        _line_ranges(indexed_kpis, valid_requests.select("filters").distinct()),
        "filters",
    )

    last_line = least("last_line", col("first_line") + col("row_limit") - 1)
    block = explode(sequence("first_line", last_line, lit(_BLOCK_LINES)))
    request_blocks = ranges.select(
        "request_id", "first_line", last_line.alias("last_line"), block.alias("block")
    )
    line = explode(sequence("block", col("block") + _BLOCK_LINES - 1))
    block_rows = (
        request_blocks.select("block")
        .distinct()
        .withColumn("line", line)
        .join(indexed_kpis.drop("scope"), "line")
    )
    position = (col("line") - col("first_line") + 1).cast("int")
    page_rows = join_per_key(request_blocks, block_rows, "block").filter(
        col("line") <= col("last_line")
    )
    return page_rows.select(
        "request_id", position.alias("position"), *schemas.GOLD.names
    )


def _line_ranges(indexed_kpis: DataFrame, filters: DataFrame) -> DataFrame:
    """Return ``first_line`` and ``last_line`` for each set of filters that matches at least one row."""
    exploded_bounds = posexplode(array("filters.newest", "filters.oldest")).alias(
        "side", "day"
    )
    bounds = filters.select("filters", "filters.scope", exploded_bounds)
    return (
        bounds.join(_lines_by_day(indexed_kpis, bounds), ["scope", "day"])
        .groupBy("filters")
        .agg(
            F.min(when(col("side") == 0, col("first_line"))).alias("first_line"),
            F.max(when(col("side") == 1, col("last_line"))).alias("last_line"),
        )
        .filter(col("first_line") <= col("last_line"))
    )


def _lines_by_day(indexed_kpis: DataFrame, bounds: DataFrame) -> DataFrame:
    """For each requested day, return the first row number dated on or before it and the last dated on or after it."""
    kpi_days = indexed_kpis.select(
        "scope", coalesce(unix_date("event_date"), lit(_UNDATED)).alias("day"), "line"
    )
    daily_ranges = (
        kpi_days.unionByName(bounds.select("scope", "day"), allowMissingColumns=True)
        .groupBy("scope", "day")
        .agg(
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            bool_or(isnull("line")).alias("asked"),
        )
    )
    scope_window = Window.partitionBy("scope")
    return daily_ranges.select(
        "scope",
        "day",
        "asked",
        F.min("first").over(scope_window.orderBy("day")).alias("first_line"),
        F.max("last").over(scope_window.orderBy(desc("day"))).alias("last_line"),
    ).filter("asked")
