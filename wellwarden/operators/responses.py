"""JSON serialization of pages and summaries for downstream consumers. Null fields are always included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from wellwarden.functions.columns import named_struct
from wellwarden.functions.numbers import or_zero
from wellwarden.operators import paging, reports
from wellwarden.schemas import LONG, BOOLEAN, DOUBLE, STRING, build_schema

RESPONSES_SCHEMA = build_schema(
    kind=STRING,
    request_id=LONG,
    accepted=BOOLEAN,
    body=STRING,
    item_count=LONG,
    loss_bbl=DOUBLE,
)


def as_json(value: Column) -> Column:
    """Serialize a struct to a JSON string, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def collect_items(df: DataFrame, *exclude_cols: str) -> Column:
    """Aggregate a bounded group into JSON ``count`` and ``items`` in ``position`` order, omitting ``exclude_cols``."""
    item = struct(
        *(name for name in df.columns if name not in ("position", *exclude_cols))
    )
    items = sort_array(collect_list(named_struct(position=col("position"), item=item)))[
        "item"
    ]
    return as_json(named_struct(count=count("*"), items=items))


def kpi_responses(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    """Return a ``RESPONSES_SCHEMA`` row per page request, including rejected and unmatched ones, plus a summary."""
    page_rows = paging.paginate_requests(requests, kpis)
    pages = page_rows.groupBy("request_id").agg(
        collect_items(page_rows, "request_id").alias("body"),
        count("*").alias("item_count"),
        F.sum("production_loss_bbl").alias("loss_bbl"),
    )
    is_accepted = paging.is_valid()
    error_body = as_json(
        named_struct(detail=lit(f"limit must be from 1 to {reports.MAX_PAGE_ROWS}"))
    )
    page_responses = requests.join(pages, "request_id", "left").select(
        lit("page").alias("kind"),
        "request_id",
        is_accepted.alias("accepted"),
        when(is_accepted, coalesce("body", lit('{"count":0,"items":[]}')))
        .otherwise(error_body)
        .alias("body"),
        *(
            when(is_accepted, or_zero(name)).alias(name)
            for name in ("item_count", "loss_bbl")
        ),
    )
    summary = reports.kpi_summary(kpis).select(
        lit("summary").alias("kind"),
        lit(True).alias("accepted"),
        as_json(struct("*")).alias("body"),
        col("total_production_loss_bbl").alias("loss_bbl"),
    )
    return page_responses.unionByName(summary, allowMissingColumns=True)
