"""Commands that query the serving table."""

from datetime import date

from wellwarden import schemas
from wellwarden.cli.options import print_results, show
from wellwarden.operators import reports
from wellwarden.plans import publishing
from wellwarden.sources.dataset import read_table
from wellwarden.sources.serving import ServingTable


def page(
    served: ServingTable,
    asset: str | None = None,
    start: date | None = None,
    end: date | None = None,
    limit: int = reports.DEFAULT_PAGE_ROWS,
    output_format: str = "table",
) -> None:
    """Show the newest served KPIs."""
    print_results(
        reports.kpi_page(served.read(), asset, start, end, limit), output_format
    )


def summary(served: ServingTable, output_format: str = "table") -> None:
    """Show total loss, mean availability and total downtime of the served KPIs."""
    print_results(reports.kpi_summary(served.read()), output_format)


def top_loss(
    served: ServingTable, limit: int = reports.TOP_ASSETS, output_format: str = "table"
) -> None:
    """Show the assets that lost the most production."""
    print_results(reports.top_loss_assets(served.read(), limit), output_format, limit)


def dashboard(
    served: ServingTable, gold: str, limit: int = reports.DEFAULT_PAGE_ROWS
) -> None:
    """Show the headline figures and the KPI table, from gold if the serving table is unreachable or empty."""
    source, kpis = publishing.fetch_dashboard(served, gold)
    print(f"source: {source or 'no KPIs are available'}")
    show(reports.headline_metrics(kpis))
    show(kpis.orderBy(*reports.newest_first(kpis, undated_first=False)), limit)


def export_responses(served: ServingTable, requests: str, output: str) -> None:
    """Write the page of every logged request, and the summary, as JSON documents."""
    requests_df = read_table(served.spark, requests, schemas.KPI_REQUESTS)
    publishing.export_responses(requests_df, served.read(), output)


COMMANDS = [page, summary, top_loss, dashboard, export_responses]
