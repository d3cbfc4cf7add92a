"""Build all dashboard reports from the stored fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import union_all
from tallyhouse.reports.dashboard import build_all_reports, build_filtered_reports
from tallyhouse.sources.tables import FACTS, Table
from tallyhouse.sources.warehouse import Warehouse

# Dimension columns that identify a report row. The sort keys are redundant with the labels.
_LABEL_COLUMNS = (
    "order_yearmonth",
    "category",
    "state",
    "payment_type",
    "score_label",
    "delivery_status",
)
_SORT_KEYS = ("order_year", "order_month", "score")


def refresh_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the eight reports as `report_<name>` and return the stored tables.

    This runs no ingestion or transformation, and raises an error if no fact table is stored.
    """
    reports = build_all_reports(warehouse.read(FACTS))

    def write_report(name: str) -> DataFrame:
        table = Table(f"report_{name}", dict(reports[name].dtypes))
        warehouse.replace(table, reports[name])
        return warehouse.read(table)

    return dict(
        zip(
            reports,
            run_concurrently(warehouse.spark, write_report, reports),
            strict=True,
        )
    )


def build_dashboard_view(
    warehouse: Warehouse, year: int | None = None, num_categories: int = 10
) -> dict[str, DataFrame]:
    """Build the eight reports with the dashboard's filters, using only the stored fact table.

    The reports are evaluated lazily, so only those that are used get computed.
    """
    return build_filtered_reports(warehouse.read(FACTS), year, num_categories)


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into one (report, label, measure, value) table for charting tools."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        label = next(
            (col(column) for column in _LABEL_COLUMNS if column in report.columns),
            lit("all"),
        )
        measures = [
            column
            for column in report.columns
            if column not in _LABEL_COLUMNS + _SORT_KEYS
        ]
        wide_df = report.select(
            lit(name).alias("report"),
            label.alias("label"),
            *(col(measure).cast("double") for measure in measures),
        )
        return wide_df.unpivot(["report", "label"], measures, "measure", "value")

    return union_all(unpivot_report(name, report) for name, report in reports.items())
