"""Stakeholder reports: sorted views of the gold tables, optionally filtered by manufacturer."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rxmart.concurrency import map_concurrently
from rxmart.gold import tables
from rxmart.operators.projection import filter_equals
from rxmart.operators.ranking import sort_rows
from rxmart.sources.database import Database
from rxmart.sources.versions import export

_SPREADSHEET_CSV_OPTIONS = {"header": True, "escape": '"'}


@dataclass(frozen=True)
class Report:
    """A view of one gold table. Prefix a column in ``order`` with ``-`` to sort descending."""

    name: str
    table: str
    order: tuple[str, ...]
    per_manufacturer: bool = True

    def rows(self, database: Database, manufacturer: str | None = None) -> DataFrame:
        """Read the report from the stored table; nothing upstream is recomputed.

        ``manufacturer`` is a normalized name and only filters rows. Shares remain relative to the
        total market, and districts are limited to the manufacturer's rows in the overall top ten.
        """
        df = database.read(self.table)
        if manufacturer is not None:
            if not self.per_manufacturer:
                raise ValueError(f"{self.name} can't be narrowed to a manufacturer")
            df = filter_equals(df, "prod_mnf", manufacturer)
        sort_cols = [
            desc(name[1:]) if name.startswith("-") else name for name in self.order
        ]
        return sort_rows(df, sort_cols)


MARKET_SHARE = Report(
    "report_market_share",
    tables.MARKET_SHARE.name,
    order=("market_code", "-product_trx_unit", "product_id"),
)
BRAND_TREND = Report(
    "report_brand_trend",
    tables.BRAND_TREND.name,
    order=("brand_name", "quarter", "prod_mnf"),
)
SPECIALTY_SALES = Report(
    "report_specialty_sales",
    tables.SPECIALTY_SALES.name,
    order=("-total_trx_unit", "product_id", "specialty"),
)
TOP_DISTRICTS = Report(
    "report_top_districts",
    tables.TOP_DISTRICTS.name,
    order=("-total_trx_unit", "district_code", "district_name", "prod_mnf"),
)
TOP_PRESCRIBERS = Report(
    "report_top_prescribers",
    tables.TOP_PRESCRIBERS.name,
    order=("city", "state", "rank_in_city"),
    per_manufacturer=False,
)
REPORTS = (MARKET_SHARE, BRAND_TREND, SPECIALTY_SALES, TOP_DISTRICTS, TOP_PRESCRIBERS)


@dataclass(frozen=True)
class ReportVariant:
    """A report filtered to one manufacturer, or unfiltered if ``manufacturer`` is None."""

    report: Report
    manufacturer: str | None

    def folder(self, output_dir: str) -> str:
        """Return the base directory for this variant's versioned exports."""
        audience = (
            "all"
            if self.manufacturer is None
            else f"for_{quote(self.manufacturer, '')}"
        )
        return f"{output_dir}/{self.report.name}/{audience}"


def save_report_pack(
    database: Database, manufacturer: str, output_dir: str, file_format: str = "parquet"
) -> dict[ReportVariant, str]:
    """Export all nine report variants, replacing previous exports, and return their paths.

    Each report's sort order is preserved across its part files.
    """
    variants = [ReportVariant(report, None) for report in REPORTS]
    variants += [
        ReportVariant(report, manufacturer)
        for report in REPORTS
        if report.per_manufacturer
    ]

    def export_variant(variant: ReportVariant) -> str:
        df = variant.report.rows(database, variant.manufacturer)
        return export(
            df,
            variant.folder(output_dir),
            file_format=file_format,
            **_SPREADSHEET_CSV_OPTIONS,
        )

    return dict(
        zip(variants, map_concurrently(database.spark, export_variant, variants))
    )
