"""Definitions of the five gold-layer tables."""

from pyspark.sql import DataFrame

from rxmart.gold import answers
from rxmart.silver.conform import is_monthly
from rxmart.silver.tables import (
    ADDRESSES,
    PRESCRIBERS,
    PRODUCTS,
    SALES,
    TERRITORIES,
    ZIP_TERRITORIES,
)
from rxmart.silver.totals import preaggregate_sales
from rxmart.sources.table import Table

MARKET_SHARE = Table(
    "g_market_share",
    "Each pack's share of its market's yearly TRx, by units, volume and dollars",
    (SALES.name, PRODUCTS.name),
    answers.market_share,
)
BRAND_TREND = Table(
    "g_brand_sales_trend_qtr",
    "TRx per brand, quarter and manufacturer",
    (SALES.name, PRODUCTS.name),
    answers.brand_quarter_trend,
)
SPECIALTY_SALES = Table(
    "g_product_sales_by_specialty",
    "Yearly TRx per pack and prescriber specialty",
    (SALES.name, PRESCRIBERS.name, PRODUCTS.name),
    answers.sales_by_specialty,
)
TOP_DISTRICTS = Table(
    "g_top_10_districts_by_sales",
    "The ten pairs of district and manufacturer with the most yearly TRx units",
    (SALES.name, PRODUCTS.name, ADDRESSES.name, ZIP_TERRITORIES.name, TERRITORIES.name),
    answers.top_districts,
)
TOP_PRESCRIBERS = Table(
    "g_top5_physicians_by_city",
    "The five prescribers with the most yearly TRx dollars in each city",
    (SALES.name, PRESCRIBERS.name, ADDRESSES.name),
    answers.top_prescribers_by_city,
)
GOLD_TABLES = (
    MARKET_SHARE,
    BRAND_TREND,
    SPECIALTY_SALES,
    TOP_DISTRICTS,
    TOP_PRESCRIBERS,
)

# The TRx unit and dollar columns of each table.
TRX_COLUMNS = {
    SALES.name: ("t_rx_unit", "t_rx_dollar"),
    MARKET_SHARE.name: ("product_trx_unit", "product_trx_dollar"),
    BRAND_TREND.name: ("trx_unit", "trx_dollar"),
    SPECIALTY_SALES.name: ("total_trx_unit", "total_trx_dollar"),
    TOP_DISTRICTS.name: ("total_trx_unit", "total_trx_dollar"),
    TOP_PRESCRIBERS.name: ("total_trx_unit", "total_trx_dollar"),
}

# The unique key of each table.
GOLD_KEYS = {
    MARKET_SHARE.name: ("product_id",),
    BRAND_TREND.name: answers.TREND_KEYS,
    SPECIALTY_SALES.name: ("product_id", "specialty"),
    TOP_DISTRICTS.name: ("district_code", "district_name", "prod_mnf"),
    TOP_PRESCRIBERS.name: ("prescriber_id",),
}


def prepare_sales_inputs(sales: DataFrame) -> dict[Table, DataFrame]:
    """Return each gold table's sales input, pre-aggregating monthly rows to scan them only once.

    Wide rows already hold a full year each, so they are passed through unchanged.
    """
    if not is_monthly(sales):
        return dict.fromkeys(GOLD_TABLES, sales)
    aggregates = preaggregate_sales(sales, answers.TRX)
    return {
        MARKET_SHARE: aggregates.by_month,
        BRAND_TREND: aggregates.by_month,
        SPECIALTY_SALES: aggregates.by_prescriber,
        TOP_DISTRICTS: aggregates.by_prescriber,
        TOP_PRESCRIBERS: aggregates.by_prescriber,
    }
