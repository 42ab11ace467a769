"""Definitions of the eight silver tables."""

from rxmart.silver import conform
from rxmart.sources import feeds
from rxmart.sources.table import Table

GEOGRAPHY = Table(
    "sl_geo_hierarchy",
    "Valid nodes of the sales hierarchy, with clean codes",
    (feeds.GEOGRAPHY.table,),
    conform.conform_geography,
)
TERRITORIES = Table(
    "sl_geo_hierarchy_resolved",
    "Each territory with its district, region and nation",
    (GEOGRAPHY.name,),
    conform.resolve_geography,
)
MARKETS = Table(
    "sl_market_definition",
    "One name per market code",
    (feeds.MARKETS.table,),
    conform.conform_markets,
)
PRESCRIBERS = Table(
    "sl_prescriber",
    "One profile per prescriber",
    (feeds.PRESCRIBERS.table,),
    conform.conform_prescribers,
)
ADDRESSES = Table(
    "sl_prescriber_address",
    "One address per prescriber, with a five-character ZIP code",
    (feeds.ADDRESSES.table,),
    conform.conform_addresses,
)
ZIP_TERRITORIES = Table(
    "sl_zip_to_terr",
    "Distinct pairs of ZIP code and territory",
    (feeds.ZIP_TERRITORIES.table,),
    conform.conform_zip_territories,
)
PRODUCTS = Table(
    "sl_product_master",
    "One row per product pack, with the name of its market",
    (feeds.PRODUCTS.table, MARKETS.name),
    conform.conform_products,
)
SALES = Table(
    "sl_sales",
    "Prescriptions per prescriber, pack and month",
    (feeds.SALES.table,),
    conform.conform_stored_sales,
)

# Dependency order: each table is listed after its upstream tables.
SILVER_TABLES = (
    GEOGRAPHY,
    TERRITORIES,
    MARKETS,
    PRESCRIBERS,
    ADDRESSES,
    ZIP_TERRITORIES,
    PRODUCTS,
    SALES,
)
