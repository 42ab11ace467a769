"""Schemas of the supplier's datasets: seven feeds and two change logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from rxmart.functions.periods import MONTHS

# The nine monthly measures: new, refill and total prescriptions, as units, volume and dollars.
PRESCRIPTION_KINDS = ("nrx", "rrx", "trx")
QUANTITY_TYPES = {"unit": "int", "vol": "int", "dollar": "double"}
MEASURE_TYPES = {
    f"{kind}_{quantity}": dtype
    for kind in PRESCRIPTION_KINDS
    for quantity, dtype in QUANTITY_TYPES.items()
}


def month_column(month: int, measure: str) -> str:
    """Return the sales feed column name for a month and measure, such as ``month_3_trx_unit``."""
    return f"month_{month}_{measure}"


MONTH_COLUMN_TYPES = {
    month_column(month, measure): dtype
    for month in MONTHS
    for measure, dtype in MEASURE_TYPES.items()
}


@dataclass(frozen=True)
class Dataset:
    """A source dataset: its name in a Parquet extract, and its column names and types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class Feed(Dataset):
    """A dataset delivered as pipe-delimited text with a header and loaded into a bronze table."""

    file_name: str
    table: str
    comment: str

    @property
    def landed_types(self) -> dict[str, str]:
        """Column types for lossless ingestion: double for measures and string for the rest."""
        return {
            name: "double" if name in MONTH_COLUMN_TYPES else "string"
            for name in self.columns
        }


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# File and column names keep the supplier's spelling.
GEOGRAPHY = Feed(
    name="geo_hierarchy",
    columns=_string_columns("geo_code", "geo_level", "geo_name", "parent_id"),
    file_name="GeoHiery.txt",
    table="bs_geo_hierarchy",
    comment="Nodes of the sales hierarchy, as delivered",
)
MARKETS = Feed(
    name="market_definition",
    columns=_string_columns("mkt_cd", "mkt_nm"),
    file_name="MarketDefinition.txt",
    table="bs_market_definition",
    comment="Market codes and names, as delivered",
)
PRESCRIBERS = Feed(
    name="prescribers",
    columns=_string_columns(
        "prescriber_id", "first_name", "last_name", "preffered_name", "person_specialty"
    ),
    file_name="Prescriber.txt",
    table="bs_prescriber",
    comment="Names and specialties of prescribers, as delivered",
)
ADDRESSES = Feed(
    name="prescriber_addresses",
    columns=_string_columns(
        "person_code", "address_1", "address_2", "city", "state", "zip_code"
    ),
    file_name="PrescriberAddress.txt",
    table="bs_prescriber_address",
    comment="Addresses of prescribers, as delivered",
)
ZIP_TERRITORIES = Feed(
    name="zip_to_terr",
    columns={"zip_code": "int", "territory_id": "string"},
    file_name="Zip_To_Terr.txt",
    table="bs_zip_to_terr",
    comment="Territories that serve each ZIP code, as delivered",
)
PRODUCTS = Feed(
    name="product_master",
    columns={
        "market_cd": "string",
        "prd_pack_id": "bigint",
        "product_name": "string",
        "strength": "string",
        "brand_id": "bigint",
        "brand_name": "string",
        "prod_mnf": "string",
    },
    file_name="ProductMaster.txt",
    table="bs_product_master",
    comment="Product packs with their brands and manufacturers, as delivered",
)
SALES = Feed(
    name="rx_sales",
    columns={"psbr_id": "string", "prod_id": "bigint", **MONTH_COLUMN_TYPES},
    file_name="Sales.txt",
    table="bs_sales",
    comment="A year of prescriptions per prescriber and pack in one row, as delivered",
)
FEEDS = (GEOGRAPHY, MARKETS, PRESCRIBERS, ADDRESSES, ZIP_TERRITORIES, PRODUCTS, SALES)

RESTATEMENTS = Dataset(
    name="rx_restatements",
    columns={
        "restatement_id": "bigint",
        "psbr_id": "string",
        "prod_id": "bigint",
        "month_num": "int",
        **MEASURE_TYPES,
        "issued_at": "timestamp",
        "received_at": "timestamp",
    },
)
ADDRESS_CHANGES = Dataset(
    name="address_changes",
    columns={
        "change_id": "bigint",
        **ADDRESSES.columns,
        "is_delete": "boolean",
        "changed_at": "timestamp",
        "received_at": "timestamp",
    },
)
LANDED_LINES = Dataset(
    name="landed_lines",
    columns={"file_name": "string", "line_no": "bigint", "line_text": "string"},
)
DATASETS = (*FEEDS, RESTATEMENTS, ADDRESS_CHANGES, LANDED_LINES)
