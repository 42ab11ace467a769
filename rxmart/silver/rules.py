"""Cleaning rules for each feed, shared by the cleaning jobs and their audits."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from rxmart.functions.text import (
    ColumnOrName,
    clean_code,
    clean_name,
    clean_number_id,
    clean_text,
    clean_zip,
    sentinel_to_null,
)
from rxmart.operators.aggregation import dedupe_by_key
from rxmart.operators.projection import (
    conform_columns,
    filter_allowed_values,
    require_columns,
    drop_null_rows,
)
from rxmart.sources import feeds

# Sales hierarchy levels from leaf to root, mapped to their column prefixes.
GEO_LEVELS = {
    "TERR": "territory",
    "DIST": "district",
    "REGN": "region",
    "NATION": "nation",
}


@dataclass(frozen=True)
class CleaningRules:
    """Validation, cleaning and deduplication rules for one feed.

    ``columns`` maps each output column to its cleaning function and source column. ``required``
    and ``allowed`` define not-null and allowed-value checks on raw values, keyed by rejection
    reason. ``key`` lists the output columns to deduplicate on.
    """

    feed: feeds.Feed
    columns: Mapping[str, tuple[Callable[[str], Column], str]]
    required: Mapping[str, tuple[str, ...]]
    allowed: Mapping[str, tuple[str, tuple[str, ...]]] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    @property
    def attributes(self) -> list[str]:
        """The non-key output columns, in the sort order used for deduplication."""
        return [name for name in self.columns if name not in self.key]

    def expressions(self) -> dict[str, Column]:
        """Return the expression that derives each output column from the raw feed."""
        return {
            name: clean_fn(source) for name, (clean_fn, source) in self.columns.items()
        }

    def rejection(self) -> Column:
        """Return a column with each raw row's first rejection reason, or null for valid rows."""
        reasons = [
            when(col(name).isNull(), reason)
            for reason, names in self.required.items()
            for name in names
        ]
        for reason, (name, values) in self.allowed.items():
            reasons.append(when(col(name).isin(*values), None).otherwise(reason))
        return coalesce(*reasons)

    def accepted(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that pass the data quality checks."""
        df = require_columns(raw, self.feed.columns, self.feed.name)
        df = drop_null_rows(
            df, [name for names in self.required.values() for name in names]
        )
        for name, values in self.allowed.values():
            df = filter_allowed_values(df, name, values)
        return df

    def cleaned(self, raw: DataFrame) -> DataFrame:
        """Validate and clean the raw rows without deduplicating."""
        return conform_columns(self.accepted(raw), self.expressions())

    def conformed(self, raw: DataFrame) -> DataFrame:
        """Validate and clean the raw rows, then deduplicate by key."""
        return dedupe_by_key(self.cleaned(raw), self.key)


def _clean_parent(column: ColumnOrName) -> Column:
    return clean_code(sentinel_to_null(column))


GEOGRAPHY = CleaningRules(
    feeds.GEOGRAPHY,
    columns={
        "geo_code": (clean_code, "geo_code"),
        "geo_level": (clean_code, "geo_level"),
        "geo_name": (clean_text, "geo_name"),
        "parent_geo_code": (_clean_parent, "parent_id"),
    },
    required={"null_key": ("geo_code",)},
    allowed={"bad_level": ("geo_level", tuple(GEO_LEVELS))},
)
MARKETS = CleaningRules(
    feeds.MARKETS,
    columns={
        "market_code": (clean_code, "mkt_cd"),
        "market_name": (clean_code, "mkt_nm"),
    },
    required={"null_key": ("mkt_cd",), "null_name": ("mkt_nm",)},
    key=("market_code",),
)
PRESCRIBERS = CleaningRules(
    feeds.PRESCRIBERS,
    columns={
        "prescriber_id": (clean_code, "prescriber_id"),
        "first_name": (clean_name, "first_name"),
        "last_name": (clean_name, "last_name"),
        "preferred_name": (clean_name, "preffered_name"),
        "specialty": (clean_code, "person_specialty"),
    },
    required={"null_key": ("prescriber_id",)},
    key=("prescriber_id",),
)
ADDRESSES = CleaningRules(
    feeds.ADDRESSES,
    columns={
        "prescriber_id": (clean_code, "person_code"),
        "address_1": (clean_text, "address_1"),
        "address_2": (clean_text, "address_2"),
        "city": (clean_name, "city"),
        "state": (clean_code, "state"),
        "zip_code": (clean_zip, "zip_code"),
    },
    required={"null_key": ("person_code",), "null_zip": ("zip_code",)},
    key=("prescriber_id",),
)
ZIP_TERRITORIES = CleaningRules(
    feeds.ZIP_TERRITORIES,
    columns={
        "zip_code": (clean_zip, "zip_code"),
        "territory_code": (clean_code, "territory_id"),
    },
    required={"null_key": ("zip_code", "territory_id")},
    key=("zip_code", "territory_code"),
)
PRODUCTS = CleaningRules(
    feeds.PRODUCTS,
    columns={
        "market_code": (clean_code, "market_cd"),
        "prd_pack_id": (clean_number_id, "prd_pack_id"),
        "product_name": (clean_text, "product_name"),
        "strength": (clean_text, "strength"),
        "brand_id": (clean_number_id, "brand_id"),
        "brand_name": (clean_code, "brand_name"),
        "prod_mnf": (clean_code, "prod_mnf"),
    },
    required={"null_key": ("prd_pack_id",)},
    key=("prd_pack_id",),
)
SALES = CleaningRules(
    feeds.SALES,
    columns={
        "prescriber_id": (clean_code, "psbr_id"),
        "product_id": (clean_number_id, "prod_id"),
    },
    required={"null_key": ("psbr_id", "prod_id")},
)
ALL_RULES = (
    GEOGRAPHY,
    MARKETS,
    PRESCRIBERS,
    ADDRESSES,
    ZIP_TERRITORIES,
    PRODUCTS,
    SALES,
)
