"""The five gold-layer aggregations, computed from full-year total prescriptions (TRx).

Each drops a different set of unmatched sales, so their grand totals differ;
``rxmart.quality.reconciliation`` accounts for that. ``sales`` may be in wide or monthly layout.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from rxmart.functions.measures import dollars_to_double
from rxmart.functions.periods import BY_QUARTER
from rxmart.operators.aggregation import share_of_group, sum_by
from rxmart.operators.joins import lookup, lookup_mapped, lookup_required
from rxmart.operators.projection import drop_null_rows
from rxmart.operators.ranking import top_k, top_n_per_group
from rxmart.silver.routes import align_territories, prescriber_zips
from rxmart.silver.totals import (
    Total,
    packs,
    sum_sales,
    sum_sales_across_prescribers,
    join_pack_attributes,
    yearly,
)

TRX = ("trx_unit", "trx_vol", "trx_dollar")
PACK_TOTALS = yearly(*TRX, prefix="product_")
PRESCRIBER_TOTALS = yearly("trx_dollar", "trx_unit", prefix="total_")
GROUP_TOTALS = yearly(*TRX, prefix="total_")
TREND_KEYS = ("brand_name", "quarter", "prod_mnf")

_MARKET_COLUMNS = ("market_code", "market_name")
_PROFILE_COLUMNS = ("first_name", "last_name", "preferred_name", "specialty")


def market_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each sold pack's totals, its market's totals, and its percentage market share.

    ``market_share_pct`` is the share of units. A pack that is unknown, or whose market has no
    name, keeps its own totals and gets null market totals and shares.
    """
    return market_share_of_totals(pack_totals(sales), products)


def pack_totals(sales: DataFrame) -> DataFrame:
    """Sum yearly units, volume and exact dollars per pack."""
    return sum_sales(sales, ["product_id"], PACK_TOTALS)


def market_share_of_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``market_share`` from the output of ``pack_totals``."""
    enriched = lookup_mapped(totals, products, "product_id", "prd_pack_id").select(
        *_MARKET_COLUMNS, "product_id", "product_name", "prod_mnf", *PACK_TOTALS
    )
    shares = {
        "product_trx_unit": ("market_trx_unit", "market_share_pct"),
        "product_trx_vol": ("market_trx_vol", "market_share_vol"),
        "product_trx_dollar": ("market_trx_dollar", "market_share_dollar"),
    }
    return dollars_to_double(share_of_group(enriched, _MARKET_COLUMNS, shares))


def brand_quarter_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum TRx per brand name, quarter and manufacturer, excluding packs without a brand."""
    return dollars_to_double(brand_quarter_totals(sales, products, yearly(*TRX)))


def brand_quarter_totals(
    sales: DataFrame, products: DataFrame, totals: Mapping[str, Total]
) -> DataFrame:
    """Aggregate the given ``totals`` at the grain of ``brand_quarter_trend``."""
    per_pack = sum_sales(sales, ["product_id"], totals, BY_QUARTER)
    brands = packs(products, "brand_name", "prod_mnf")
    return sum_by(
        lookup_required(per_pack, brands, "product_id", "brand_name"),
        TREND_KEYS,
        totals,
    )


def sales_by_specialty(
    sales: DataFrame, prescribers: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum TRx per pack and specialty, excluding sales without a specialty or a product name."""
    specialties = drop_null_rows(
        prescribers.select("prescriber_id", "specialty"), ["specialty"]
    )
    totals = sum_sales_across_prescribers(
        sales, specialties, ["product_id", "specialty"], GROUP_TOTALS
    )
    pack_attributes = packs(
        products, *_MARKET_COLUMNS, "brand_name", "prod_mnf", "product_name"
    )
    enriched = lookup_required(
        totals, pack_attributes, "product_id", "product_name"
    ).select(
        *_MARKET_COLUMNS,
        "brand_name",
        "prod_mnf",
        "product_id",
        "product_name",
        "specialty",
        *GROUP_TOTALS,
    )
    return dollars_to_double(enriched)


def district_sales(
    sales: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Sum TRx per district and manufacturer.

    The territory join can fan out: a sale counts in full for each mapping to a district, even if
    several lead to the same one. Sales of unknown packs are grouped under a null manufacturer.
    """
    per_zip = sum_sales_across_prescribers(
        join_pack_attributes(sales, products, optional=["prod_mnf"]),
        prescriber_zips(addresses),
        ["zip_code", "prod_mnf"],
        GROUP_TOTALS,
    )
    district_territories = drop_null_rows(territories, ["district_code"])
    aligned = align_territories(per_zip, zip_territories, district_territories)
    totals = sum_by(
        aligned, ["district_code", "district_name", "prod_mnf"], GROUP_TOTALS
    )
    return dollars_to_double(totals)


def district_order() -> list[Column | str]:
    """Return the ``district_sales`` sort keys: units descending, then district and manufacturer."""
    return [desc("total_trx_unit"), "district_code", "district_name", "prod_mnf"]


def top_districts(
    sales: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` district-manufacturer pairs by units.

    A district may appear more than once. To rank whole districts, see
    ``rxmart.analytics.districts.district_ranking``.
    """
    totals = district_sales(sales, products, addresses, zip_territories, territories)
    return top_districts_from_totals(totals, k)


def top_districts_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Compute ``top_districts`` from the output of ``district_sales``."""
    return top_k(totals, district_order(), k)


def top_prescribers_by_city(
    sales: DataFrame, prescribers: DataFrame, addresses: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` prescribers by dollars in each city and state, breaking ties by id.

    Prescribers without a city are excluded; those without a profile are still ranked.
    """
    return top_prescribers_from_totals(
        prescriber_totals(sales), prescribers, addresses, n
    )


def prescriber_totals(sales: DataFrame) -> DataFrame:
    """Sum yearly exact dollars and units per prescriber."""
    return sum_sales(sales, ["prescriber_id"], PRESCRIBER_TOTALS)


def top_prescribers_from_totals(
    totals: DataFrame, prescribers: DataFrame, addresses: DataFrame, n: int = 5
) -> DataFrame:
    """Compute ``top_prescribers_by_city`` from the output of ``prescriber_totals``."""
    cities = addresses.select("prescriber_id", "city", "state")
    return rank_in_cities(
        lookup_required(totals, cities, "prescriber_id", "city"), prescribers, n
    )


def rank_in_cities(
    totals_with_city: DataFrame, prescribers: DataFrame, n: int = 5
) -> DataFrame:
    """Rank like ``top_prescribers_from_totals``, given totals that already have city and state."""
    order = [desc("total_trx_dollar"), "prescriber_id"]
    ranked = top_n_per_group(
        totals_with_city, ["city", "state"], order, n, "rank_in_city"
    )
    enriched = lookup(ranked, prescribers, "prescriber_id").select(
        "city",
        "state",
        "prescriber_id",
        *_PROFILE_COLUMNS,
        *PRESCRIBER_TOTALS,
        "rank_in_city",
    )
    return dollars_to_double(enriched)
