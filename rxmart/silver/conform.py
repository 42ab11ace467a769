"""Transform raw feeds into conformed silver tables.

Deduplication keeps one whole row per key: the first when sorted by the cleaned non-key columns,
ascending with nulls last. The result is independent of input order, so reruns are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxmart.functions.measures import cast_measure
from rxmart.functions.periods import MONTHS
from rxmart.operators.hierarchy import flatten_hierarchy
from rxmart.operators.joins import lookup
from rxmart.operators.projection import conform_columns, filter_allowed_values
from rxmart.operators.reshape import union_by_name, unpivot_periods
from rxmart.operators.skew import is_scan_underparallelized
from rxmart.silver import rules
from rxmart.sources.feeds import MEASURE_TYPES, MONTH_COLUMN_TYPES, month_column

SALES_KEYS = ("prescriber_id", "product_id")
CELL_KEYS = (*SALES_KEYS, "month_num")

# Maps each measure to its column name in the monthly table.
MONTHLY_COLUMNS = {
    "nrx_unit": "n_rx_unit",
    "nrx_vol": "n_rx_vol",
    "nrx_dollar": "n_rx_dollar",
    "rrx_unit": "r_rx_unit",
    "rrx_vol": "r_rx_vol",
    "rrx_dollar": "r_rx_dollar",
    "trx_unit": "t_rx_unit",
    "trx_vol": "t_rx_vol",
    "trx_dollar": "t_rx_dollar",
}


def conform_geography(raw: DataFrame) -> DataFrame:
    """Validate and clean hierarchy nodes, preserving duplicates and extra feed columns.

    The level is validated before cleaning, so rows with a padded or lowercase level are dropped.
    """
    valid_df = rules.GEOGRAPHY.accepted(raw)
    return conform_columns(
        valid_df, rules.GEOGRAPHY.expressions(), keep_rest=True, drop=["parent_id"]
    )


def resolve_geography(geography: DataFrame) -> DataFrame:
    """Resolve each territory's district, region and nation, stopping at a missing parent."""
    nodes = geography.selectExpr(
        "geo_code AS code",
        "geo_name AS name",
        "geo_level AS level",
        "parent_geo_code AS parent",
    )
    return flatten_hierarchy(nodes, rules.GEO_LEVELS)


def conform_markets(raw: DataFrame) -> DataFrame:
    """Clean markets and deduplicate by code, excluding rows with a null name."""
    return rules.MARKETS.conformed(raw)


def conform_prescribers(raw: DataFrame) -> DataFrame:
    """Clean profiles, capitalize names and deduplicate by prescriber."""
    return rules.PRESCRIBERS.conformed(raw)


def conform_addresses(raw: DataFrame) -> DataFrame:
    """Clean addresses and deduplicate by prescriber, excluding rows with a null ZIP code."""
    return rules.ADDRESSES.conformed(raw)


def conform_zip_territories(raw: DataFrame) -> DataFrame:
    """Return distinct ZIP-to-territory mappings. A ZIP code may map to multiple territories."""
    return rules.ZIP_TERRITORIES.conformed(raw)


def conform_products(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Clean products, deduplicate by pack and left join the market name."""
    return lookup(rules.PRODUCTS.conformed(raw), markets, "market_code")


def conform_wide_sales(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Normalize the keys and cast the 108 measure columns, keeping the wide format.

    With ``lenient``, non-numeric or overflowing values become null instead of failing the job.
    """
    valid_df = rules.SALES.accepted(raw)
    source_types = {name.lower(): dtype for name, dtype in raw.dtypes}
    casts = {
        name: cast_measure(name, dtype, lenient)
        for name, dtype in MONTH_COLUMN_TYPES.items()
        if source_types[name] != dtype
    }
    typed_df = valid_df.withColumns({**rules.SALES.expressions(), **casts})
    return typed_df.selectExpr(*SALES_KEYS, *MONTH_COLUMN_TYPES)


def is_monthly(sales: DataFrame) -> bool:
    """Return whether conformed sales are in monthly (long) format rather than wide format."""
    return "month_num" in sales.columns


def select_measures(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the key columns and given measures, preserving the monthly or wide format."""
    if is_monthly(sales):
        return sales.select(*CELL_KEYS, *[MONTHLY_COLUMNS[name] for name in measures])
    measure_cols = [month_column(month, name) for month in MONTHS for name in measures]
    return sales.selectExpr(*SALES_KEYS, *measure_cols)


def to_monthly(
    sales: DataFrame,
    measures: Sequence[str] = tuple(MEASURE_TYPES),
    carry: Sequence[str] = (),
    months: Sequence[int] = MONTHS,
) -> DataFrame:
    """Convert conformed sales to monthly format, passing through the joined ``carry`` columns.

    Only the requested measures and months are read.
    """
    id_cols = [*SALES_KEYS, *carry]
    measure_cols = [MONTHLY_COLUMNS[name] for name in measures]
    if is_monthly(sales):
        return filter_allowed_values(sales, "month_num", months).select(
            *id_cols, "month_num", *measure_cols
        )
    periods = {
        month: [month_column(month, name) for name in measures] for month in months
    }
    return unpivot_periods(sales, id_cols, periods, measure_cols, "month_num")


def conform_sales(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Unpivot each raw sales row with non-null keys into twelve monthly rows.

    Measure values are passed through. Months with no sales and duplicate rows are preserved, and
    total prescriptions (TRx) are never derived from new (NRx) and refill (RRx) prescriptions.
    """
    return to_monthly(conform_wide_sales(raw, lenient))


def conform_stored_sales(raw: DataFrame) -> DataFrame:
    """Apply ``conform_sales`` to a Parquet table.

    If the table has too few row groups to use all cores, parallelize by column instead: each
    task unpivots two months. Every measure is still read only once.
    """
    if not is_scan_underparallelized(raw):
        return conform_sales(raw)
    wide_df = conform_wide_sales(raw)
    return union_by_name(
        to_monthly(wide_df, months=pair) for pair in zip(MONTHS[::2], MONTHS[1::2])
    )
