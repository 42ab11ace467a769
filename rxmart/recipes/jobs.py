"""Example jobs that demonstrate each library operator and function on a Parquet extract."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rxmart.functions import text
from rxmart.functions.measures import cast_measure, percent_of
from rxmart.functions.periods import BY_MONTH, MONTHS, quarter_label
from rxmart.operators import aggregation, joins, projection, ranking, reshape
from rxmart.operators.hierarchy import flatten_hierarchy
from rxmart.operators.profile import profile_table
from rxmart.silver import tables
from rxmart.silver.conform import SALES_KEYS
from rxmart.silver.extract import Extract
from rxmart.silver.routes import align_territories, zip_totals
from rxmart.silver.totals import sum_sales, yearly
from rxmart.sources import feeds
from rxmart.sources.database import Database

_UNITS = yearly("trx_unit")


def stored_pack_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly units per pack to a table with a table comment."""
    units = sum_sales(Extract(spark, data_dir).sales, ["product_id"], _UNITS)
    return Database.scratch(spark).store(
        units, "pack_units", "Yearly TRx units per pack"
    )


def stored_prescribers_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conformed prescriber table and query it with SQL by its qualified name."""
    database = Database.scratch(spark)
    tables.PRESCRIBERS.store(
        Extract(spark, data_dir).raw(feeds.PRESCRIBERS), database=database
    )
    return spark.sql(f"SELECT * FROM {database.qualified(tables.PRESCRIBERS.name)}")


def address_changes_with_clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw IDs in the address change log with normalized IDs, keeping all other columns."""
    changes = Extract(spark, data_dir).raw(feeds.ADDRESS_CHANGES)
    mapping = {"prescriber_id": text.clean_code("person_code")}
    return projection.conform_columns(
        changes, mapping, keep_rest=True, drop=["person_code"]
    )


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriber profiles with a non-null first name, last name and specialty."""
    profiles = Extract(spark, data_dir).prescribers
    return projection.drop_null_rows(profiles, ["first_name", "last_name", "specialty"])


def restatements_of_real_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements with a valid month number (1-12)."""
    restatements = Extract(spark, data_dir).raw(feeds.RESTATEMENTS)
    return projection.filter_allowed_values(restatements, "month_num", MONTHS)


def address_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete records from the address change log."""
    changes = Extract(spark, data_dir).raw(feeds.ADDRESS_CHANGES)
    return projection.filter_equals(changes, "is_delete", True)


def prescriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join prescriber profiles to their addresses."""
    extract = Extract(spark, data_dir)
    return joins.lookup(extract.prescribers, extract.addresses, "prescriber_id")


def named_pack_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yearly units per pack with product master attributes."""
    extract = Extract(spark, data_dir)
    units = sum_sales(extract.sales, ["product_id"], _UNITS)
    return joins.lookup_mapped(units, extract.packs, "product_id", "prd_pack_id")


def restatements_beside_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restatements per pack and month, and join the matching units from the sales feed."""
    extract = Extract(spark, data_dir)
    restatements = extract.raw(feeds.RESTATEMENTS).withColumn(
        "product_id", text.clean_id("prod_id")
    )
    keys = ["product_id", "month_num"]
    monthly_units = sum_sales(extract.sales, ["product_id"], _UNITS, BY_MONTH)
    return joins.lookup(aggregation.row_count(restatements, keys), monthly_units, keys)


def specialist_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly units and profile of each prescriber with a non-null specialty."""
    extract = Extract(spark, data_dir)
    units = sum_sales(extract.sales, ["prescriber_id"], _UNITS)
    return joins.lookup_required(
        units, extract.prescribers, "prescriber_id", "specialty"
    )


def routed_zip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly units per ZIP code, with one row per territory alignment."""
    extract = Extract(spark, data_dir)
    units = zip_totals(extract.sales, extract.addresses, _UNITS)
    aligned_df = align_territories(units, extract.zip_territories, extract.territories)
    return aligned_df.select("zip_code", "territory_code", "district_code", "trx_unit")


def district_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the region and nation of each district, including districts with no territories."""
    nodes = Extract(spark, data_dir).geography.selectExpr(
        "geo_code AS code",
        "geo_name AS name",
        "geo_level AS level",
        "parent_geo_code AS parent",
    )
    return flatten_hierarchy(
        nodes, {"DIST": "district", "REGN": "region", "NATION": "nation"}
    )


def logged_figures_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TRx units and volumes in the restatement log by restated month."""
    restatements = Extract(spark, data_dir).raw(feeds.RESTATEMENTS)
    return aggregation.sum_by(restatements, ["month_num"], ["trx_unit", "trx_vol"])


def city_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of the prescribers in its state."""
    addresses = Extract(spark, data_dir).addresses
    city_counts = aggregation.row_count(addresses, ["state", "city"], "in_city")
    return aggregation.share_of_group(
        city_counts, ["state"], {"in_city": ("in_state", "share_pct")}
    )


def first_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest address change for each raw (unnormalized) prescriber ID."""
    changes = Extract(spark, data_dir).raw(feeds.ADDRESS_CHANGES)
    return aggregation.dedupe_by_key(
        changes, ["person_code"], order=["changed_at", "change_id"]
    )


def restatements_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the restatement log."""
    return aggregation.distinct_rows(Extract(spark, data_dir).raw(feeds.RESTATEMENTS))


def raw_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the raw product table."""
    return aggregation.row_count(Extract(spark, data_dir).raw(feeds.PRODUCTS))


def top_writers_per_pack(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` prescribers of each pack by yearly units."""
    units = sum_sales(Extract(spark, data_dir).sales, SALES_KEYS, _UNITS)
    sort_cols = [desc("trx_unit"), "prescriber_id"]
    return ranking.top_n_per_group(units, ["product_id"], sort_cols, n, "rank_in_pack")


def prescribers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort prescriber profiles by last name, then first name."""
    profiles = Extract(spark, data_dir).prescribers
    return ranking.sort_rows(profiles, ["last_name", "first_name", "prescriber_id"])


def largest_prescribers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` prescribers by yearly units."""
    units = sum_sales(Extract(spark, data_dir).sales, ["prescriber_id"], _UNITS)
    return ranking.top_k(units, [desc("trx_unit"), "prescriber_id"], k)


def all_delivered_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the address feed with its change log, filling missing columns with nulls."""
    extract = Extract(spark, data_dir)
    sources = [extract.raw(feeds.ADDRESSES), extract.raw(feeds.ADDRESS_CHANGES)]
    return reshape.union_by_name(sources, fill_missing=True)


def raw_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the new and refill units of every raw sales row, including rows with null keys."""
    measures = ["nrx_unit", "rrx_unit"]
    periods = {
        month: [feeds.month_column(month, name) for name in measures]
        for month in MONTHS
    }
    raw = Extract(spark, data_dir).raw(feeds.SALES)
    return reshape.unpivot_periods(
        raw, ["psbr_id", "prod_id"], periods, measures, "month_num"
    )


def _count_raw_variants(
    raw: DataFrame, column: str, clean_fn: Callable[[str], Column]
) -> DataFrame:
    """Return each distinct raw value of a column with its row count and cleaned value."""
    value_counts = aggregation.row_count(
        raw.select(col(column).alias("raw_value")), ["raw_value"]
    )
    return value_counts.withColumn("clean_value", clean_fn("raw_value"))


def street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw street address to its trimmed value."""
    return _count_raw_variants(
        Extract(spark, data_dir).raw(feeds.ADDRESSES), "address_1", text.clean_text
    )


def specialty_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw specialty to its normalized code."""
    raw = Extract(spark, data_dir).raw(feeds.PRESCRIBERS)
    return _count_raw_variants(raw, "person_specialty", text.clean_code)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw city to its normalized name."""
    return _count_raw_variants(
        Extract(spark, data_dir).raw(feeds.ADDRESSES), "city", text.clean_name
    )


def zip_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ZIP code to its value padded or truncated to five characters."""
    return _count_raw_variants(
        Extract(spark, data_dir).raw(feeds.ADDRESSES), "zip_code", text.clean_zip
    )


def pack_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw pack ID in the sales feed to its normalized string key."""
    return _count_raw_variants(
        Extract(spark, data_dir).raw(feeds.SALES), "prod_id", text.clean_id
    )


def parent_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw parent codes are treated as null sentinels and which are preserved."""
    raw = Extract(spark, data_dir).raw(feeds.GEOGRAPHY)
    return _count_raw_variants(raw, "parent_id", text.sentinel_to_null)


def zips_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw ZIP codes to integers, as in the ZIP mapping feed. Invalid values become null."""
    raw = Extract(spark, data_dir).raw(feeds.ADDRESSES)
    return _count_raw_variants(
        raw, "zip_code", lambda column: cast_measure(column, "int", lenient=True)
    )


def restatements_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restatements per restated quarter, grouping invalid months under null."""
    restatements = Extract(spark, data_dir).raw(feeds.RESTATEMENTS)
    with_quarter = restatements.withColumn("quarter", quarter_label("month_num"))
    return aggregation.row_count(with_quarter, ["quarter"])


def new_share_per_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new prescription (NRx) units as a rounded percentage of each pack's TRx units."""
    totals = yearly("nrx_unit", "trx_unit")
    units = sum_sales(Extract(spark, data_dir).sales, ["product_id"], totals)
    return units.withColumn("new_pct", percent_of(*totals))


def raw_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the 110 columns of the raw sales table."""
    profile = profile_table(Extract(spark, data_dir).raw(feeds.SALES))
    return profile.select("column_name", "row_count", "null_count")
