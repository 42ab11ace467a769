"""Load raw sales files against the declared schema and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from rxmart.functions.measures import row_sum_sql
from rxmart.functions.periods import MONTHS
from rxmart.functions.text import clean_code
from rxmart.operators.reshape import union_by_name
from rxmart.sources.database import Database
from rxmart.sources.deliveries import read_records
from rxmart.sources.feeds import MONTH_COLUMN_TYPES, SALES, month_column
from rxmart.sources.landed import read_lines

ACCEPTED_TABLE = "bs_sales_deliveries"
QUARANTINE_TABLE = "quarantine_sales_deliveries"

_INTEGER_COLUMNS = [
    name for name, dtype in MONTH_COLUMN_TYPES.items() if dtype == "int"
]
_ID_COLUMNS = ("prescriber_id", "product_id")


def validate_sales_records(lines_df: DataFrame) -> DataFrame:
    """Normalize IDs, cast measures to double and set ``status`` to the first failed check.

    ``missing_column``: the source file lacks one of the 110 columns.
    ``field_count``: the record's field count differs from the header's.
    ``bad_key``: an ID is missing, or the product ID is not a 64-bit integer.
    ``bad_number``: a measure is not a finite decimal number, or a unit or volume overflows a 32-bit
    integer after truncation.
    ``ok``: all checks passed.
    """
    measure_cols = ", ".join(MONTH_COLUMN_TYPES)
    int_cols = ", ".join(_INTEGER_COLUMNS)
    prod_id = col("prod_id")
    derived_cols = {
        "prescriber_id": clean_code("psbr_id"),
        "product_id": when(
            prod_id.rlike(r"\A *[+-]?[0-9]+ *\z"), prod_id.try_cast("bigint")
        ),
        # The cast alone would also accept non-decimal notations such as 1d and 0x1p3.
        "is_decimal": expr(f"concat_ws('', {measure_cols})").rlike(
            r"\A[-+.0-9eE ]*+\z"
        ),
    }
    # Non-numeric text becomes NaN, which Spark orders above all numbers, including infinity.
    cast_exprs = [
        f"if({name} is null, null, coalesce(try_cast({name} as double), double('NaN'))) AS {name}"
        for name in MONTH_COLUMN_TYPES
    ]
    parsed_df = read_records(lines_df, list(SALES.columns)).withColumns(derived_cols)
    parsed_df = parsed_df.selectExpr(
        "file_name",
        "line_text",
        "has_all_columns",
        "fits_header",
        *derived_cols,
        *cast_exprs,
    )
    has_bad_number = expr(
        f"not is_decimal or greatest({int_cols}) >= {2**31} or least({int_cols}) <= {-(2**31) - 1}"
        f" or greatest({measure_cols}) >= double('inf') or least({measure_cols}) = double('-inf')"
    )
    status = (
        when(~col("has_all_columns"), "missing_column")
        .when(~col("fits_header"), "field_count")
        .when(col("prescriber_id").isNull() | col("product_id").isNull(), "bad_key")
        .when(has_bad_number, "bad_number")
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", status).drop(
        "has_all_columns", "fits_header", "is_decimal"
    )


def load_sales_deliveries(landing_dir: str, database: Database) -> DataFrame:
    """Store valid records as typed rows and quarantine invalid ones as raw lines, in one write.

    Return the file name, status and IDs of every record, with annual TRx totals for accepted ones.
    """
    validated_df = validate_sales_records(
        read_lines(database.spark, landing_dir, "sales_*.txt")
    )
    cast_exprs = [
        f"if(status = 'ok', {dtype}({name}), null) AS {name}"
        for name, dtype in MONTH_COLUMN_TYPES.items()
    ]
    routed_df = validated_df.selectExpr(
        "file_name",
        "status",
        *_ID_COLUMNS,
        *cast_exprs,
        "if(status = 'ok', null, line_text) AS line_text",
        f"if(status = 'ok', '{ACCEPTED_TABLE}', '{QUARANTINE_TABLE}') AS target",
    )
    accepted_df, quarantined_df = database.store_split(
        routed_df,
        "target",
        {
            ACCEPTED_TABLE: (
                ["file_name", *_ID_COLUMNS, *MONTH_COLUMN_TYPES],
                "Delivered sales records that fit the declared schema",
            ),
            QUARANTINE_TABLE: (
                ["file_name", "status", *_ID_COLUMNS, "line_text"],
                "Delivered sales lines that break the declared schema",
            ),
        },
    )

    total_exprs = [
        f"{row_sum_sql([month_column(month, measure) for month in MONTHS])} AS {measure}"
        for measure in ("trx_unit", "trx_vol", "trx_dollar")
    ]
    summary_df = accepted_df.selectExpr(
        "file_name", "'ok' AS status", *_ID_COLUMNS, *total_exprs
    )
    return union_by_name(
        [summary_df, quarantined_df.drop("line_text")], fill_missing=True
    )
