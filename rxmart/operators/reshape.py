"""Unions, literal DataFrames and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxmart.functions.text import quote_name


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` sets missing columns to null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def unpivot_periods(
    df: DataFrame,
    id_cols: Sequence[str],
    periods: Mapping[int, Sequence[str]],
    measures: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Unpivot one group of columns per period into one row per period, in a single scan.

    ``periods`` maps each period number to its columns, in the order of ``measures``. A period
    whose values are all null still produces a row. Measures unused downstream are pruned.
    """

    def quote_cols(names: Sequence[str]) -> str:
        return ", ".join(map(quote_name, names))

    period = quote_name(period_col)
    groups = ", ".join(
        f"({quote_cols(cols)}) AS `{number}`" for number, cols in periods.items()
    )
    return df.sparkSession.sql(
        f"SELECT {quote_cols(id_cols)}, CAST({period} AS INT) AS {period}, {quote_cols(measures)} "
        f"FROM {{wide}} UNPIVOT INCLUDE NULLS (({quote_cols(measures)}) FOR {period} IN ({groups}))",
        wide=df,
    )
