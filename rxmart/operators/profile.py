"""Column-level table profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType

from rxmart.functions.measures import sum_dollars_sql
from rxmart.functions.text import quote_name, quote_text


def _char_count(column: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return f"coalesce(sum(length({column})), 0)"
    return "bigint(null)"


def _value_sum(column: str, dtype: DataType) -> str:
    if isinstance(dtype, DoubleType):
        return f"double({sum_dollars_sql(column)})"
    return (
        f"double(sum({column}))" if isinstance(dtype, NumericType) else "double(null)"
    )


def _max_text(column: str, dtype: DataType) -> str:
    return f"max({column})" if isinstance(dtype, StringType) else "string(null)"


_STATISTIC_BUILDERS = {
    "char_count": _char_count,
    "value_sum": _value_sum,
    "max_text": _max_text,
}


def profile_table(df: DataFrame, statistics: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its position, name, type, row count and null count.

    ``statistics`` can add ``char_count`` (total length) and ``max_text`` (maximum value) for string
    columns, and ``value_sum`` (to four decimal places) for numeric columns. The table is scanned
    once, and an empty table still produces a row for every column.
    """
    structs = []
    for position, field in enumerate(df.schema, start=1):
        column = quote_name(field.name)
        exprs = {
            "column_no": str(position),
            "column_name": quote_text(field.name),
            "data_type": quote_text(field.dataType.simpleString()),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            **{
                name: _STATISTIC_BUILDERS[name](column, field.dataType)
                for name in statistics
            },
        }
        structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"
        )
    return df.selectExpr(f"array({', '.join(structs)}) AS entries").selectExpr(
        "inline(entries)"
    )
