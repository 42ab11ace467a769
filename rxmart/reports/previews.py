"""Previews of the geography tables. Remaining columns break ties, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxmart.operators.ranking import top_k
from rxmart.silver import tables
from rxmart.sources.database import Database


def preview(database: Database, table: str, sort_col: str, k: int) -> DataFrame:
    """Return a table's first ``k`` rows, sorted by ``sort_col`` and then the remaining columns."""
    df = database.read(table)
    return top_k(df, [sort_col, *df.drop(sort_col).columns], k)


def preview_geography(database: Database, k: int = 10) -> DataFrame:
    """Return the first ``k`` nodes, sorted lexicographically by level: DIST, NATION, REGN, TERR."""
    return preview(database, tables.GEOGRAPHY.name, "geo_level", k)


def preview_territories(database: Database, k: int = 20) -> DataFrame:
    """Return the first ``k`` resolved territories, sorted lexicographically by code."""
    return preview(database, tables.TERRITORIES.name, "territory_code", k)
