"""Definition of a table derived from upstream tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxmart.sources.database import Database


@dataclass(frozen=True)
class Table:
    """A materialized table. ``build`` receives the tables named in ``inputs``, in that order."""

    name: str
    comment: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]

    def store(self, *inputs: DataFrame, database: Database | None = None) -> DataFrame:
        """Build the table from input DataFrames and store it, by default in a scratch database."""
        df = self.build(*inputs)
        database = database or Database.scratch(df.sparkSession)
        return database.store(df, self.name, self.comment)
