"""Synthetic text and small DataFrame helpers for the text operator tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "a anchor band component content count epoch hash host item label n_removed n_words node part"
    " partners path place position print queue removed row rule score shard size target verdict"
    " version weight words"
).split()


def table(spark, schema: str, rows):
    """Create a DataFrame with up to three partitions from tuples, which may contain lists."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    data = pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(pa.array(rows, row_type))]
    )
    return spark.createDataFrame(data, schema).coalesce(3)


def with_clashing_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    return df.withColumns(
        {name: lit("x") for name in CLASHING_NAMES if name not in df.columns}
    )


def words(count: int, seed) -> list[str]:
    """Generate random tokens from a vocabulary large enough to avoid chance n-gram repeats."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(count)]


def prose(count: int, seed) -> str:
    """Generate a string of space-separated random tokens."""
    return " ".join(words(count, seed))


def make_near_duplicate(
    base_tokens: list[str], num_edits: int, rng: random.Random
) -> str:
    """Return a near-duplicate text with random token substitutions, insertions and deletions."""
    tokens = list(base_tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        inserted = [f"e{rng.randrange(4)}"] * rng.randrange(2)
        tokens[pos : pos + rng.randrange(2)] = inserted
    return " ".join(tokens)
