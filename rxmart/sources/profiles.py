"""Prescriber profiles delivered as JSON, flattened to one row per address.

Values are preserved as delivered. Missing fields are null and unknown fields are ignored. Input
that is not a complete profile produces one row flagged ``malformed``, so nothing is silently
dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    when,
)

from rxmart.operators.joins import join_skewed
from rxmart.operators.projection import with_column_evaluated_once
from rxmart.scratch import stage
from rxmart.sources.database import Database
from rxmart.sources.json_lists import split_json_arrays
from rxmart.sources.landed import read_lines, read_texts

LINES_TABLE = "bs_profile_lines"
DOCUMENTS_TABLE = "bs_profile_documents"

PROFILE_TYPE = (
    "struct<prescriber_id: string, name: struct<first: string, last: string>, specialty: string, "
    "addresses: array<struct<city: string, state: string, zip_code: string>>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def scan_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read JSON Lines, or one JSON document per file, with schema inference."""
    return spark.read.json(path, multiLine=multiline)


def _parse_profiles(df: DataFrame, may_be_list: bool) -> DataFrame:
    """Parse each ``text``, a single profile or an array, into ``profiles``; null if malformed."""
    text = col("text")
    is_array = text.rlike(r"\A\s*\[") & lit(may_be_list)
    # The parser stops after the first value and ignores trailing content. Inside this envelope,
    # trailing content either fails the parse or displaces the sentinel. The sentinel is random,
    # so the input can't forge the end of the envelope.
    sentinel = f"s{uuid.uuid4().hex}"
    array_json = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    envelope = concat(
        lit(f'{{"{sentinel}": ['),
        array_json,
        lit(f', [{{"specialty": "{sentinel}"}}]]}}'),
    )
    schema = f"{sentinel} array<array<{PROFILE_TYPE}>>, unparsed string"
    parsed = with_column_evaluated_once(
        df, "json", from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )

    arrays = col("json")[sentinel]
    profiles = get(arrays, 0)
    is_valid = (
        col("json.unparsed").isNull()
        & (get(get(arrays, 1), 0)["specialty"] == sentinel)
        & (is_array | (size(profiles) == 1))
        & forall(profiles, isnotnull)
    )
    return parsed.withColumn("profiles", when(is_valid, profiles)).drop("text", "json")


def _explode_addresses(parsed: DataFrame) -> DataFrame:
    profiles = parsed.selectExpr(
        "file_name", "explode(coalesce(profiles, array(null))) AS profile"
    )
    exploded = profiles.selectExpr(
        "*", "posexplode_outer(profile.addresses) AS (place, address)"
    )
    return exploded.selectExpr(
        "file_name",
        "profile is null AS malformed",
        "profile.prescriber_id",
        "profile.name.first AS first_name",
        "profile.name.last AS last_name",
        "profile.specialty",
        "place + 1 AS address_no",
        "address.*",
    )


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse and flatten one profile per line, skipping blank lines."""
    records = lines.selectExpr("file_name", "line_text AS text").where(
        col("text").rlike(r"\S")
    )
    return _explode_addresses(_parse_profiles(records, may_be_list=False))


def parse_profile_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents holding a profile or an array. A malformed document is rejected in full."""
    return _explode_addresses(_parse_profiles(documents, may_be_list=True))


def parse_long_profile_documents(lines: DataFrame) -> DataFrame:
    """Like ``parse_profile_documents``, but takes the lines of arrays too large for one task."""
    chunks = _parse_profiles(split_json_arrays(lines), may_be_list=True).selectExpr(
        "file_name", "slice(profiles, 1, size(profiles) - int(has_filler)) AS profiles"
    )
    chunks = stage(chunks, "profiles")
    malformed = chunks.where("profiles is null").distinct()
    valid = join_skewed(
        chunks, malformed.select("file_name"), ["file_name"], "left_anti"
    )
    return _explode_addresses(valid.union(malformed))


def load_profile_lines(landing_dir: str, database: Database) -> DataFrame:
    """Load the profiles from all landed ``.jsonl`` files into a table."""
    profiles = parse_profile_lines(read_lines(database.spark, landing_dir, "*.jsonl"))
    return database.store(
        profiles, LINES_TABLE, "Prescriber profiles delivered one per line"
    )


def load_profile_documents(
    landing_dir: str, database: Database, whole_file_bytes: int = 16 << 20
) -> DataFrame:
    """Load the profiles from all landed ``.json`` files into a table.

    Files of up to ``whole_file_bytes`` are parsed whole; larger files are split across tasks.
    """
    spark = database.spark
    profiles = parse_profile_documents(
        read_texts(spark, landing_dir, "*.json", whole_file_bytes)
    )
    large_file_lines = read_lines(
        spark, landing_dir, "*.json", larger_than=whole_file_bytes
    )
    if not large_file_lines.isEmpty():
        profiles = profiles.union(parse_long_profile_documents(large_file_lines))
    return database.store(
        profiles, DOCUMENTS_TABLE, "Prescriber profiles delivered as whole documents"
    )
