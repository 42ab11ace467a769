"""A database of Parquet tables in a Spark catalog."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from threading import RLock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxmart import filesystem
from rxmart.functions.text import quote_name, quote_text
from rxmart.scratch import new_scratch_path
from rxmart.sources import versions
from rxmart.sources.versions import CommitRecord

_VERSION_PROPERTY = "rxmart.version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_table_locks: defaultdict[str, RLock] = defaultdict(RLock)


class UncommittedTableError(LookupError):
    """Raised when a table has no committed version."""


class StagedVersion(NamedTuple):
    """A table's next version, whose ``rows`` are written but not yet visible to readers."""

    table: str
    receipt: CommitRecord
    rows: DataFrame


class Database:
    """Stores each table in its own directory under the database location.

    ``name`` is a schema in the current catalog, or ``catalog.schema``. A table is replaced by
    pointing it at newly written files (see ``rxmart.sources.versions``), so it stays readable
    during a write and after a failed one. Its commit record also lets a later session find it
    without a metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self._identifier = ".".join(map(quote_name, name.split(".")))
        location = location and filesystem.qualify_path(spark, location)
        location_clause = f"LOCATION {quote_text(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._identifier} {location_clause}")
        db_uri = spark.catalog.getDatabase(self._identifier).locationUri
        if not (db_uri or location):
            raise ValueError(
                f"the catalog keeps no folder for {name}, so it needs a location"
            )
        self.location = (
            filesystem.qualify_path(spark, unquote(db_uri)) if db_uri else location
        )
        if location and location != self.location:
            raise ValueError(
                f"the database {name} lies in {self.location}, not in {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database in the session's shared scratch directory."""
        return cls(
            spark, f"rxmart_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
        )

    def qualified(self, table: str) -> str:
        """Return the table's qualified SQL identifier."""
        return f"{self._identifier}.{quote_name(table)}"

    def folder(self, table: str) -> str:
        """Return the directory containing the table's commit records and versions."""
        if not re.fullmatch(r"[A-Za-z]\w*", table):
            raise ValueError(f"{table!r} is not a valid table name")
        return f"{self.location}/{table}"

    def store(
        self,
        df: DataFrame,
        table: str,
        comment: str | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Create or replace a table, and return its stored rows."""
        paths = self._write(df, table, partition_by)
        return self._switch(
            table,
            CommitRecord(dict(df.dtypes), paths, partition_by, comment, notes or {}),
        )

    def draft(
        self, df: DataFrame, table: str, comment: str | None = None
    ) -> StagedVersion:
        """Stage a table's next version so it can be validated before it is published."""
        commit = CommitRecord(dict(df.dtypes), self._write(df, table), comment=comment)
        return StagedVersion(
            table, commit, self.spark.read.schema(df.schema).parquet(commit.folder)
        )

    def publish(self, staged: StagedVersion) -> DataFrame:
        """Replace a table with its staged version without moving any data."""
        return self._switch(staged.table, staged.receipt)

    def store_split(
        self,
        df: DataFrame,
        column: str,
        tables: Mapping[str, tuple[Sequence[str], str]],
    ) -> list[DataFrame]:
        """Replace several tables in one write. ``column`` holds each row's target table name.

        ``tables`` maps these names to their columns and comments.
        """
        root = versions.write_version(df, self.folder(next(iter(tables))), [column])
        results = []
        for table, (columns, comment) in tables.items():
            path = f"{root}/{column}={table}"
            filesystem.make_folder(self.spark, path)
            dtypes = dict(df.selectExpr(*map(quote_name, columns)).dtypes)
            results.append(
                self._switch(table, CommitRecord(dtypes, {"": path}, comment=comment))
            )
        return results

    def declare(self, df: DataFrame, table: str, comment: str | None = None) -> str:
        """Return the path for streaming appends to a table, creating the table if needed."""
        if not self.receipt(table):
            path = versions.new_version_path(self.folder(table))
            filesystem.make_folder(self.spark, path)
            self._switch(
                table, CommitRecord(dict(df.dtypes), {"": path}, comment=comment)
            )
        return self.finished(table).folder

    def replace_partitions(self, df: DataFrame, table: str) -> None:
        """Overwrite the partitions present in ``df`` in one commit, leaving the rest unchanged."""
        old = self.finished(table)
        if not old.partition_by:
            raise ValueError(f"{table} has no partitions")
        typed = df.select(
            *[col(quote_name(name)).cast(t) for name, t in old.columns.items()]
        )
        paths = {**old.folders, **self._write(typed, table, old.partition_by)}
        self._switch(
            table,
            CommitRecord(old.columns, paths, old.partition_by, old.comment, old.notes),
        )

    def read(self, table: str) -> DataFrame:
        """Read a committed table by its qualified name.

        The commit record is the source of truth. If the catalog entry is stale, for example after
        a crash, it is updated to match.
        """
        with _table_locks[self.folder(table)]:
            commit = self.finished(table)
            if not self._is_registered(table, commit):
                self._register(table, commit)
            return self._current_rows(table)

    def receipt(self, table: str) -> CommitRecord | None:
        """Return the table's latest commit record, or None if it has none."""
        return CommitRecord.of(self.spark, self.folder(table))

    def finished(self, table: str) -> CommitRecord:
        """Return the table's latest commit record, or raise ``UncommittedTableError``."""
        commit = self.receipt(table)
        if commit is None:
            raise UncommittedTableError(
                f"{self.name}.{table} is missing or only partly written"
            )
        return commit

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned versions from earlier runs, which can be deleted."""
        table_dirs = filesystem.glob_paths(self.spark, self.location, "[A-Za-z]*")
        return versions.unused_folders(self.spark, table_dirs)

    def _write(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> dict[str, str]:
        version_dir = versions.write_version(df, self.folder(table), partition_by)
        if not partition_by:
            return {"": version_dir}
        paths = filesystem.glob_paths(
            self.spark, version_dir, "/".join("*=*" for _ in partition_by)
        )
        return {"/".join(path.split("/")[-len(partition_by) :]): path for path in paths}

    def _switch(self, table: str, commit: CommitRecord) -> DataFrame:
        with _table_locks[self.folder(table)]:
            old = self.receipt(table)
            can_alter = self._is_registered(table, old) and _layout_sql(
                old
            ) == _layout_sql(commit)
            versions.issue(self.spark, self.folder(table), commit)
            if can_alter and old.folders.keys() <= commit.folders.keys():
                self._repoint(table, old, commit)
            else:
                self._register(table, commit)
            return self._current_rows(table)

    def _current_rows(self, table: str) -> DataFrame:
        # Streaming queries write through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def _is_registered(self, table: str, commit: CommitRecord | None) -> bool:
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        version = properties.get(_VERSION_PROPERTY)
        if version is None and self.spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(
                f"{name} is a managed table, whose files replacing it would delete"
            )
        return commit is not None and version == commit.version

    def _register(self, table: str, commit: CommitRecord) -> None:
        """Register a table with all its partitions at once. The replaced table keeps its files."""
        name = self.qualified(table)
        create_name = (
            self.qualified(f"{table}_{uuid.uuid4().hex}")
            if commit.partition_by
            else name
        )
        if create_name == name:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {create_name} {_layout_sql(commit)} TBLPROPERTIES {_properties_sql(commit)} "
            f"LOCATION {quote_text(commit.folders.get('', self.folder(table)))}"
        )
        if create_name != name:
            self._add_partitions(create_name, commit.folders)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {create_name} RENAME TO {quote_name(table)}")

    def _repoint(self, table: str, old: CommitRecord, new: CommitRecord) -> None:
        name = self.qualified(table)
        self._add_partitions(
            name, {p: f for p, f in new.folders.items() if p not in old.folders}
        )
        for partition, path in new.folders.items():
            if old.folders.get(partition, path) != path:
                spec = _partition_sql(partition)
                self.spark.sql(
                    f"ALTER TABLE {name} {spec} SET LOCATION {quote_text(path)}"
                )
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES {_properties_sql(new)}")

    def _add_partitions(self, name: str, paths: Mapping[str, str]) -> None:
        clauses = [
            f"{_partition_sql(p)} LOCATION {quote_text(path)}"
            for p, path in paths.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _layout_sql(commit: CommitRecord) -> str:
    columns = ", ".join(
        f"{quote_name(name)} {dtype}" for name, dtype in commit.columns.items()
    )
    clauses = [f"({columns}) USING parquet"]
    if commit.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_name, commit.partition_by))})"
        )
    if commit.comment:
        clauses.append(f"COMMENT {quote_text(commit.comment)}")
    return " ".join(clauses)


def _properties_sql(commit: CommitRecord) -> str:
    return f"({quote_text(_VERSION_PROPERTY)} = {quote_text(commit.version)})"


def _partition_sql(partition: str) -> str:
    """Build a PARTITION clause from a partition path such as ``month_num=3/shard=7``."""
    assignments = []
    for segment in filter(None, partition.split("/")):
        column, value = map(unquote, segment.split("="))
        literal = "null" if value == _NULL_PARTITION else quote_text(value)
        assignments.append(f"{quote_name(column)} = {literal}")
    return f"PARTITION ({', '.join(assignments)})" if assignments else ""
