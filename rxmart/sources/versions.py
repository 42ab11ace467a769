"""Atomically overwrite a directory's data using versioned writes.

Each write goes to a new subdirectory and becomes visible only once a commit record references it.
The previous version therefore stays readable while a write is in progress or after one fails.

A superseded version is retained until the write after next, for in-flight readers. It is then
deleted only if this process wrote it; ``unused_folders`` lists versions left by earlier runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from rxmart import filesystem

# Commits alternate between these files, so a partial write leaves the previous commit intact.
COMMIT_FILES = ("_receipt_even.json", "_receipt_odd.json")

_written_here: set[str] = set()


@dataclass(frozen=True)
class CommitRecord:
    """Metadata for a completed write.

    ``folders`` maps each partition, such as ``shard=3``, to its data directory; unpartitioned data
    uses the empty string as its key. ``version`` is unique per write. ``notes`` holds
    writer-supplied metadata, such as the inputs it read.
    """

    columns: Mapping[str, str]
    folders: Mapping[str, str]
    partition_by: Sequence[str] = ()
    comment: str | None = None
    notes: Mapping = field(default_factory=dict)
    version: str = field(default_factory=lambda: uuid.uuid4().hex)
    number: int = 0

    @classmethod
    def of(cls, spark: SparkSession, home: str) -> CommitRecord | None:
        """Return the latest commit record in ``home``, or None if nothing has been committed."""
        return next(reversed(_read_commit_records(spark, home)), None)

    @property
    def folder(self) -> str:
        """The data directory of an unpartitioned write."""
        return self.folders[""]


def new_version_path(home: str) -> str:
    """Generate a unique version directory path under ``home``."""
    return f"{home}/v-{uuid.uuid4().hex}"


def write_version(
    df: DataFrame,
    home: str,
    partition_by: Sequence[str] = (),
    file_format="parquet",
    **options,
) -> str:
    """Write ``df`` to a new, uncommitted version directory under ``home`` and return its path."""
    folder = new_version_path(home)
    df.write.save(folder, file_format, "errorifexists", list(partition_by), **options)
    _written_here.add(folder)
    return folder


def issue(spark: SparkSession, home: str, receipt: CommitRecord) -> None:
    """Commit a written version, making it the current one."""
    commits = _read_commit_records(spark, home)
    commit_number = commits[-1].number + 1 if commits else 0
    payload = json.dumps(asdict(replace(receipt, number=commit_number)))
    filesystem.write_text(spark, f"{home}/{COMMIT_FILES[commit_number % 2]}", payload)
    if len(commits) == 2:
        in_use = {*commits[1].folders.values(), *receipt.folders.values()}
        for folder in set(commits[0].folders.values()) - in_use:
            discard_version(spark, folder)


def discard_version(spark: SparkSession, folder: str) -> None:
    """Delete a version, or one of its partitions, if this process wrote it."""
    if _get_version_folder(folder) in _written_here:
        fs, path = filesystem.resolve(spark, folder)
        fs.delete(path, True)


def export(df: DataFrame, home: str, **write_options) -> str:
    """Write and commit ``df`` as the current export in ``home``, and return its directory."""
    folder = write_version(df, home, **write_options)
    issue(df.sparkSession, home, CommitRecord(dict(df.dtypes), {"": folder}))
    return folder


def unused_folders(spark: SparkSession, homes: Sequence[str]) -> list[str]:
    """List versions that no commit in ``homes`` references, assuming no write is in progress."""
    commits = [commit for home in homes for commit in _read_commit_records(spark, home)]
    in_use = {
        _get_version_folder(folder)
        for commit in commits
        for folder in commit.folders.values()
    }
    in_use = {filesystem.qualify_path(spark, folder) for folder in in_use}
    versions = [
        folder for home in homes for folder in filesystem.glob_paths(spark, home, "v-*")
    ]
    return [folder for folder in versions if folder not in in_use]


def _get_version_folder(folder: str) -> str:
    while "=" in folder.rpartition("/")[2]:
        folder = folder.rpartition("/")[0]
    return folder


def _read_commit_records(spark: SparkSession, home: str) -> list[CommitRecord]:
    """Read the commit records in ``home``, oldest first, skipping incomplete ones."""
    commits = []
    for path in (f"{home}/{name}" for name in COMMIT_FILES):
        if filesystem.exists(spark, path):
            try:
                commits.append(
                    CommitRecord(**json.loads(filesystem.read_text(spark, path)))
                )
            except (json.JSONDecodeError, filesystem.IncompleteFileError):
                continue
    return sorted(commits, key=lambda receipt: receipt.number)
