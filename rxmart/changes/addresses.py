"""Current and historical prescriber addresses, built from the address feed and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from rxmart.changes.merge import ShardedTable, estimate_shard_count
from rxmart.operators.aggregation import latest_by_key
from rxmart.operators.ordered import OrderedGroups, max_before, min_after, sum_before
from rxmart.operators.projection import conform_columns
from rxmart.silver import rules
from rxmart.sources.database import Database

CURRENT_TABLE = "sl_prescriber_address_current"
HISTORY_TABLE = "sl_prescriber_address_history"

_KEY_COLUMNS = ("prescriber_id",)
_VERSION_COLUMNS = ("changed_at", "change_id")
_ADDRESS_COLUMNS = tuple(rules.ADDRESSES.attributes)


def clean_changes(raw_changes: DataFrame) -> DataFrame:
    """Keep changes with an ID and (except for deletes) a ZIP code, and apply the address rules."""
    valid_changes = raw_changes.where(
        "person_code is not null and (is_delete or zip_code is not null)"
    )
    cdc_columns = {name: col(name) for name in ("is_delete", *_VERSION_COLUMNS)}
    return conform_columns(
        valid_changes, {**rules.ADDRESSES.expressions(), **cdc_columns}
    )


def _to_baseline_changes(addresses: DataFrame) -> DataFrame:
    """Convert the feed's addresses to change records that sort before any logged change."""
    return addresses.selectExpr(
        "*",
        "false AS is_delete",
        "timestamp(null) AS changed_at",
        "bigint(null) AS change_id",
    )


def _drop_tombstones(latest: DataFrame) -> DataFrame:
    return latest.where("not is_delete").select(
        *_KEY_COLUMNS, *_ADDRESS_COLUMNS, "change_id"
    )


def apply_address_changes(addresses: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Apply the full change log and return each current address with its latest ``change_id``."""
    changes = _to_baseline_changes(addresses).unionByName(clean_changes(raw_changes))
    return _drop_tombstones(latest_by_key(changes, _KEY_COLUMNS, _VERSION_COLUMNS))


class CurrentAddresses:
    """The stored table of current addresses.

    A delete leaves a hidden tombstone, so a late-arriving older change can't restore the address.
    The table is sharded by prescriber, and a merge rewrites only the affected shards.
    """

    def __init__(self, database: Database):
        self.database = database
        self._table = ShardedTable(database, CURRENT_TABLE, _KEY_COLUMNS)

    def load(self, addresses: DataFrame, shards: int | None = None) -> None:
        """Initialize the table from clean addresses, estimating the shard count by default."""
        comment = "Each prescriber's latest address, or a marker that it was withdrawn"
        self._table.load(
            _to_baseline_changes(addresses),
            comment,
            shards or estimate_shard_count(addresses),
        )

    def merge(self, raw_changes: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes. Safe for late or duplicate changes."""
        self._table.merge(
            self._table.batch(clean_changes(raw_changes)),
            _KEY_COLUMNS,
            _VERSION_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Return one row per prescriber with an address; ``change_id`` is null if never changed."""
        return _drop_tombstones(self._table.read())


def address_history(addresses: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each prescriber's address.

    ``valid_from`` is inclusive, and null for the feed's address. ``valid_to`` is exclusive, and
    null for the current version. Only the last change per timestamp is kept, a no-op update
    creates no new version, and a delete leaves a gap.
    """
    changes = _to_baseline_changes(addresses).unionByName(clean_changes(raw_changes))
    address = when(~col("is_delete"), struct(*_ADDRESS_COLUMNS)).alias("address")
    deduplicated = latest_by_key(
        changes.select(*_KEY_COLUMNS, *_VERSION_COLUMNS, address),
        [*_KEY_COLUMNS, "changed_at"],
        ["change_id"],
    )
    timeline = OrderedGroups.of(deduplicated, _KEY_COLUMNS, "changed_at")
    with_previous = timeline.with_running(
        previous=max_before(struct("changed_at", "address"))
    )
    transitions = with_previous.where(
        ~col("address").eqNullSafe(col("previous.address"))
    )
    versions = transitions.with_running(
        earlier_versions=sum_before(isnotnull("address").cast("int")),
        valid_to=min_after("changed_at"),
    )
    return versions.rows.where("address is not null").selectExpr(
        *_KEY_COLUMNS,
        "int(earlier_versions + 1) AS version_no",
        "address.*",
        "changed_at AS valid_from",
        "valid_to",
    )


def store_address_history(
    addresses: DataFrame, raw_changes: DataFrame, database: Database
) -> DataFrame:
    """Build the address history and store it as a table."""
    comment = (
        "Every version of each prescriber's address, with the span in which it held"
    )
    return database.store(
        address_history(addresses, raw_changes), HISTORY_TABLE, comment
    )
