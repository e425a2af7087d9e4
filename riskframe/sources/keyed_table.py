"""Merge-on-read upserts and deletes on plain Parquet, for single-writer tables.

A commit writes only the changed rows as a delta version, sorted by key, and readers merge the
deltas with the latest snapshot. Every eighth version in a tier is compacted with the previous
seven, so write and read amplification grow only logarithmically with the number of commits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import StructType

from riskframe.sources import versions
from riskframe.sources.local import create_local_table
from riskframe.sources.versions import Version

_VERSIONS_PER_MERGE = 8
_MAX_KEY_RANGES = 64

# A version tagged "since7" holds the changes from commit 7 on. Untagged versions are snapshots.
_SINCE = "since"


class KeyedTable:
    """A table with one current row per key."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._ddl = ddl
        self._keys = list(keys)
        # Cache the active versions before and after the last commit, so streams skip file listing.
        self._in_force_before: dict[int, list[Version]] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, optionally only counting those before ``before``."""
        return bool(self._versions_in_force(before))

    def typed(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema, filling missing columns with null."""
        return rows.to(StructType.fromDDL(self._ddl))

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before commit number ``before``.

        If ``near`` is given, read only the ranges of the first key column that cover its IDs.
        """
        predicate = (
            lit(True) if near is None else _key_range_filter(near, self._keys[0])
        )
        return self._merged(self._versions_in_force(before), predicate)

    def commit(
        self,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        number: int | None = None,
        purge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and remove ``deletes``. Keys must be unique across both.

        Streams pass their batch ID as ``number``, which makes replaying a batch idempotent.
        ``purge`` can drop stale rows whenever the table is compacted into a new snapshot.
        """
        previous = self._versions_in_force(before=number)
        if number is None:
            number = previous[0].number + 1 if previous else 0
        changes = self._as_changes(rows, number, is_deleted=False)
        if deletes is not None:
            changes = changes.union(self._as_changes(deletes, number, is_deleted=True))
        compaction_start = number + 1 - _count_merged_commits(number)
        retained = [
            version for version in previous if version.number < compaction_start
        ]
        if not retained:
            output = self._merged(previous, lit(True), changes)
            output = self.typed(purge(output)) if purge and previous else output
        else:
            output = self._latest_changes(previous[: -len(retained)], changes)
        tag = f"{_SINCE}{retained[0].number + 1}" if retained else ""
        new_version = Version(
            number, tag, versions.new_version_folder(self._path, number, tag)
        )
        versions.writer_with_success_marker(
            output.sortWithinPartitions(*self._keys)
        ).parquet(new_version.folder)
        self._in_force_before = {number: previous, number + 1: [new_version, *retained]}

    def _versions_in_force(self, before: int | None) -> list[Version]:
        """Return the versions not yet superseded, newest first, back to the latest snapshot."""
        if before in self._in_force_before:
            return self._in_force_before[before]
        active: list[Version] = []
        for version in versions.list_versions(self._spark, self._path):
            is_candidate = before is None or version.number < before
            if is_candidate and versions.is_complete(self._spark, version):
                active.append(version)
                before = int(version.tag.removeprefix(_SINCE) or 0)
        return active

    def _as_changes(self, rows: DataFrame, number: int, is_deleted: bool) -> DataFrame:
        metadata_exprs = f"{number}L AS _commit", f"{is_deleted} AS _is_deleted"
        return self.typed(rows).selectExpr("*", *metadata_exprs)

    def _merged(
        self,
        active: Sequence[Version],
        predicate: Column,
        incoming: DataFrame | None = None,
    ) -> DataFrame:
        if not active:
            return (
                _drop_deleted_rows(incoming)
                if incoming
                else create_local_table(self._spark, [], self._ddl)
            )
        base = (
            self._spark.read.schema(self._ddl)
            .parquet(active[-1].folder)
            .filter(predicate)
        )
        changes = self._latest_changes(active[:-1], incoming)
        if changes is None:
            return base
        changes = changes.filter(predicate)
        return _drop_deleted_rows(changes).unionByName(
            base.join(changes, self._keys, "left_anti")
        )

    def _latest_changes(
        self, deltas: Sequence[Version], incoming: DataFrame | None
    ) -> DataFrame | None:
        if not deltas:
            return incoming
        reader = self._spark.read.schema(
            f"{self._ddl}, _commit bigint, _is_deleted boolean"
        )
        changes = reader.parquet(*(version.folder for version in deltas))
        changes = changes.union(incoming) if incoming else changes
        rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_commit"))
        )
        return changes.withColumn("_age", rank).filter("_age = 1").drop("_age")


def _count_merged_commits(number: int) -> int:
    """Return how many commits are compacted into version ``number``, including its own."""
    n_commits = 1
    while (number + 1) % (n_commits * _VERSIONS_PER_MERGE) == 0:
        n_commits *= _VERSIONS_PER_MERGE
    return n_commits


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _is_deleted").drop("_commit", "_is_deleted")


def _key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a range predicate covering all IDs in ``rows``, so Parquet can skip files and pages."""
    ids = rows.select(key).dropna()
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    width = ((max_id or 0) - (min_id or 0)) // _MAX_KEY_RANGES + 1
    bounds = (
        ids.groupBy(expr(f"{key} DIV {width}")).agg(F.min(key), F.max(key)).collect()
    )
    predicates = (f"({key} >= {low}L AND {key} <= {high}L)" for _, low, high in bounds)
    return expr(" OR ".join(predicates) or "false")
