"""Tables with atomic writes, which stay consistent if a job is interrupted.

Spark's `overwrite` deletes the old rows before the new ones are complete, and its `append` can expose a partial
write. Each write therefore goes to a new `commit=` folder and is published by a numbered manifest in `_manifests`,
which lists the table's active commits. A DataFrame stays pinned to the commits it was read from, so a job can read
and write the same table in one plan. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pacelake.operators.joins import can_broadcast
from pacelake.operators.ranking import last_per_key
from pacelake.sources.folders import Folder

Schema = StructType | str

# Default compaction threshold: a table is compacted once it has more active commits than this.
MAX_WRITES = 32
# A commit that replaces others retains at most this many of their most recent tags.
MAX_TAGS = 100
# Commits above this size are scanned twice rather than sorted and shuffled, and updates are not merged into them.
LARGE_WRITE_BYTES = 64 * 2**20


def to_nullable_struct(schema: Schema) -> StructType:
    """Convert a StructType or DDL string to a nullable schema, matching how Spark reads files."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select().limit(0).to(to_nullable_struct(schema))


class Commit(NamedTuple):
    """Metadata for one write. `name` sorts chronologically and is unique per attempt; `size` is in bytes."""

    name: str
    size: int
    tags: list[str]


class Table:
    """A table with atomic overwrite and append. If no schema is declared, it is inferred from the data."""

    def __init__(
        self,
        folder: Folder,
        schema: Schema | None = None,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.schema = to_nullable_struct(schema) if schema else None
        self._manifests = folder / "_manifests"
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = options or {}

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return self._listed_in(self._newest_manifest())

    def superseded_paths(self) -> list[str]:
        """Return the paths of replaced, compacted and aborted commits, for a retention policy to expire."""
        latest_manifest = self._newest_manifest()
        active_paths = set(map(self.location, self._listed_in(latest_manifest)))
        commit_dirs = (
            name
            for name in self.folder.names()
            if "commit=" < name < f"commit={latest_manifest + 1:010d}"
        )
        return [
            path
            for name in commit_dirs
            if (path := f"{self.folder.path}/{name}") not in active_paths
        ]

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if nothing has been written yet."""
        return self.read_commits(self.commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        return self.scan(commits).drop("commit")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the stored result."""
        self.rewrite(self.commits(), rows)
        return self.read()

    def append(self, rows: DataFrame, tag: str | None = None) -> Commit:
        """Append `rows`. A `tag` makes the write idempotent: a retry returns the commit that already has the tag."""
        tagged_commits = (
            [commit for commit in self.commits() if tag in commit.tags] if tag else []
        )
        return tagged_commits[0] if tagged_commits else self.rewrite([], rows, tag)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> Commit:
        """Deduplicate `rows` by `keys` and append those whose key is not in the table yet."""
        return self.append(
            rows.dropDuplicates(list(keys)).join(self.read(), list(keys), "left_anti")
        )

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, tag: str | None = None
    ) -> Commit:
        """Atomically replace all rows matching `keys` with `rows`, rewriting only the affected commits.

        Recent rows are the most likely to be updated next, so they are stored separately from the rest of a large commit.
        """
        affected_commits = self.commits()
        if affected_commits:
            matches = (
                self.scan(affected_commits)
                .join(keys, keys.columns, "left_semi")
                .select("commit")
                .distinct()
                .collect()
            )
            affected_commits = [
                commit for commit in affected_commits if (commit.name,) in matches
            ]
        if not affected_commits:
            return self.rewrite([], rows, tag)
        retained_df = self._folded(affected_commits).join(
            keys, keys.columns, "left_anti"
        )
        if sum(commit.size for commit in affected_commits) > LARGE_WRITE_BYTES:
            return self.rewrite(affected_commits, rows, tag, apart=retained_df)
        return self.rewrite(
            affected_commits, retained_df.unionByName(rows.to(self.schema)), tag
        )

    def rewrite(
        self,
        old_commits: Sequence[Commit],
        rows: DataFrame,
        tag: str | None = None,
        apart: DataFrame | None = None,
    ) -> Commit:
        """Replace `old_commits` with a new commit that contains `rows` and inherits their tags.

        If given, `apart` is written as a separate commit at the position of the first replaced commit.
        """
        self.schema = self.schema or to_nullable_struct(rows.schema)
        number = self._newest_manifest() + 1
        tags = [old_tag for commit in old_commits for old_tag in commit.tags] + (
            [tag] if tag else []
        )
        new_commit = self._write(number, rows, tags[-MAX_TAGS:])
        previous_commits = self._listed_in(number - 1)
        active_commits = [
            commit for commit in previous_commits if commit not in old_commits
        ]
        if apart is not None:
            active_commits.insert(
                previous_commits.index(old_commits[0]), self._write(number, apart, [])
            )
        self._manifests.publish(
            f"{number}.manifest", json.dumps([*active_commits, new_commit])
        )
        return new_commit

    def compact(self, above: int | None = None) -> None:
        """Merge the most recent commits into one if the table has more than `above` (default `MAX_WRITES`).

        Leading commits that are larger than all later ones combined are skipped. The cost therefore scales with recent
        writes rather than table size, and each row is rewritten a logarithmic number of times.
        """
        commits = self.commits()
        if len(commits) > (above or MAX_WRITES):
            while len(commits) > 2 and commits[0].size > sum(
                commit.size for commit in commits[1:]
            ):
                commits.pop(0)
            self.rewrite(commits, self._folded(commits))

    def location(self, commit: Commit) -> str:
        """Return the path of a commit's data folder."""
        return f"{self.folder.path}/commit={commit.name}"

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, including the `commit` partition column."""
        spark = self.folder.spark
        schema = self.schema and StructType(
            [*self.schema, StructField("commit", StringType())]
        )
        if not commits:
            if schema is None:
                raise FileNotFoundError(
                    f"No table has been written to {self.folder.path}"
                )
            return empty(spark, schema)
        df = spark.read.load(
            list(map(self.location, commits)),
            self._format,
            schema,
            basePath=self.folder.path,
        )
        return df.selectExpr(*schema.names) if schema and self._partition_by else df

    def _write(self, number: int, rows: DataFrame, tags: list[str]) -> Commit:
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        commit_folder = self.folder / f"commit={name}"
        writer = rows.to(self.schema).write.options(**self._options)
        writer.save(
            commit_folder.path, self._format, partitionBy=self._partition_by or None
        )
        return Commit(name, commit_folder.size(), tags)

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        return self.read_commits(commits)

    def _newest_manifest(self) -> int:
        return self._manifests.last_number(".manifest")

    def _listed_in(self, manifest_number: int) -> list[Commit]:
        entries = (
            json.loads(self._manifests.read(f"{manifest_number}.manifest"))
            if manifest_number
            else []
        )
        return [Commit(*entry) for entry in entries]


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    For each key, the row with the highest `version` columns is current, with ties going to the latest write.
    If that row fails the SQL condition `shown_when`, the key is soft-deleted. The row is kept as a tombstone,
    so that a late-arriving older version cannot restore the key. For the column named by `earliest`, the table
    tracks the minimum value ever written for each key.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        schema: Schema | None = None,
        *,
        version: Sequence[str] = (),
        shown_when: str = "true",
        earliest: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema, partition_by=partition_by)
        self._keys = keys
        self._version = version
        self._shown_when = shown_when
        self._earliest = [earliest] if earliest else []

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding soft-deleted keys."""
        return self._in_force(self.commits()).where(self._shown_when)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Idempotently upsert `rows`, which must be unique by key, and return them as stored."""
        return self.read_commits([self.append(rows)])

    def versions(self) -> DataFrame:
        """Return each key with its current `version` struct and the minimum of its `earliest` column."""
        return self._versions(self.commits())

    def _versions(self, commits: Sequence[Commit]) -> DataFrame:
        latest_version = F.max(F.struct(*self._version)).alias("version")
        min_exprs = (F.min(name).alias(name) for name in self._earliest)
        return (
            self.read_commits(commits)
            .groupBy(*self._keys)
            .agg(latest_version, *min_exprs)
        )

    def _in_force(self, commits: Sequence[Commit]) -> DataFrame:
        current_df = self._resolved(commits) if len(commits) > 1 else self.scan(commits)
        return current_df.drop("commit", *self._earliest)

    def _resolved(self, commits: Sequence[Commit]) -> DataFrame:
        """Deduplicate by key. In a large base commit, rank only the updated keys if they can be broadcast."""
        order_by = [*self._version, "commit"]
        key = F.struct(*self._keys)
        if commits[0].size > LARGE_WRITE_BYTES:
            base_df = self.scan(commits[:1])
            updates_df = self.scan(commits[1:])
            if can_broadcast(changed_keys := updates_df.select(key.alias("_changed"))):
                unchanged_df, matched_df = (
                    base_df.join(changed_keys, key == F.col("_changed"), how)
                    for how in ("anti", "semi")
                )
                return unchanged_df.unionByName(
                    last_per_key(
                        matched_df.unionByName(updates_df), self._keys, order_by
                    )
                )
        return last_per_key(self.scan(commits), self._keys, order_by)

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        current_df = self._in_force(commits)
        return (
            current_df.join(self._versions(commits).drop("version"), list(self._keys))
            if self._earliest
            else current_df
        )
