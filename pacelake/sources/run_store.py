"""Silver run table: all delivered samples, plus decoded recordings for runs with no delivered samples."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import to_calendar_date, month_start
from pacelake.operators import runs
from pacelake.operators.deliveries import digest
from pacelake.operators.joins import estimate_size_bytes, narrowed
from pacelake.schemas import RUN_KEY, SIGNALS, SILVER_SCHEMAS
from pacelake.session import cached, run_concurrently, temporary_settings
from pacelake.sources.folders import Folder
from pacelake.sources.tables import Commit, Schema, Table, empty

# Approximate bytes of samples per bucket in a commit's key index. The bucket count is a power of two within these bounds.
BYTES_PER_BUCKET = 256 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 8, 4096

LARGE_DELIVERY_BYTES = 64 * 2**20
# Tasks averaging below the minimum would write small files, and a task above the maximum may spill while sorting.
MIN_SAMPLES_PER_TASK = 100_000
MAX_SAMPLES_PER_TASK = 3_000_000

_BYTES_PER_TASK = 24 * 2**20
_MAX_TASKS_PER_RUN = 1.25
_FIRST_DELIVERY = "delivered"
_DELIVERED_COLUMNS = [*RUN_KEY, "ts", *SIGNALS, "synced_at"]
_KEY_INDEX_SCHEMA = (
    "athlete_id bigint, activity_id string, archive_id bigint, digest decimal(38, 0)"
)


class ClusteredTable(Table):
    """A table whose files are sorted by run key and have Bloom filters, so scans filtered by run can skip row groups."""

    def __init__(
        self,
        folder: Folder,
        schema: Schema | None = None,
        partition_by: Sequence[str] = (),
    ):
        options = {f"parquet.bloom.filter.enabled#{key}": "true" for key in RUN_KEY}
        options |= {
            f"parquet.bloom.filter.expected.ndv#{key}": "100000" for key in RUN_KEY
        }
        super().__init__(folder, schema, partition_by=partition_by, options=options)

    def _write(self, number: int, rows: DataFrame, tags: list[str]) -> Commit:
        return super()._write(
            number, rows.sortWithinPartitions(*self._partition_by, *RUN_KEY), tags
        )


class RunStore:
    """Run samples, partitioned by month and clustered by run, with two summary tables that avoid full sample scans.

    One summary holds sums and value counts per run and day. The other is a hash-partitioned index of run keys.
    Commits are immutable, so both are materialized once per commit. Until then, they are computed on read.
    """

    def __init__(self, silver_folder: Folder):
        self._silver = silver_folder
        self._samples = ClusteredTable(
            silver_folder / "runs", SILVER_SCHEMAS["runs"], ["run_month"]
        )
        self._without_samples = Table(
            silver_folder / "empty_runs", "athlete_id bigint, activity_id string"
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Read the stored samples. With `since`, keep those on or after that date and prune earlier month partitions."""
        samples = self._samples.read()
        if since is None:
            return samples
        return samples.where(
            (F.col("run_month") >= since.replace(day=1))
            & (to_calendar_date("ts") >= since)
        )

    def day_sums(self) -> DataFrame:
        """Return the `counted_sums` per run and date, with their `digest` and, for decoded runs, their `archive_id`."""
        paths, pending_commits = [], []
        for commit in self._samples.commits():
            sums_table = self._sums_of(commit)
            if sums_commits := sums_table.commits():
                paths += map(sums_table.location, sums_commits)
            else:
                pending_commits.append(commit)
        return _union_with_stored(
            _summed(self._samples.read_commits(pending_commits)), paths
        )

    def stored_runs(self, run_keys: DataFrame) -> DataFrame:
        """Look up the runs in `run_keys` that have samples, returning `archive_id` and `digest` per run and commit.

        Only the index buckets these keys hash to are read. The result may also include other runs.
        """
        commits = self._samples.commits()
        paths = []
        pending_commits = []
        if not commits:
            return empty(self._silver.spark, _KEY_INDEX_SCHEMA)
        target_buckets = {
            bucket
            for (bucket,) in run_keys.select(_bucket_column(MAX_BUCKETS))
            .distinct()
            .collect()
        }
        for commit in commits if target_buckets else []:
            index = self._index_of(commit)
            if index_commits := index.commits():
                index_folder = Folder(
                    self._silver.spark, index.location(index_commits[0])
                )
                partition_names = {
                    f"bucket={bucket % _bucket_count(commit)}"
                    for bucket in target_buckets
                }
                paths += (
                    f"{index_folder.path}/{name}"
                    for name in index_folder.names()
                    if name in partition_names
                )
            else:
                pending_commits.append(commit)
        unindexed = self._samples.read_commits(pending_commits).groupBy(
            *RUN_KEY, "archive_id"
        )
        return _union_with_stored(
            unindexed.agg(
                digest(_DELIVERED_COLUMNS).cast("decimal(38, 0)").alias("digest")
            ),
            paths,
        )

    def known_runs(self, run_keys: DataFrame) -> DataFrame:
        """Return the stored or empty runs in `run_keys`, whose recordings must not be added. May include other runs."""
        return self._without_samples.read().union(
            self.stored_runs(run_keys).select(RUN_KEY)
        )

    def add(self, samples: DataFrame, tag: str | None = None) -> DataFrame:
        """Append new samples that are already clustered by run, and return the committed rows."""
        commit = self._samples.append(
            samples.withColumn("run_month", month_start("ts")), tag
        )
        return self._samples.read_commits([commit])

    def has_delivered(self) -> bool:
        """Return whether delivered samples have been ingested. Until then, the table contains only decoded runs."""
        return any(_FIRST_DELIVERY in commit.tags for commit in self._samples.commits())

    def add_delivered(self, samples: DataFrame) -> None:
        """Append the delivered `samples` that are not yet stored: new runs and late-arriving rows of existing runs.

        Duplicates are preserved: a row delivered n times is stored n times. Digests identify the changed runs, and only
        their rows are compared. Changed runs are counted first so that, if there are few, filtering needs no shuffle.
        """
        if not self.has_delivered():
            self.add_unseen(samples)
            return
        delivered_df = samples.select(_DELIVERED_COLUMNS)
        commit_digests = self.stored_runs(delivered_df).where("archive_id IS NULL")
        stored_digests = commit_digests.groupBy(RUN_KEY).agg(
            F.sum("digest").alias("stored")
        )
        digests = (
            delivered_df.groupBy(RUN_KEY)
            .agg(digest(_DELIVERED_COLUMNS).alias("digest"))
            .join(stored_digests, RUN_KEY, "left")
        )
        with cached(digests.where("NOT digest <=> stored")) as changed_runs:
            changed_count, updated_count = changed_runs.agg(
                F.count("*"), F.count("stored")
            ).first()
            new_samples = delivered_df.join(changed_runs, RUN_KEY, "left_semi")
            if updated_count:
                updated_keys = changed_runs.where("stored IS NOT NULL").select(RUN_KEY)
                existing_samples = narrowed(self.read(), updated_keys).join(
                    updated_keys, RUN_KEY, "left_semi"
                )
                new_samples = new_samples.exceptAll(
                    existing_samples.select(_DELIVERED_COLUMNS)
                )
            if changed_count:
                self.add_unseen(new_samples, changed_runs.select(RUN_KEY))

    def add_unseen(self, samples: DataFrame, keys: DataFrame | None = None) -> None:
        """Append delivered `samples` that are all known to be new. Pass their run keys as `keys` if already computed.

        Any decoded samples for these runs are replaced in one atomic commit, so no run is ever missing or duplicated.
        For a large delivery, the keys are scanned first, and the shuffle is skipped if it is already clustered by run.
        """
        samples = samples.withColumn("run_month", month_start("ts"))
        # Rebalancing co-locates rows by athlete and month, and splits partitions that are too large for one task.
        rebalanced_df = samples.hint("rebalance", "run_month", "athlete_id")
        if keys is not None or estimate_size_bytes(samples) <= LARGE_DELIVERY_BYTES:
            self._put(
                rebalanced_df,
                samples.select(RUN_KEY).distinct() if keys is None else keys,
            )
            return
        with (
            temporary_settings(
                samples.sparkSession,
                {"spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK)},
            ),
            cached(
                samples.select(*RUN_KEY, F.spark_partition_id().alias("task"))
                .groupBy(*RUN_KEY, "task")
                .count()
            ) as counts_df,
        ):
            self._put(
                samples if _is_well_clustered(counts_df) else rebalanced_df,
                counts_df.select(RUN_KEY),
            )

    def _put(self, clustered_df: DataFrame, keys: DataFrame) -> None:
        tag = None if self.has_delivered() else _FIRST_DELIVERY
        decoded_runs = (
            self.stored_runs(keys)
            .where("archive_id IS NOT NULL")
            .select(*RUN_KEY, "archive_id")
        )
        with cached(decoded_runs.join(keys, RUN_KEY, "left_semi")) as superseded_runs:
            if self._samples.commits() and superseded_runs.count():
                self._samples.replace_keys(superseded_runs, clustered_df, tag)
            else:
                self._samples.append(clustered_df, tag)

    def add_empty(self, keys: DataFrame) -> None:
        """Register runs whose recordings contain no samples."""
        self._without_samples.append(keys)
        self._without_samples.compact()

    def tidy(self, above: int = 0) -> None:
        """Compact small commits, then materialize missing summaries if more than `above` commits lack them."""
        self._samples.compact()
        pending_commits = [
            commit
            for commit in self._samples.commits()
            if not self._index_of(commit).commits()
        ]
        if len(pending_commits) > above:
            run_concurrently(
                self._silver.spark,
                *(partial(self._summarise, commit) for commit in pending_commits),
            )

    def _summarise(self, commit: Commit) -> None:
        sums_table = self._sums_of(commit)
        if not sums_table.commits():
            sums_table.append(_summed(self._samples.read_commits([commit])))
        keys = (
            sums_table.read()
            .select(
                *RUN_KEY, "archive_id", "digest", _bucket_column(_bucket_count(commit))
            )
            .repartition("bucket")
        )
        self._index_of(commit).append(
            keys.groupBy("bucket", *RUN_KEY, "archive_id").agg(
                F.sum("digest").alias("digest")
            )
        )

    def _sums_of(self, commit: Commit) -> Table:
        return ClusteredTable(self._silver / f"run_day_sums/{commit.name}")

    def _index_of(self, commit: Commit) -> Table:
        return Table(
            self._silver / f"run_keys/{commit.name}",
            f"{_KEY_INDEX_SCHEMA}, bucket int",
            partition_by=["bucket"],
        )


def _is_well_clustered(counts_df: DataFrame) -> bool:
    """Return whether most runs fall in a single task and task sizes are within bounds, given each run's `count` per `task`."""
    task_stats = counts_df.groupBy("task").agg(
        F.count("*").alias("runs"), F.sum("count").alias("samples")
    )
    run_task_pairs, avg_samples, max_samples = task_stats.agg(
        F.sum("runs"), F.avg("samples"), F.max("samples")
    ).first()
    if (
        not run_task_pairs
        or avg_samples < MIN_SAMPLES_PER_TASK
        or max_samples > MAX_SAMPLES_PER_TASK
    ):
        return False
    return (
        run_task_pairs
        <= _MAX_TASKS_PER_RUN * counts_df.select(RUN_KEY).distinct().count()
    )


def _summed(samples: DataFrame) -> DataFrame:
    return runs.counted_sums(
        samples, [*runs.RUN_DAY_KEYS, "archive_id"], digest=digest(_DELIVERED_COLUMNS)
    )


def _union_with_stored(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    return (
        df.union(df.sparkSession.read.schema(df.schema).parquet(*paths))
        if paths
        else df
    )


def _bucket_column(count: int) -> Column:
    return F.pmod(F.xxhash64(*RUN_KEY), F.lit(count)).cast("int").alias("bucket")


def _bucket_count(commit: Commit) -> int:
    return min(
        max(MIN_BUCKETS, 1 << (commit.size // BYTES_PER_BUCKET).bit_length()),
        MAX_BUCKETS,
    )
