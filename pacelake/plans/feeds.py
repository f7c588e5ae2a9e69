"""Readers for the raw and silver tables that jobs use as input."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.dates import timestamp_literal
from pacelake.operators import (
    body,
    documents,
    load,
    planning,
    profiles,
    runs,
    strength,
    wellness,
    zones,
)
from pacelake.operators.joins import bloom_filtered, narrowed
from pacelake.schemas import ARRIVAL_COLUMNS, DOCUMENT_KINDS, RAW_SCHEMAS, RUN_KEY
from pacelake.sources import raw_files
from pacelake.sources.folders import Folder
from pacelake.sources.lake import Lake
from pacelake.sources.tables import to_nullable_struct, empty


class Feeds:
    """Lazy access to the raw tables in a source folder and their corresponding silver tables.

    Silver tables are read from the lake in `lake_dir` (by default the source folder) if they exist there.
    Otherwise they are derived from the raw tables, so every report also works before the first sync.
    If `arrived_before` is set, raw rows that arrived at or after that cutoff are deferred to a later job.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        lake_dir: str | None = None,
        arrived_before: datetime | None = None,
    ):
        self._source = Folder(spark, source_dir)
        if not self._source.exists():
            raise FileNotFoundError(f"The source folder {source_dir} does not exist")
        self.spark = spark
        self.lake = Lake(spark, lake_dir or source_dir)
        self.arrived_before = arrived_before
        self._listed: dict[str, DataFrame] = {}

    @cached_property
    def _files(self) -> DataFrame:
        return raw_files.read_binary_files(self.spark, (self._source / "raw").path)

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema. A feed that was never delivered is empty.

        Reads `<name>.parquet`, falling back to the files under `raw/`, and appends any documents landed in bronze.
        """
        df = self.delivered(name)
        if name in DOCUMENT_KINDS and self.lake.documents.commits():
            bronze_docs = self.lake.documents.read().drop("doc_month")
            df = df.unionByName(
                self._arrived(
                    bronze_docs.where(bronze_docs["kind"].isin(*DOCUMENT_KINDS[name]))
                )
            )
        return df

    def delivered(
        self,
        name: str,
        file_filter: Column | None = None,
        arrived_from: datetime | None = None,
    ) -> DataFrame:
        """Read a raw table from the source only, skipping files that fail `file_filter`, a `_metadata` predicate."""
        file_filter = F.lit(True) if file_filter is None else file_filter
        if self._source.has(f"{name}.parquet"):
            df = (
                self._listed[name] if name in self._listed else self._table(name)
            ).where(file_filter)
        elif name in raw_files.READERS and self._source.has("raw"):
            df = raw_files.READERS[name](self._files.where(file_filter)).to(
                to_nullable_struct(RAW_SCHEMAS[name])
            )
        else:
            df = empty(self.spark, RAW_SCHEMAS[name])
        return self._arrived(df, arrived_from)

    def listing(self, table_names: Sequence[str]) -> DataFrame:
        """List the files of the given raw tables for a ledger, with the table name as `kind`.

        This pins the tables to the listed files. Files that land afterwards are deferred to the next job.
        """
        all_files = empty(
            self.spark, "path string, size bigint, modified_ns bigint, kind string"
        )
        for name in table_names:
            if self._source.has(f"{name}.parquet"):
                self._listed[name] = self._table(name)
                files = raw_files.read_input_files(
                    self._listed[name], (self._source / f"{name}.parquet").path
                )
            elif name in raw_files.READERS and self._source.has("raw"):
                files = raw_files.filter_nonempty_known_files(
                    self._files, raw_files.TABLE_KINDS[name]
                )
            else:
                continue
            modified_ns = F.unix_micros("modificationTime") * 1000
            all_files = all_files.union(
                files.select("_metadata.file_path", "length", modified_ns, F.lit(name))
            )
        return all_files

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(
            (self._source / f"{name}.parquet").path
        )

    def _arrived(self, df: DataFrame, start_ts: datetime | None = None) -> DataFrame:
        for arrival_col in map(F.col, ARRIVAL_COLUMNS.intersection(df.columns)):
            df = (
                df.where(
                    arrival_col.isNull() | (arrival_col >= timestamp_literal(start_ts))
                )
                if start_ts
                else df
            )
            df = (
                df.where(arrival_col < timestamp_literal(self.arrived_before))
                if self.arrived_before
                else df
            )
        return df

    def snapshots(self, kind: str) -> DataFrame:
        """Return every fetched snapshot of the given kind, validated and parsed."""
        return documents.read(self.raw("snapshot_docs"), kind)

    def silver(self, name: str) -> DataFrame:
        """Read one of the seven document-based silver tables, or derive it if it is not stored."""
        return (
            self.lake.read_silver(name)
            if self.lake.has_silver(name)
            else self.derive(name)
        )

    def derive(self, name: str) -> DataFrame:
        """Compute a silver table from the raw tables, ignoring any stored version."""
        builders = {
            "sleep": lambda: wellness.SLEEP.silver(self.raw("daily_docs")),
            "health": lambda: wellness.HEALTH.silver(self.raw("daily_docs")),
            "hydration": lambda: wellness.HYDRATION.silver(self.raw("daily_docs")),
            "weight": lambda: body.silver_weight(self.snapshots("weight_history")),
            "hr_zones": lambda: zones.silver_hr_zones(self.raw("zone_reports")),
            "strength_sessions": lambda: strength.silver_sessions(
                self.raw("activity_list")
            ),
            "strength_sets": lambda: strength.silver_sets(self.raw("strength_logs")),
        }
        return builders[name]()

    @property
    def _runs_are_synced(self) -> bool:
        """Whether the run table has all samples: it has ingested the source samples, or the source has none."""
        has_source_samples = self._source.has("run_samples.parquet")
        return (
            self.lake.runs.has_delivered()
            if has_source_samples
            else self.lake.has_silver("runs")
        )

    def samples_since(self, start_date: date | None) -> DataFrame:
        """Return a superset of the samples from `start_date` on. A stored run table prunes earlier months."""
        if not self.lake.has_silver("runs"):
            return self.raw("run_samples")
        if self._runs_are_synced:
            return self.lake.runs.read(start_date)
        delivered = self.raw("run_samples")
        decoded = self.lake.runs.read(start_date).join(
            delivered.select(RUN_KEY).distinct(), RUN_KEY, "left_anti"
        )
        return decoded.unionByName(delivered, allowMissingColumns=True)

    @property
    def samples(self) -> DataFrame:
        """The samples of all runs."""
        return self.samples_since(None)

    def newest_samples(self, limit: int, athlete_id: int | None = None) -> DataFrame:
        """Return a superset of the samples of the latest `limit` runs with stride data, for each athlete or just one.

        The runs are selected from the aggregates, and most others are filtered out at the scan. Runs are never partial.
        """
        sums, samples = self.sums(RUN_KEY), self.samples
        if athlete_id is not None:
            sums, samples = (
                df.where(F.col("athlete_id") == athlete_id) for df in (sums, samples)
            )
        return (narrowed if self._runs_are_synced else bloom_filtered)(
            samples, runs.latest_striding_runs(sums, limit)
        )

    def sums(self, keys: Sequence[str]) -> DataFrame:
        """Aggregate the samples at the grain of `keys` or finer, using the stored aggregates if the lake is synced."""
        return (
            self.lake.runs.day_sums()
            if self._runs_are_synced
            else runs.sums(self.samples, keys)
        )

    def zoned_sums(self, athletes: DataFrame | None, keys: Sequence[str]) -> DataFrame:
        """Return `sums` with counts per zone, using the current thresholds in `athletes` or the default zones."""
        if self._runs_are_synced:
            return zones.with_zone_counts(self.lake.runs.day_sums(), athletes).drop(
                "heart_rate_counts", "power_counts"
            )
        return runs.zoned_sums(self.samples, athletes, keys)

    def run_stress(
        self, as_of: date, days: int | None = load.FITNESS_DAYS
    ) -> DataFrame:
        """Return the stress score of each run in the trailing `days`, or of all runs up to `as_of` if None."""
        if self._runs_are_synced:
            return load.run_stress_from_sums(
                self.lake.runs.day_sums(), self.athletes, as_of, days
            )
        samples = self.samples_since(None if days is None else as_of - timedelta(days))
        return load.run_stress(samples, self.athletes, as_of, days)

    @property
    def pulse_counts(self) -> DataFrame:
        """Aggregates with `heart_rate_counts`, at the grain of athlete and date or finer."""
        if self._runs_are_synced:
            return self.lake.runs.day_sums()
        return runs.sums_with_value_counts(
            self.samples, "heart_rate", ["athlete_id", "date"]
        )

    @property
    def readings(self) -> DataFrame:
        """Value counts of heart rate and power over samples with a heart rate. Precomputed in a synced lake."""
        if self._runs_are_synced:
            return runs.explode_value_counts(self.lake.runs.day_sums())
        return runs.readings(self.samples)

    @property
    def day_sums(self) -> DataFrame:
        """The samples aggregated per run and date."""
        return self.sums(runs.RUN_DAY_KEYS)

    @property
    def run_totals(self) -> DataFrame:
        """Run-level totals, one row per run."""
        return runs.compute_run_totals(self.sums(RUN_KEY))

    @property
    def zoned_day_sums(self) -> DataFrame:
        """`day_sums` with counts per zone."""
        return self.zoned_sums(self.athletes, runs.RUN_DAY_KEYS)

    @property
    def zoned_run_totals(self) -> DataFrame:
        """`run_totals` with the computed zone shares."""
        return runs.compute_run_totals(self.zoned_sums(self.athletes, RUN_KEY))

    @property
    def profiles(self) -> DataFrame:
        """`athletes` in the lake's storage schema, where `delivered` holds the source profile last merged in."""
        if not self.lake.has_silver("profiles"):
            return self.raw("athletes").withColumn("delivered", F.struct("*"))
        # Corrupt records in the stored profiles have a null athlete_id.
        return profiles.merge_profiles(
            self.lake.profiles.read().where("athlete_id IS NOT NULL"),
            self.raw("athletes"),
        )

    @property
    def athletes(self) -> DataFrame:
        """One row per athlete: the source profile with stored changes applied. Some athletes have no profile."""
        return self.profiles.drop("delivered")

    @property
    def checkins(self) -> DataFrame:
        """Every saved morning check-in."""
        return self.raw("checkins")

    @property
    def predictions(self) -> DataFrame:
        """Each athlete's latest race predictions."""
        return planning.race_predictions(self.snapshots("race_predictions"))
