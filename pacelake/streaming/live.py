"""Incrementally maintained live tables that handle late-arriving samples and threshold changes.

Jobs keep no streaming state. Each batch appends its partial aggregates (sums and value counts per run and day) to a
table. These are independent of thresholds and can be merged in any order, so the weeks, runs or athletes affected by
a batch or a new threshold are recomputed from the aggregates, never from raw samples.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import week_start
from pacelake.functions.zones import COUNT_COLUMNS, SHARE_COLUMNS
from pacelake.operators import load, runs, zones
from pacelake.operators.joins import filter_by_keys, thresholds
from pacelake.schemas import ATHLETE_KEY, RAW_SCHEMAS, RUN_KEY
from pacelake.session import run_concurrently
from pacelake.sources.folders import Folder
from pacelake.sources.lake import Lake
from pacelake.sources.tables import KeyedTable, Table, to_nullable_struct, empty

# Sentinel threshold for an athlete whose rows are being recomputed. It never equals a real threshold.
_PENDING_MARKER = -1


class ViewInputs(NamedTuple):
    """Inputs to a view: all stored `sums` for the keys being computed, device zone `reports` and athlete profiles."""

    sums: DataFrame
    reports: DataFrame
    athletes: DataFrame


@dataclass(frozen=True)
class View:
    """A live table definition. `compute` builds the rows for each value of `keys` from the aggregate columns in `sums`."""

    name: str
    keys: Sequence[str]
    compute: Callable[[ViewInputs], DataFrame]
    sums: Sequence[str]
    as_of: date | None = None
    needs_threshold: bool = False


def _build_run_summaries(inputs: ViewInputs) -> DataFrame:
    metric_columns = [
        "total_distance_meters",
        "avg_heart_rate",
        "max_heart_rate",
        "avg_speed_m_s",
        "last_synced_at",
    ]
    totals = runs.compute_run_totals(
        inputs.sums, last_synced_at=F.max("last_synced_at")
    )
    return totals.selectExpr(
        *RUN_KEY,
        "sample_count",
        "start_ts AS run_date",
        "minutes AS duration_minutes",
        *metric_columns,
    )


def _build_weekly_zones(inputs: ViewInputs) -> DataFrame:
    daily_counts = zones.with_zone_counts(
        inputs.sums.where("avg_heart_rate_count > 0"), inputs.athletes
    )
    weekly_counts = daily_counts.groupBy("athlete_id", "week_start").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.sum("avg_heart_rate_count").alias("sample_count"),
    )
    return weekly_counts.withColumn(
        "easy_pct",
        100 * (F.col("z1_samples") + F.col("z2_samples")) / F.col("sample_count"),
    )


def _build_zone_shares(inputs: ViewInputs) -> DataFrame:
    computed_shares = runs.compute_run_totals(
        zones.with_zone_counts(inputs.sums, inputs.athletes)
    ).select(*RUN_KEY, *SHARE_COLUMNS)
    first_reports = inputs.reports.groupBy(RUN_KEY).agg(
        F.min(F.struct(*zones.REPORT_ORDER, *SHARE_COLUMNS)).alias("device")
    )
    return zones.resolve_zone_shares(
        computed_shares.join(first_reports, RUN_KEY, "left")
    )


def _build_load_series(as_of: date, inputs: ViewInputs) -> DataFrame:
    return load.daily_load_series(
        load.run_stress_from_sums(inputs.sums, inputs.athletes, as_of), as_of
    )


_HEART_RATE_COLUMNS = ("avg_heart_rate_sum", "avg_heart_rate_count")
_SPEED_COLUMNS = ("avg_speed_m_s_sum", "avg_speed_m_s_count")
_MIN_MAX_COLUMNS = (
    "start_ts",
    "end_ts",
    "total_distance_meters",
    "max_heart_rate",
    "last_synced_at",
)

RUN_SUMMARIES = View(
    "run_summaries",
    RUN_KEY,
    _build_run_summaries,
    ("sample_count", *_MIN_MAX_COLUMNS, *_HEART_RATE_COLUMNS, *_SPEED_COLUMNS),
)
WEEKLY_ZONES = View(
    "weekly_zone_samples",
    ["athlete_id", "week_start"],
    _build_weekly_zones,
    (*_HEART_RATE_COLUMNS, "heart_rate_counts"),
)
ZONE_SHARES = View(
    "run_zone_shares",
    RUN_KEY,
    _build_zone_shares,
    ("sample_count", "start_ts", *WEEKLY_ZONES.sums),
)


def load_series(as_of: date) -> View:
    """Return the view of daily training load up to `as_of`. Athletes without a threshold are excluded."""
    aggregate_columns = (
        *_HEART_RATE_COLUMNS,
        "pulse_start_ts",
        "pulse_end_ts",
        "power_counts",
    )
    return View(
        "training_load",
        ATHLETE_KEY,
        partial(_build_load_series, as_of),
        aggregate_columns,
        as_of,
        needs_threshold=True,
    )


class LiveTables:
    """Maintains materialized `views` in a lake, computed from intermediate tables stored in `folder`."""

    def __init__(self, lake: Lake, folder: Folder, *views: View):
        self._lake, self._views = lake, views
        empty_samples, empty_reports = (
            empty(lake.spark, RAW_SCHEMAS[name])
            for name in ("run_samples", "zone_reports")
        )
        sums_schema = runs.counted_sums(
            empty_samples, last_synced_at=F.max("synced_at")
        ).schema
        self._sums = Table(
            folder / "sums", f"{sums_schema.toNullable().toDDL()}, week_start date"
        )
        self._reports = Table(
            folder / "reports", _get_reported_shares(empty_reports).schema
        )
        self._applied = KeyedTable(
            folder / "thresholds", ATHLETE_KEY, "athlete_id bigint, lthr bigint"
        )

    def read(self, view: View) -> DataFrame:
        """Read a view's stored rows, or return an empty DataFrame with its schema before the first batch."""
        spark = self._lake.spark
        table = self._lake.live(view.name, as_of=view.as_of)
        if table.commits():
            return table.read()
        return view.compute(
            ViewInputs(
                self._sums.read(),
                self._reports.read(),
                empty(spark, RAW_SCHEMAS["athletes"]),
            )
        )

    def run_starts(self) -> DataFrame:
        """Return the `start_ts` of each run."""
        return runs.compute_run_totals(self._sums.read()).select(*RUN_KEY, "start_ts")

    def store(
        self, batch_id: int, samples: DataFrame, zone_reports: DataFrame | None = None
    ) -> list[DataFrame]:
        """Idempotently append a batch's aggregates and reported zone shares, and return them for `refresh`."""

        def append_batch(table: Table, df: DataFrame) -> DataFrame:
            stored_df = table.read_commits([table.append(df, f"batch-{batch_id}")])
            table.compact()
            return stored_df

        steps = [partial(append_batch, self._sums, self._summed(samples))]
        if zone_reports is not None:
            steps.append(
                partial(append_batch, self._reports, _get_reported_shares(zone_reports))
            )
        return run_concurrently(self._lake.spark, *steps)

    @contextmanager
    def threshold_changes(self, athletes: DataFrame) -> Iterator[DataFrame | None]:
        """Yield the athletes to `refresh` because their threshold differs from the last one applied, or None.

        They are marked as pending before the block, and their new thresholds are recorded after it. If the block is
        interrupted, they still count as changed on the next call, even if their threshold has since been reverted.
        """
        current_thresholds = thresholds(athletes)
        if not self._sums.commits():
            self._applied.replace(current_thresholds)
            yield None
            return
        joined_df = current_thresholds.join(
            self._applied.read().withColumnRenamed("lthr", "applied"),
            ATHLETE_KEY,
            "full",
        )
        if (mismatched_df := joined_df.where("NOT lthr <=> applied")).isEmpty():
            yield None
            return
        changed = self._applied.upsert(
            mismatched_df.withColumn("lthr", F.lit(_PENDING_MARKER))
        ).select(ATHLETE_KEY)
        yield changed
        self._applied.upsert(changed.join(current_thresholds, ATHLETE_KEY, "left"))
        self._applied.compact()

    def refresh(
        self,
        athletes: DataFrame,
        batch_dfs: Sequence[DataFrame] = (),
        changed: DataFrame | None = None,
    ) -> None:
        """Recompute the rows affected by `batch_dfs`, and all rows of the `changed` athletes."""
        if batch_dfs or changed is not None:
            steps = (
                partial(self._refresh, view, athletes, batch_dfs, changed)
                for view in self._views
            )
            run_concurrently(self._lake.spark, *steps)

    def _refresh(
        self,
        view: View,
        athletes: DataFrame,
        batch_dfs: Sequence[DataFrame],
        changed: DataFrame | None,
    ) -> None:
        table = self._lake.live(view.name, as_of=view.as_of)
        sums = self._sums.read()
        reports = self._reports.read()
        key_sources = list(batch_dfs if view is ZONE_SHARES else batch_dfs[:1])
        key_sources += [] if changed is None else [filter_by_keys(sums, changed)]
        affected_keys = reduce(
            DataFrame.union, (df.select(*view.keys) for df in key_sources)
        ).distinct()
        reports = (
            filter_by_keys(reports, affected_keys) if view is ZONE_SHARES else reports
        )
        updates_df = view.compute(
            ViewInputs(filter_by_keys(sums, affected_keys), reports, athletes)
        )
        if view.needs_threshold and changed is not None and table.commits():
            # A row with null metrics is a tombstone that deletes its key from the table.
            stale_df = table.read().join(
                changed.join(thresholds(athletes), ATHLETE_KEY, "left_anti"),
                ATHLETE_KEY,
                "left_semi",
            )
            updates_df = updates_df.unionByName(
                stale_df.select("athlete_id", "date"), allowMissingColumns=True
            )
        table.append(updates_df)
        table.compact()

    def _summed(self, samples: DataFrame) -> DataFrame:
        """Compute only the aggregates the views require, so the stream only needs their source columns."""
        required_columns = dict.fromkeys(
            name for view in self._views for name in view.sums
        )
        counted_signals = [
            name.removesuffix("_counts")
            for name in required_columns
            if name.endswith("_counts")
        ]
        samples = samples.to(to_nullable_struct(RAW_SCHEMAS["run_samples"]))
        if len(counted_signals) == 1 and "last_synced_at" not in required_columns:
            sums = runs.sums_with_value_counts(samples, *counted_signals)
        else:
            sums = (runs.counted_sums if counted_signals else runs.sums)(
                samples, last_synced_at=F.max("synced_at")
            )
        return sums.select(
            *runs.RUN_DAY_KEYS,
            week_start("date").alias("week_start"),
            *required_columns,
        )


def _get_reported_shares(zone_reports: DataFrame) -> DataFrame:
    return zones.compute_report_shares(zones.filter_non_empty_reports(zone_reports))
