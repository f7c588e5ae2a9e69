"""Named queries for the dashboard and the coach, bound to their input feeds and an as-of date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from pacelake.operators import (
    biomechanics,
    body,
    checkins,
    load,
    overview,
    planning,
    recovery,
    runs,
    shoes,
    strength,
)
from pacelake.plans.feeds import Feeds


@dataclass(frozen=True)
class Reports:
    """Report queries returning lazy DataFrames over all athletes. Filters on `athlete_id` push down to the scans."""

    feeds: Feeds
    as_of: date

    def load_series(self, days: int | None = load.FITNESS_DAYS) -> DataFrame:
        """Return daily stress, fatigue, fitness and form for the trailing window, or all history if `days` is None."""
        return load.daily_load_series(
            self.feeds.run_stress(self.as_of, days), self.as_of
        )

    def training_load(self) -> DataFrame:
        """Return form, injury risk and acute-to-chronic status on `as_of`."""
        return load.training_load_snapshot(self.load_series(), self.as_of)

    def run(self, activity_id: str) -> DataFrame:
        """Return the summary of the run that exactly matches `activity_id`, or an empty DataFrame if none does."""
        return runs.summarize_runs(self.feeds.run_totals, activity_id)

    def recent_runs(self, limit: int = 5, athlete_id: int | None = None) -> DataFrame:
        """Return the latest runs with form, paces, fatigue drift and zones. With `athlete_id`, reads only those runs."""
        samples = self.feeds.newest_samples(limit, athlete_id)
        return biomechanics.form_snapshot(
            samples, self.feeds.silver("hr_zones"), self.feeds.athletes, limit
        )

    def health_trend(self, days: int = 14) -> DataFrame:
        """Return daily recovery metrics over the trailing window."""
        return recovery.health_trend(
            self.feeds.silver("health"), self.feeds.silver("sleep"), self.as_of, days
        )

    def readiness(self, on: date | None = None) -> DataFrame:
        """Return the sleep record for a date (default `as_of`) with that day's health metrics and check-in."""
        sleep = self.feeds.silver("sleep")
        health = self.feeds.silver("health")
        return recovery.daily_readiness(
            sleep, health, self.feeds.checkins, on or self.as_of
        )

    def recovery_snapshot(self) -> DataFrame:
        """Compare the latest recovery metrics with their baseline."""
        return recovery.readiness_snapshot(
            self.feeds.silver("health"), self.feeds.silver("sleep"), self.as_of
        )

    def workouts(self) -> DataFrame:
        """Return the workouts in the latest training plan."""
        return planning.workouts(self.feeds.snapshots("training_plan"), self.as_of)

    def strength_sessions(self, days: int = strength.SNAPSHOT_DAYS) -> DataFrame:
        """Return one record per strength session in the trailing window, with its ordered list of exercises."""
        sessions = self.feeds.silver("strength_sessions")
        sets = self.feeds.silver("strength_sets")
        return strength.recent_sessions(sessions, sets, self.as_of, days)

    def weight(self, days: int = body.TREND_DAYS) -> DataFrame:
        """Return the latest weight and its change, with an ordered list of the entries in the trailing window."""
        return body.weight_snapshot(self.feeds.silver("weight"), self.as_of, days)

    def context(self) -> DataFrame:
        """Build one nested record per athlete: recovery, check-in, profile, weight, next workouts and predictions."""
        return overview.coaching_context(
            self.feeds.athletes,
            self.as_of,
            readiness=self.recovery_snapshot(),
            soreness=checkins.soreness_for_date(self.feeds.checkins, self.as_of),
            shoe_wear=shoes.compute_wear(self.feeds.athletes, self.feeds.day_sums),
            weight=self.weight(),
            workouts=self.workouts(),
            predictions=self.feeds.predictions,
        )
