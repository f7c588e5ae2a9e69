"""Interactive access to a synced lake: gold views, read-only SQL and named queries."""

from datetime import date

from pyspark.sql import SparkSession

from pacelake import views
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports
from pacelake.sources.lake import Lake


class Lakehouse:
    """Query interface for `lake_dir`. Feeds with no silver table are read from `source_dir` (default: `lake_dir`)."""

    def __init__(
        self, spark: SparkSession, lake_dir: str, source_dir: str | None = None
    ):
        self.spark = spark
        self.feeds = Feeds(spark, source_dir or lake_dir, lake_dir)
        self.refresh()

    def refresh(self) -> None:
        """Recreate the eight gold views over the current silver tables."""
        views.publish_views(self.spark, self.feeds.lake.silver_tables())

    def ask(
        self, query: str, seconds: float = views.TIME_LIMIT_SECONDS
    ) -> views.QueryResult:
        """Run a read-only SQL query across all athletes, with a 100-row limit and a timeout of `seconds`."""
        return views.ask(self.spark, query, seconds=seconds)

    def athlete(self, athlete_id: int) -> views.AthleteViews:
        """Return the current gold views filtered to one athlete. The views are empty for an unknown athlete."""
        root = self.feeds.lake.root.path
        return views.AthleteViews(
            self.spark, athlete_id, lambda session: Lake(session, root).silver_tables()
        )

    def reports(self, as_of: date) -> Reports:
        """Return the named queries for the `as_of` date."""
        return Reports(self.feeds, as_of)
