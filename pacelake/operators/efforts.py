"""Best efforts: the fastest segment over each race distance within any run.

Distance is not monotonic within a run, so a segment ends at the first later point that covers the race distance.
Window functions cannot express this, and a self-join would be quadratic. Instead, the deduplicated points of each
run and date are collected into a track, and each task searches a batch of tracks at once in O(n log n). The first
pass prunes each daily track to a few candidate points, and a second pass over those finds the result for the run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import to_calendar_date
from pacelake.operators.planning import RACE_METRES
from pacelake.operators.ranking import first_per_key
from pacelake.schemas import RUN_KEY
from pacelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SEGMENT_SCHEMA = "athlete_id bigint, distance string, seconds double, activity_id string, start_ts timestamp_ntz"


class _TrackBatch:
    """A batch of tracks flattened into contiguous arrays. Each track is sorted by time, then by distance."""

    def __init__(self, tracks: pa.ListArray):
        lengths = tracks.value_lengths().to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.owner = np.repeat(np.arange(len(tracks)), lengths)
        self.points = tracks.flatten()
        self.ts, self.metres = (field.to_numpy() for field in self.points.flatten())

        # Sparse table: level k holds the maximum of the 2**k distances starting at each point, padded with infinity.
        self._maxima = [np.append(self.metres, np.inf)]
        for level in range(1, int(lengths.max()).bit_length()):
            prev_level = self._maxima[-1]
            half = 1 << (level - 1)
            self._maxima.append(
                np.append(
                    np.maximum(prev_level[:-half], prev_level[half:]),
                    np.full(half, np.inf),
                )
            )

    def fastest(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield, per race, the start and end indices of each track's fastest segment, if any. The earliest wins ties."""
        metres_to_max = (
            np.maximum.reduceat(self.metres, self.bounds[:-1])[self.owner] - self.metres
        )
        is_last_at_ts = np.append(self.ts[1:] != self.ts[:-1], True)
        next_ts_index = (
            np.flatnonzero(is_last_at_ts)[np.cumsum(is_last_at_ts) - is_last_at_ts] + 1
        )
        for race, metres in RACE_METRES.items():
            starts = np.flatnonzero(metres_to_max >= metres)
            ends = self._first_reaching(
                next_ts_index[starts], self.metres[starts] + metres
            )
            within_track = ends < self.bounds[self.owner[starts] + 1]
            starts = starts[within_track]
            ends = ends[within_track]
            sort_order = np.lexsort(
                (self.ts[ends] - self.ts[starts], self.owner[starts])
            )
            best = sort_order[np.diff(self.owner[starts], prepend=-1) > 0]
            yield race, starts[best], ends[best]

    def open_ends(
        self, track_index: int, earlier_max: float, later_min: float
    ) -> np.ndarray:
        """Return the indices of points that could end a segment from an earlier track, or start one into a later track.

        These lie within the longest race distance of `earlier_max`, the maximum distance before the track, or of
        `later_min`, the minimum distance after it. Each is NaN if the run has no track on that side.
        """
        start, end = self.bounds[track_index : track_index + 2]
        metres = self.metres[start:end]
        longest_race = max(RACE_METRES.values())
        prefix_max = np.append(-np.inf, np.maximum.accumulate(metres)[:-1])
        suffix_min = np.append(np.minimum.accumulate(metres[::-1])[-2::-1], np.inf)
        is_end_candidate = (metres > prefix_max) & (
            prefix_max < earlier_max + longest_race
        )
        is_start_candidate = (metres < suffix_min) & (
            suffix_min > later_min - longest_race
        )
        return start + np.flatnonzero(is_end_candidate | is_start_candidate)

    def _first_reaching(self, indices: np.ndarray, targets: np.ndarray) -> np.ndarray:
        for level, maxima in reversed(list(enumerate(self._maxima))):
            indices = indices + (maxima[indices] < targets) * (1 << level)
        return indices


def _prune_track_points(days: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prune each daily track to the endpoints of its fastest segments, plus its `open_ends` for multi-day runs."""
    for batch in filter(len, days):
        tracks = _TrackBatch(batch["track"])
        candidates = [
            indices for _, *endpoints in tracks.fastest() for indices in endpoints
        ]
        extrema = np.array(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("earlier_high", "later_low")
            ]
        )
        multi_day_indices = np.flatnonzero(~np.isnan(extrema).all(axis=0))
        candidates += map(
            tracks.open_ends, multi_day_indices, *extrema[:, multi_day_indices]
        )
        keep_indices = np.unique(np.concatenate(candidates))
        pruned = pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, tracks.bounds),
            tracks.points.take(keep_indices),
        )
        yield batch.drop_columns("track").append_column("track", pruned)


def _find_fastest_segments(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, runs):
        tracks = _TrackBatch(batch["track"])
        for race, starts, ends in tracks.fastest():
            run_keys = batch.select(RUN_KEY).take(tracks.owner[starts])
            yield pa.record_batch(
                {
                    "athlete_id": run_keys["athlete_id"],
                    "distance": pa.repeat(race, len(run_keys)),
                    "seconds": (tracks.ts[ends] - tracks.ts[starts])
                    / np.timedelta64(1, "s"),
                    "activity_id": run_keys["activity_id"],
                    "start_ts": tracks.ts[starts],
                }
            )


def _build_daily_tracks(samples: DataFrame) -> DataFrame:
    """Build one `track` per run and date, with the maximum distance on earlier dates and the minimum on later dates.

    Runs shorter than the shortest race distance are excluded.
    """
    metres = F.floor(F.col("distance") + 0.5).cast("double").alias("metres")
    by_run_date = samples.where("distance IS NOT NULL").groupBy(
        *RUN_KEY, to_calendar_date("ts").alias("date")
    )
    run_window = Window.partitionBy(RUN_KEY)
    distance_ranges = by_run_date.agg(
        F.min(metres).alias("low"), F.max(metres).alias("high")
    ).withColumns(
        {
            "reach": F.max("high").over(run_window) - F.min("low").over(run_window),
            "earlier_high": F.max("high").over(
                run_window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
            ),
            "later_low": F.min("low").over(
                run_window.orderBy(F.desc("date")).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            ),
        }
    )
    return (
        by_run_date.agg(F.collect_set(F.struct("ts", metres)).alias("points"))
        .join(
            distance_ranges.where(F.col("reach") >= min(RACE_METRES.values())),
            [*RUN_KEY, "date"],
        )
        .select(
            *RUN_KEY, "earlier_high", "later_low", F.sort_array("points").alias("track")
        )
    )


def best_efforts(samples: DataFrame) -> DataFrame:
    """Return each athlete's fastest time per race distance, with the segment's activity ID and start timestamp."""
    daily_tracks = _build_daily_tracks(samples)
    pruned = daily_tracks.mapInArrow(
        _prune_track_points, daily_tracks.schema.toNullable()
    ).where(F.size("track") > 0)
    run_tracks = pruned.groupBy(RUN_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("track"))).alias("track")
    )
    segments = run_tracks.mapInArrow(_find_fastest_segments, _SEGMENT_SCHEMA)
    return first_per_key(
        segments, ["athlete_id", "distance"], ["seconds", "start_ts", "activity_id"]
    )
