"""Builders for small test inputs. All athletes, runs and documents are synthetic."""

import itertools
import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacelake.plans import DEFAULT_AS_OF
from pacelake.schemas import RAW_SCHEMAS

TODAY = DEFAULT_AS_OF
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_id_counter = itertools.count(1)


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def at(offset: int, hour: float = 7) -> datetime:
    return datetime.combine(day(offset), time()) + timedelta(hours=hour)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(struct.names, row)) for row in rows]), struct
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(RAW_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as tuples or, for a single column, as scalars."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict(recursive=True)


def make_run(
    activity_id: str,
    start: datetime,
    count: int,
    *,
    athlete_id: int = 1,
    step: float = 60,
    **signals,
) -> list[dict]:
    """Build samples `step` seconds apart. Each signal is a constant, a list, or a function of the sample index."""

    def get_signal_value(signal, index):
        return (
            signal(index)
            if callable(signal)
            else signal[index] if isinstance(signal, list) else signal
        )

    return [
        {
            "athlete_id": athlete_id,
            "activity_id": activity_id,
            "ts": start + timedelta(seconds=step * index),
            "synced_at": start + timedelta(days=1),
        }
        | {name: get_signal_value(signal, index) for name, signal in signals.items()}
        for index in range(count)
    ]


def make_easy_run(start: datetime, **overrides) -> list[dict]:
    signals = {
        "distance": lambda i: 167 * i,
        "heart_rate": 135,
        "cadence": 80,
        "enhanced_speed": 2.8,
        "power": 220,
    }
    return make_run("easy", start, 60, **signals | overrides)


def make_hard_run(start: datetime, **overrides) -> list[dict]:
    signals = {
        "distance": lambda i: 175 * i,
        "heart_rate": 165,
        "cadence": 88,
        "enhanced_speed": 3.5,
        "power": 310,
    }
    return make_run("hard", start, 48, **signals | overrides)


def athlete(athlete_id: int = 1, **fields) -> dict:
    return {"athlete_id": athlete_id} | fields


def make_document(
    kind: str,
    offset: int,
    payload: dict | str | None,
    *,
    fetched: int = 0,
    athlete_id: int = 1,
) -> dict:
    """Build a document dated `offset` days from `TODAY` and fetched `fetched` days after that date."""
    return {
        "doc_id": next(_id_counter),
        "athlete_id": athlete_id,
        "kind": kind,
        "doc_date": day(offset),
        "fetched_at": at(offset + fetched, 20),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_health_doc(
    offset: int,
    hrv: int | None = 50,
    rhr: int | None = 50,
    battery: int | None = 80,
    **doc_kwargs,
) -> dict:
    payload = {
        "date": str(day(offset)),
        "summary": {"restingHeartRate": rhr},
        "hrv": {"hrvSummary": {"lastNightAvg": hrv, "status": "balanced"}},
        "body_battery": [{"bodyBatteryValuesArray": [[0, 99], [1, battery]]}],
    }
    return make_document("health_telemetry", offset, payload, **doc_kwargs)


def make_sleep_doc(
    offset: int, score: int = 80, seconds: int = 28800, **doc_kwargs
) -> dict:
    overall_score = {"value": score, "qualifierKey": " good "}
    daily_sleep = {
        "calendarDate": str(day(offset)),
        "sleepTimeSeconds": seconds,
        "sleepScores": {"overall": overall_score},
    }
    return make_document(
        "sleep_data", offset, {"dailySleepDTO": daily_sleep}, **doc_kwargs
    )


def make_hydration_doc(
    offset: int, intake: float | None, goal: float | None = 2000, **doc_kwargs
) -> dict:
    payload = {"calendarDate": str(day(offset)), "valueInML": intake, "goalInML": goal}
    return make_document("hydration", offset, payload, **doc_kwargs)


def make_weight_doc(
    offset: int, grams_by_offset: list[tuple[int, float | None]], **doc_kwargs
) -> dict:
    entries = [
        {"summaryDate": str(day(entry_offset)), "latestWeight": {"weight": grams}}
        for entry_offset, grams in grams_by_offset
    ]
    return make_document(
        "weight_history", offset, {"dailyWeightSummaries": entries}, **doc_kwargs
    )


def make_checkin(
    offset: int,
    soreness: int | None,
    *,
    hour: float = 7,
    athlete_id: int = 1,
    **answers,
) -> dict:
    base_fields = {
        "checkin_id": next(_id_counter),
        "athlete_id": athlete_id,
        "entry_date": day(offset),
        "saved_at": at(offset, hour),
    }
    return base_fields | {"soreness": soreness} | answers


def _make_activity_fields(
    id_column: str, activity_id: str | None, offset: int, fetched: int
) -> dict:
    return {
        id_column: next(_id_counter),
        "athlete_id": 1,
        "activity_id": activity_id,
        "activity_date": day(offset),
        "fetched_at": at(offset + fetched, 20),
    }


def make_zone_report(
    activity_id: str, seconds_by_zone: list[tuple | None], *, fetched: int = 0
) -> dict:
    zones = [
        entry and {"zone_number": entry[0], "secs_in_zone": entry[1]}
        for entry in seconds_by_zone
    ]
    return _make_activity_fields("report_id", activity_id, 0, fetched) | {
        "zones": zones
    }


def listing(
    activity_id: str | None, type_key: str, offset: int, *, fetched: int = 0, **metrics
) -> dict:
    listing_fields = {"type_key": type_key, "start_time_local": str(at(offset))}
    return (
        _make_activity_fields("entry_id", activity_id, offset, fetched)
        | listing_fields
        | metrics
    )


def make_exercise_set(
    *exercises: tuple | None, reps: int | None = 10, kg: float | None = 40, **fields
) -> dict:
    entries = [
        exercise and {"category": exercise[0], "name": exercise[1]}
        for exercise in exercises
    ]
    return {
        "set_type": "ACTIVE",
        "repetition_count": reps,
        "weight": kg,
        "exercises": entries,
    } | fields


def make_strength_log(
    activity_id: str, offset: int, sets: list[dict | None], *, fetched: int = 0
) -> dict:
    return _make_activity_fields("log_id", activity_id, offset, fetched) | {
        "exercise_sets": sets
    }


def make_download(
    activity_id: str,
    content: bytes | None,
    *,
    fetched: int = 0,
    name: str = "run_2025-03-14_{}.zip",
) -> dict:
    return _make_activity_fields("archive_id", activity_id, 0, fetched) | {
        "file_name": name.format(activity_id),
        "content": content,
    }
