"""A copy of the sample tables, damaged on purpose with gaps, ties, repeats and hot keys. All faults are made up."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pacelake.schemas import RAW_SCHEMAS

_NULLABLE_IDS = {("activity_list", "activity_id")}
_NON_NULL_COLUMNS = {
    "ts",
    "kind",
    "section",
    "file_name",
    "doc_date",
    "activity_date",
    "entry_date",
    "plan_date",
}
_INVALID_JSON_VALUES = [
    None,
    True,
    "7",
    "2025-3-1",
    0,
    -3,
    52.9,
    [],
    [None],
    {},
    {"value": 1},
]
_SKEWED_ATHLETE_ID = 4000000007


def _inject_wrong_types(value, rng: random.Random):
    if rng.random() < 0.015:
        return rng.choice(_INVALID_JSON_VALUES)
    if isinstance(value, dict):
        return {key: _inject_wrong_types(field, rng) for key, field in value.items()}
    return (
        [_inject_wrong_types(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def _inject_missing_values(value, rng: random.Random):
    if rng.random() < 0.03:
        return None
    if isinstance(value, dict):
        return {key: _inject_missing_values(field, rng) for key, field in value.items()}
    if isinstance(value, list):
        return [
            _inject_missing_values(element, rng)
            for element in value + value[: rng.randrange(2)]
        ]
    if isinstance(value, float) and rng.random() < 0.01:
        return rng.choice([0.0, value + 0.375, value * 3])
    return value


def _corrupt_row(table: str, row: dict, seed: int) -> dict:
    """Return a corrupted copy of the row, seeding the RNG with its contents so that duplicates stay identical."""
    rng = random.Random(f"{seed}{row}")
    row = dict(row)
    for column, value in row.items():
        is_key = (
            column.endswith(("_id", "_at")) and (table, column) not in _NULLABLE_IDS
        )
        if not is_key and column not in _NON_NULL_COLUMNS:
            row[column] = _inject_missing_values(value, rng)
    if row.get("payload"):
        try:
            row["payload"] = json.dumps(
                _inject_wrong_types(json.loads(row["payload"]), rng)
            )
        except json.JSONDecodeError:
            row["payload"] = "{} " + row["payload"]
    for column in {"fetched_at", "saved_at"} & row.keys():
        row[column] = row[column].replace(hour=0, minute=0, second=0)
    if "ts" in row and rng.random() < 0.1:
        row["ts"] = row["ts"].replace(second=0) + timedelta(
            seconds=rng.choice([0, 0, 0.25])
        )
    if table != "athletes" and row["athlete_id"] % 4 == 0:
        row["athlete_id"] = _SKEWED_ATHLETE_ID
    if (row.get("activity_id") or "").endswith("7"):
        row["activity_id"] = "7"
    return row


def write_fuzzed_source(source_dir: str, output_dir: Path, seed: int = 0) -> str:
    for table in RAW_SCHEMAS:
        original = pq.read_table(Path(source_dir, f"{table}.parquet"))
        rows = [_corrupt_row(table, row, seed) for row in original.to_pylist()]
        if table != "athletes":
            rows += rows[::20]
        random.Random(seed).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            output_dir / f"{table}.parquet",
            row_group_size=10_000,
        )
    return str(output_dir)
