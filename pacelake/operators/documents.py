"""Parse and validate fetched JSON documents, and select the latest valid version of each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pacelake.functions.json_values import is_valid_json, parse_json_object
from pacelake.functions.rules import first_matching_label
from pacelake.operators.ranking import first_per_key
from pacelake.schemas import (
    ATHLETE_KEY,
    DOCUMENT_SCHEMAS,
    DOCUMENT_DAY_KEY,
    DOCUMENT_VERSION_COLUMNS,
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Accept duplicate keys, which are valid JSON, keeping the last value. Spark only has a session config for this."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def payload_error_conditions() -> dict[str, Column]:
    """Return the conditions, keyed by error label, under which `payload` is not valid JSON."""
    return {
        "empty": F.coalesce("payload", F.lit("")) == "",
        "invalid_json": ~is_valid_json("payload"),
    }


def _parse_documents(documents: DataFrame, schema: str) -> DataFrame:
    allow_duplicate_keys(documents.sparkSession)
    parsed = documents.withColumn(
        "doc", parse_json_object("payload", DataType.fromDDL(schema))
    )
    return parsed.withColumn(
        "fault",
        F.when(
            F.col("doc").isNull(),
            first_matching_label(payload_error_conditions(), "not_an_object"),
        ),
    )


def read(documents: DataFrame, kind: str) -> DataFrame:
    """Filter fetches to one kind and parse each payload into `doc` with the kind's schema, or set `fault` on error."""
    return _parse_documents(
        documents.where(F.col("kind") == kind), DOCUMENT_SCHEMAS[kind]
    )


def check(documents: DataFrame) -> DataFrame:
    """Validate fetches of any kind, adding `fault`, which is null if the payload is a single valid JSON object."""
    return _parse_documents(documents, "struct<_unused boolean>").drop("doc")


def filter_invalid(fetches: DataFrame) -> DataFrame:
    """Return the fetches that failed validation, for quarantine."""
    columns = [
        "doc_id",
        "athlete_id",
        "kind",
        "doc_date",
        "fetched_at",
        "payload",
        "fault",
    ]
    return fetches.where("fault IS NOT NULL").select(columns)


def latest_valid_per_key(
    fetches: DataFrame, keys: list[str], order_by: list[str] = DOCUMENT_VERSION_COLUMNS
) -> DataFrame:
    """Return the latest valid fetch per key, ranked by the `order_by` columns descending.

    Invalid fetches are ranked last and dropped afterwards. Filtering them out first would make Spark parse
    each payload twice: once for the filter and again for its values.
    """
    sort_order = [F.col("fault").isNotNull(), *map(F.desc, order_by)]
    return first_per_key(fetches, keys, sort_order).where("fault IS NULL").drop("fault")


def latest_per_day(fetches: DataFrame) -> DataFrame:
    """Return the latest valid document per athlete and day, given fetches of a single kind."""
    return latest_valid_per_key(fetches, DOCUMENT_DAY_KEY)


def latest_per_athlete(fetches: DataFrame) -> DataFrame:
    """Return each athlete's latest valid snapshot of a single kind. Missing values are not filled from older ones."""
    return latest_valid_per_key(
        fetches, ATHLETE_KEY, ["doc_date", *DOCUMENT_VERSION_COLUMNS]
    )


def explode_with_position(
    df: DataFrame, array_col: Column | str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element in `element_col`, with its 1-based index in `position_col`."""
    exploded = df.select("*", F.posexplode(array_col).alias(position_col, element_col))
    return exploded.withColumn(position_col, F.col(position_col).cast("long") + 1)
