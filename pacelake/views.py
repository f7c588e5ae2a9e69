"""Publish the gold views and run read-only SQL against them."""

import operator
import re
import string
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass
from threading import Thread

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pacelake.schemas import SILVER_SCHEMAS
from pacelake.session import create_isolated_session
from pacelake.sources.tables import empty

Tables = Mapping[str, DataFrame]

MAX_ROWS = 100
TIME_LIMIT_SECONDS = 600

# A statement may launch several jobs in sequence, so after a timeout cancellation repeats at this interval until it ends.
_CANCEL_INTERVAL_SECONDS = 0.2

# Plan nodes that let a SELECT run an external program (TRANSFORM ... USING) or call Java (reflect, java_method).
_SIDE_EFFECT_CLASSES = (
    "org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation",
    "org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection",
)

# Leaf nodes that read no stored data: literals, ranges and references to the statement's own CTEs.
_INLINE_RELATION_NODES = (
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
)

_GOLD_VIEW_NAMES = {f"gold_{name}" for name in SILVER_SCHEMAS}
_TRAILING_SEMICOLON_PATTERN = re.compile(
    r";(?=(?>[\s;]|--[^\n]*|/\*.*?\*/)*\Z)", re.DOTALL
)


class RejectedStatementError(ValueError):
    """Raised when a statement is not a single read-only query against the gold views."""


@dataclass(frozen=True)
class QueryResult:
    """The result of a statement: status `ok` with `rows`, or status `rejected` or `error` with a `message`."""

    status: str
    rows: list[Row] | None = None
    message: str | None = None


def publish_views(
    spark: SparkSession, tables: Tables, athlete_id: int | None = None
) -> None:
    """Register each of the eight silver tables as `gold_<name>`, using an empty, typed view for missing tables.

    For compatibility with SQL that assumes one file per run, `gold_runs` also exposes `ts` as `timestamp` and a
    `source_file` that identifies the run. If `athlete_id` is given, every view is filtered to that athlete.
    """
    source_file = F.concat(
        F.lit("athlete_id="),
        "athlete_id",
        F.lit("/silver_run_"),
        "activity_id",
        F.lit(".parquet"),
    )
    for name, schema in SILVER_SCHEMAS.items():
        df = tables[name] if name in tables else empty(spark, schema)
        if athlete_id is not None:
            df = df.where(F.col("athlete_id") == athlete_id)
        if name == "runs":
            df = df.withColumns({"timestamp": F.col("ts"), "source_file": source_file})
        df.createOrReplaceTempView(f"gold_{name}")


def read_only_query(spark: SparkSession, statement: str) -> DataFrame:
    """Return a lazy DataFrame for a single read-only query of the gold views. Reject anything else without running it.

    The statement is validated with Spark's query parser first, because `spark.sql` executes commands eagerly.
    Identifiers are checked before resolution, which could itself open a path, and resolved relations are checked after.
    """
    query_text, unresolved_plan = _parse_query(
        spark, statement.strip(string.whitespace + ";")
    )
    for node_name, node in _iter_plan_nodes(unresolved_plan):
        is_qualified = (
            node_name == "UnresolvedRelation" and node.multipartIdentifier().size() > 1
        )
        if is_qualified or node_name == "PlanWithUnresolvedIdentifier":
            raise RejectedStatementError(
                "A query may read only the gold views, by their plain names."
            )
    result_df = spark.sql(query_text)
    analyzed_plan = result_df._jdf.queryExecution().analyzed()
    for node_name, node in _iter_plan_nodes(analyzed_plan):
        if node_name == "View":
            is_allowed = (
                node.isTempView()
                and node.desc().identifier().table() in _GOLD_VIEW_NAMES
            )
        else:
            is_allowed = (
                node_name in _INLINE_RELATION_NODES or node.children().nonEmpty()
            )
        if not is_allowed:
            raise RejectedStatementError("A query may read only the gold views.")
    plan_json = analyzed_plan.toJSON()
    if any(
        f'"class":"{class_name}"' in plan_json for class_name in _SIDE_EFFECT_CLASSES
    ):
        raise RejectedStatementError(
            "A query may not start programs or call Java methods."
        )
    return result_df


def _parse_query(spark: SparkSession, statement: str) -> tuple[str, JavaObject]:
    """Return the query text, without a trailing semicolon or the comments after it, and its unresolved plan."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    errors = []
    for end in (
        len(statement),
        *(match.start() for match in _TRAILING_SEMICOLON_PATTERN.finditer(statement)),
    ):
        try:
            parser.parsePlan(statement)
            return statement[:end], parser.parseQuery(statement[:end])
        except ParseException as error:
            errors.append(error)
    raise RejectedStatementError(
        f"Only a single read-only query is allowed: {errors[0]}"
    ) from errors[0]


def _iter_plan_nodes(plan: JavaObject) -> Iterator[tuple[str, JavaObject]]:
    """Yield (node name, node) for a plan and its subqueries, without descending into views."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node.nodeName(), node
        if node.nodeName() != "View":
            for children in (node.children(), node.innerChildren()):
                stack += map(children.apply, range(children.size()))


def ask(
    spark: SparkSession,
    statement: str,
    max_rows: int = MAX_ROWS,
    seconds: float = TIME_LIMIT_SECONDS,
) -> QueryResult:
    """Validate and run a statement, returning at most `max_rows` rows or the reason it was rejected or failed.

    If it times out after `seconds`, return an error result and cancel only this statement's jobs.
    """
    sc = spark.sparkContext
    job_tag = f"statement-{uuid.uuid4().hex}"
    future = Future()

    def execute() -> None:
        try:
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            future.set_result(_execute_statement(spark, statement, max_rows))
        except Exception as error:
            future.set_exception(error)

    def cancel_jobs() -> None:
        while not future.done():
            sc.cancelJobsWithTag(job_tag)
            wait([future], _CANCEL_INTERVAL_SECONDS)

    Thread(target=inheritable_thread_target(spark)(execute), daemon=True).start()
    if wait([future], seconds).done:
        return future.result()
    Thread(target=cancel_jobs, daemon=True).start()
    return QueryResult(
        "error",
        message=f"The statement was stopped at its time limit of {seconds} seconds.",
    )


def _execute_statement(
    spark: SparkSession, statement: str, max_rows: int
) -> QueryResult:
    try:
        return QueryResult(
            "ok", rows=read_only_query(spark, statement).limit(max_rows).collect()
        )
    except RejectedStatementError as rejection:
        return QueryResult("rejected", message=str(rejection))
    except (PySparkException, Py4JJavaError, ValueError, OverflowError) as error:
        return QueryResult("error", message=str(error))


class AthleteViews:
    """The gold views filtered to one athlete, registered in a separate session to isolate callers from each other.

    `read_tables` loads the silver tables in that session.
    """

    def __init__(
        self,
        spark: SparkSession,
        athlete_id: int,
        read_tables: Callable[[SparkSession], Tables],
    ):
        self._session = create_isolated_session(spark)
        publish_views(
            self._session, read_tables(self._session), operator.index(athlete_id)
        )

    def query(self, statement: str) -> DataFrame:
        """Return the lazy DataFrame from `read_only_query` for this athlete's views."""
        return read_only_query(self._session, statement)

    def ask(self, statement: str, seconds: float = TIME_LIMIT_SECONDS) -> QueryResult:
        """Run SQL written for a single athlete against this athlete's views."""
        return ask(self._session, statement, seconds=seconds)


def run_statements(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run statements in order and return the `status` and `rows_returned` count of each."""
    results = [ask(spark, statement) for statement in statements]
    row_counts = [
        None if result.rows is None else len(result.rows) for result in results
    ]
    columns = {
        "statement_no": pa.array(range(1, len(results) + 1), pa.int64()),
        "status": pa.array([result.status for result in results], pa.string()),
        "rows_returned": pa.array(row_counts, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))
