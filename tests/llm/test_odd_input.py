"""Test all operators and pipeline stages on nulls, extreme values, duplicates, column conflicts and empty input."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from pacelake.llm import jobs
from pacelake.llm.inputs import read_table
from pacelake.llm.transcripts import format_transcripts, train_role_model
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST, make_df, values
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

ITEM = make_prose(30, 7)
LONG_TEXT = f"{make_prose(400_000, 1)} {ITEM}.\nReleased under the MIT License."
LONG_ID, REPEATED_ID, INVALID_ID = 100, 101, 102
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (LONG_ID, LONG_TEXT),
    *[(REPEATED_ID, make_prose(80, 2))] * 2,
    (None, make_prose(80, 3)),
]

# Names of columns that the operators create themselves.
CONFLICTING_COLUMNS = "kept fields features fingerprint key row copy pool matches quality salt root ids turns chat slot".split()


def parsed_chats(spark, source_dir: str) -> DataFrame:
    transcripts = read_table(spark, source_dir, "documents").withColumn(
        "transcript", F.col("text")
    )
    return format_transcripts(
        transcripts, train_role_model(transcripts, rounds=1), keys=("doc_id",)
    )


# Jobs that return one row per document, mapped to SQL predicates for (null or empty text, very long text).
PER_DOCUMENT_JOBS = {
    jobs.pseudo_likelihood_scores: (
        "log_likelihood = 0 AND pseudo_perplexity IS NULL",
        "n_tokens > 400000",
    ),
    jobs.benchmark_contamination: (
        "NOT contaminated",
        "get(matches, 0).end_word = 400030",
    ),
    parsed_chats: ("n_turns = 0 AND text = ''", "text LIKE '%MIT License.<|im_end|>_'"),
    jobs.license_scan: ("license = 'unknown'", "license = 'MIT'"),
    jobs.word_piece_counts: ("n_tokens = 0", "n_words = 400035"),
    jobs.repetition_rules: (
        "n_words = 0 AND base_failed AND NOT kept",
        "n_words = 400035 AND kept",
    ),
    jobs.simhash_groups: (
        "fingerprint = repeat('0', 16) AND component_id = 0",
        "component_id = doc_id",
    ),
    jobs.quality_scores: (
        "quality_score BETWEEN 0 AND 1",
        "quality_score BETWEEN 0 AND 1",
    ),
}


def write_source(spark, output_dir, docs: DataFrame) -> str:
    extra_cols = dict.fromkeys(
        ["source", "lang"], F.lit(None).cast("string")
    ) | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    tables = {
        "documents": docs.withColumns(extra_cols),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            [(0, 0), (8, 0), (LONG_ID, 1), (REPEATED_ID, 1), (3, None)],
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, ITEM), (None, None)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    invalid_utf8_df = spark.sql(f"SELECT {INVALID_ID}L, string(X'61FF20C3')")
    docs = make_df(spark, "doc_id long, text string", ROWS).union(invalid_utf8_df)
    return write_source(spark, tmp_path_factory.mktemp("odd"), docs)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_source(
        spark,
        tmp_path_factory.mktemp("empty"),
        make_df(spark, "doc_id long, text string", []),
    )


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    return write_source(
        spark,
        tmp_path_factory.mktemp("blank"),
        make_df(spark, "doc_id long, text string", [(0, None)]),
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_per_document_jobs_handle_edge_case_rows(spark, odd_dir, job):
    result = spark.createDataFrame(job(spark, odd_dir).toArrow())
    empty_text_predicate, long_text_predicate = PER_DOCUMENT_JOBS[job]
    assert values(result, "doc_id") == [
        None,
        *(doc_id for doc_id, _ in ROWS[:-1]),
        INVALID_ID,
    ]
    assert result.where(f"doc_id < 3 AND {empty_text_predicate}").count() == 3
    assert result.where(f"doc_id = {LONG_ID} AND {long_text_predicate}").count() == 1
    first, second = result.where(f"doc_id = {REPEATED_ID}").collect()
    assert first.asDict() == second.asDict() or first.asDict() == pytest.approx(
        second.asDict()
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.balanced_packing, "length"), (jobs.training_shards, "n_tokens")],
)
def test_packing_and_sharding_preserve_token_count(
    spark, odd_dir, plain_ids, job, column
):
    texts = [*(text for _, text in ROWS), "a\ufffd \ufffd"]
    assert sum(values(job(spark, odd_dir), column)) == sum(
        len(plain_ids(text)) for text in texts
    )


@pytest.mark.parametrize(
    "job", [*PER_DOCUMENT_JOBS, jobs.balanced_packing, jobs.training_shards]
)
def test_empty_input_returns_no_rows_and_single_null_text_returns_one(
    spark, empty_dir, blank_dir, job
):
    empty_result = job(spark, empty_dir).toArrow()
    null_result = job(spark, blank_dir).toArrow()
    assert (empty_result.num_rows, null_result.num_rows) == (
        0,
        1,
    ) and empty_result.schema == null_result.schema


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_unmodified_subset_of_input(spark, odd_dir, stage):
    docs = read_table(spark, odd_dir, "documents")
    filtered_df = spark.createDataFrame(stage(spark, docs, odd_dir).toArrow())
    assert filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
    assert {None, REPEATED_ID} <= set(values(filtered_df, "doc_id"))


def test_pipeline_packs_each_valid_document_once(spark, odd_dir):
    assert values(corpus_pipeline.run(spark, odd_dir).where("start = 0"), "doc_id") == [
        None,
        REPEATED_ID,
    ]


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.quality_rules, corpus_pipeline.decontamination]
)
def test_filter_stage_evaluates_udf_once_without_shuffle(spark, odd_dir, stage):
    with temporary_settings(spark, NO_BROADCAST):
        filtered_df = stage(spark, read_table(spark, odd_dir, "documents"), odd_dir)
        plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w*Exchange|\w*EvalPython", plan) == ["ArrowEvalPython"]
