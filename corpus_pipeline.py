"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to later stages. Every stage except the last is a filter that returns
rows unchanged, and its output is materialized before the next stage starts. The first stage drops null and empty
texts, and the third drops duplicate rows. No stage truncates text, and all return an empty result for empty input.
Extra columns, regardless of name, pass through to the last stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession

from pacelake.llm.cotraining import drop_low_quality
from pacelake.llm.decontamination import drop_contaminated
from pacelake.llm.inputs import read_table, load_default_encoder
from pacelake.llm.packing import pack_documents
from pacelake.llm.repetition import drop_repetitive
from pacelake.llm.simhash import drop_near_duplicates
from pacelake.llm.tasks import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or highly repetitive. Null and empty texts count as too short."""
    return drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rated low quality by a classifier co-trained on these documents and their labels.

    Null text is scored as empty, and duplicate rows get the same result. If either class has no labels, keep all rows.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Null ids sort last, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids, packed into sequences of 2,048 tokens.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed separately.
    """
    return pack_documents(docs, load_default_encoder())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, writing each result as Parquet to the shared work directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = stored(stage(spark, df, sf_dir))
    return df
