"""Loaders for the input tables and tokenizer shared by the jobs and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.llm.tokens import Encoder, resolve_vocabulary_path

END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE encoder (vocabulary size 50,257) used for sequence packing and training shards."""
    return Encoder(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT
    )
