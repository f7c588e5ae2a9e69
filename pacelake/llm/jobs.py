"""Jobs that run each operator on a source directory's `documents`, `labels`, `benchmark` and `embeddings` tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.collisions import CosineLshSearch
from pacelake.llm.cotraining import classify_quality
from pacelake.llm.decontamination import find_contamination
from pacelake.llm.embedding_dedup import cluster_embeddings
from pacelake.llm.inputs import read_table, load_default_encoder
from pacelake.llm.lexical_search import build_index
from pacelake.llm.licenses import scan_licenses, train_license_classifier
from pacelake.llm.merkle import Manifest, build_manifest
from pacelake.llm.packing import pack_documents
from pacelake.llm.pseudo_likelihood import train_and_score
from pacelake.llm.repetition import measure_repetition
from pacelake.llm.simhash import near_duplicate_groups
from pacelake.llm.tokens import resolve_vocabulary_path
from pacelake.llm.training_order import chunk_into_sequences, write_shards
from pacelake.llm.transcripts import format_transcripts, train_role_model
from pacelake.llm.wordpiece import PieceAutomaton, count_wordpieces
from pacelake.session import new_work_dir

REPETITION_SQL_FILE = Path(__file__).with_name("repetition_counts.sql")
RANKING_SQL_FILE = Path(__file__).with_name("bm25_ranking.sql")


def pseudo_likelihood_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    return train_and_score(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    return find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def chat_formatting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the free-form chats in `transcripts` (conv_id, transcript) into turns with roles and canonical text."""
    transcripts = read_table(spark, source_dir, "transcripts")
    return format_transcripts(transcripts, train_role_model(transcripts))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the license declared in each document."""
    return scan_licenses(
        read_table(spark, source_dir, "documents"), train_license_classifier()
    )


def word_piece_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece tokenization with a vocabulary size of 32,000."""
    automaton = PieceAutomaton.from_file(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_wordpieces(read_table(spark, source_dir, "documents"), automaton)


def repetition_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filters."""
    return measure_repetition(read_table(spark, source_dir, "documents"))


def balanced_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, source_dir, "documents"), load_default_encoder(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash, using 3-word shingles and a maximum Hamming distance of 2."""
    return near_duplicate_groups(
        read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2
    )


def training_shards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled shards of 2,048-token sequences, and return each sequence's location."""
    sequences = chunk_into_sequences(
        read_table(spark, source_dir, "documents"), load_default_encoder(tokenizer_dir)
    )
    return write_shards(sequences, output_dir or new_work_dir(spark), key)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, by co-training from the labeled documents."""
    return classify_quality(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "labels"),
    )


def benchmark_search(
    spark: SparkSession, source_dir: str, index_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Index all documents, and rank them by BM25 for each benchmark item."""
    index = build_index(read_table(spark, source_dir, "documents"), index_dir)
    return index.search(read_table(spark, source_dir, "benchmark"), k)


def dataset_manifest(
    spark: SparkSession, source_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of all documents, and return each document's inclusion proof."""
    docs = read_table(spark, source_dir, "documents")
    return build_manifest(docs, manifest_dir).audit(docs)


def manifest_audit(
    spark: SparkSession, source_dir: str, manifest_dir: str
) -> DataFrame:
    """Report which documents in an existing manifest are intact, changed or missing."""
    return Manifest(spark, manifest_dir).audit(
        read_table(spark, source_dir, "documents")
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read_table(spark, source_dir, "embeddings"), CosineLshSearch(threshold=0.98)
    )
