"""Exact BM25 search over a persisted inverted index, stratified by document length.

Documents are indexed within their input partition, into segments of bounded size. No text is shuffled, and the
postings of a very common term are spread across all segments. A search shuffles only the postings of its query terms.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import json
import math
import string
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacelake.llm.arrays import lengths_to_offsets
from pacelake.llm.postings import (
    MAX_DOCUMENTS,
    Bm25,
    Segment,
    count_terms,
    build_postings,
)
from pacelake.llm.tasks import Batches, clean_text, apply_text_udf, stored
from pacelake.llm.words import iter_blocks
from pacelake.operators.ranking import top_n_per_key
from pacelake.session import new_work_dir
from pacelake.sources.folders import Folder

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# About one in this many segments is searched first. A query's k-th best score there is its threshold for the rest.
PILOT_SHARE = 8

_METADATA_FILE = "index.json"


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    k1_tenths: int = 12,
    b_percent: int = 25,
    segment_bytes: int = 8 << 20,
) -> "LexicalIndex":
    """Build an index of `docs` in a new `folder`, which defaults to one under the shared work directory.

    A first pass counts documents and terms to determine the length normalisers. Null or empty texts have no terms, are
    excluded from the document count and never match. Texts are not truncated. Each row is indexed separately, including
    duplicates and rows with a null id. Extra columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", clean_text())
    doc_lengths_df = texts_df.select(
        apply_text_udf(lambda texts: {"n": count_terms(texts)}, "n long")["n"].alias(
            "n"
        )
    )
    doc_count, term_count = doc_lengths_df.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()
    scoring = Bm25(doc_count, term_count or 0, k1_tenths, b_percent)

    # Each segment has one row per term, plus a metadata row (null term) with its document ids and length strata.
    schema = StructType.fromDDL(
        f"""segment long, term string, df long, runs binary, places binary,
        doc_ids array<{texts_df.schema["doc_id"].dataType.simpleString()}>, normalisers array<long>"""
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Batches) -> Batches:
        for segment_index, segment_docs in enumerate(
            _iter_segments(batches, segment_bytes)
        ):
            segment_id = TaskContext.get().partitionId() << 32 | segment_index
            normalisers, postings = build_postings(
                segment_docs["text"].combine_chunks(), scoring
            )
            doc_ids = pa.ListArray.from_arrays(
                [0, len(segment_docs)], segment_docs["doc_id"].combine_chunks()
            )
            for batch in (
                pa.record_batch({"doc_ids": doc_ids, "normalisers": [normalisers]}),
                pa.record_batch(postings),
            ):
                yield _cast_to_schema(
                    batch.append_column(
                        "segment", pa.array(np.full(len(batch), segment_id))
                    ),
                    arrow_schema,
                )

    index_dir = Folder(spark, folder or new_work_dir(spark))
    stored(texts_df.mapInArrow(index_partition, schema), (index_dir / "segments").path)
    index_dir.publish(
        _METADATA_FILE,
        json.dumps({"scoring": asdict(scoring), "schema": schema.jsonValue()}),
    )
    return LexicalIndex(spark, index_dir.path)


class LexicalIndex:
    """A BM25 index loaded from a folder written by `build_index`."""

    def __init__(self, spark: SparkSession, folder: str):
        index_dir = Folder(spark, folder)
        metadata = json.loads(index_dir.read(_METADATA_FILE))
        self.scoring = Bm25(**metadata["scoring"])
        self._rows = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            (index_dir / "segments").path
        )

    def search(
        self, queries: DataFrame, k: int = 20, block_terms: int = 100_000
    ) -> DataFrame:
        """Return the `rank`, `doc_id` and `score` of the top `k` documents scoring above 0 for each query.

        `queries` has `item_id` and `text` columns. Terms are weighted by their frequency in the query. Ties are broken
        by ascending id, nulls last. Queries of any length and number are processed in blocks of about `block_terms`
        terms. Null or empty texts match nothing. Duplicate rows count once, and different texts with the same id,
        including null, form a single query. Extra columns are ignored, and empty input produces an empty result.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        term_counts_df = stored(_count_query_terms(queries))
        block_count = math.ceil(max(term_counts_df.count(), 1) / block_terms)
        postings_df = stored(
            self._rows.select("segment", "term", "df", "runs", "places").join(
                term_counts_df, "term", "left_semi"
            )
        )

        idf = F.floor(
            1000
            * F.log(F.lit(2.0 * self.scoring.documents + 2) / (2 * F.sum("df") + 1))
        )
        with_idf_df = term_counts_df.join(
            postings_df.groupBy("term").agg(idf.alias("rarity")), "term"
        ).where("rarity > 0")
        block_id = (
            F.pmod(F.xxhash64("query"), F.lit(block_count)).cast("int").alias("block")
        )
        terms_df = stored(
            with_idf_df.select(
                block_id,
                "query",
                "term",
                (F.col("rarity") * F.col("repeats")).alias("weight"),
            )
        )

        in_pilot = F.pmod(F.xxhash64("segment"), F.lit(PILOT_SHARE)) == 0
        all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))).alias(
            "block"
        )
        segments_df = self._rows.where("term IS NULL").select(
            "segment", all_block_ids, "doc_ids", "normalisers"
        )
        pilot_hits_df = self._hits(
            postings_df.where(in_pilot),
            segments_df.where(in_pilot),
            terms_df.withColumn("floor", F.lit(1)),
            k,
        )
        pilot_hits_df = stored(_rank_top_k(pilot_hits_df, k))
        thresholds_df = pilot_hits_df.where(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        terms_with_threshold_df = terms_df.join(thresholds_df, "query", "left").fillna(
            {"floor": 1}
        )
        remaining_hits_df = self._hits(
            postings_df.where(~in_pilot),
            segments_df.where(~in_pilot),
            terms_with_threshold_df,
            k,
        )
        top_k_df = _rank_top_k(
            remaining_hits_df.unionByName(pilot_hits_df.drop("rank")), k
        )
        return top_k_df.select(
            "query.item_id", F.col("rank").cast("int"), "doc_id", "score"
        )

    def _hits(
        self,
        postings_df: DataFrame,
        segments_df: DataFrame,
        terms_df: DataFrame,
        k: int,
    ) -> DataFrame:
        """Return the top hits per query and segment. Each task holds one segment and one query block at a time."""
        term_queries = F.collect_list(F.struct("query", "weight", "floor")).alias(
            "askers"
        )
        query_postings_df = postings_df.join(
            terms_df.groupBy("block", "term").agg(term_queries), "term"
        ).drop("term", "df")
        scoring = self.scoring

        def search_segment(postings: pa.Table, segment_metadata: pa.Table) -> pa.Table:
            return _search_segment(postings, segment_metadata, scoring, k)

        query_type = terms_df.schema["query"].dataType
        id_type = segments_df.schema["doc_ids"].dataType.elementType
        schema = (
            StructType()
            .add("query", query_type.toNullable())
            .add("doc_id", id_type)
            .add("score", "long")
        )
        cogrouped = query_postings_df.groupBy("segment", "block").cogroup(
            segments_df.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(search_segment, schema)


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Count each `term` per `query` as `repeats`. `query` wraps the id in a struct to make it a null-safe join key."""
    texts_df = queries.select(
        F.struct("item_id").alias("query"), clean_text()
    ).distinct()
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms_df = texts_df.select(
        "query",
        F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
            "term"
        ),
    )
    return terms_df.groupBy("query", "term").agg(F.count("*").alias("repeats"))


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        hits_df, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )


def _iter_segments(batches: Batches, segment_bytes: int) -> Iterator[pa.Table]:
    """Split a partition into tables of about `segment_bytes`, each sorted by id so row order breaks ties as ids do."""
    buffer: list[pa.Table] = []
    for batch in batches:
        for start in range(0, len(batch), MAX_DOCUMENTS):
            doc_ids = batch["doc_id"][start : start + MAX_DOCUMENTS]
            for texts in iter_blocks(
                batch["text"][start : start + MAX_DOCUMENTS],
                math.ceil(segment_bytes / 8),
            ):
                chunk = pa.table({"doc_id": doc_ids[: len(texts)], "text": texts})
                doc_ids = doc_ids[len(texts) :]
                is_full = sum(table.nbytes for table in buffer) >= segment_bytes
                if is_full or sum(map(len, buffer)) + len(chunk) > MAX_DOCUMENTS:
                    yield pa.concat_tables(buffer).sort_by("doc_id")
                    buffer = []
                buffer.append(chunk)
    if buffer:
        yield pa.concat_tables(buffer).sort_by("doc_id")


def _cast_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = (
        batch[name] if name in batch.column_names else pa.nulls(len(batch))
        for name in schema.names
    )
    return pa.record_batch(
        [column.cast(data_type) for column, data_type in zip(columns, schema.types)],
        schema=schema,
    )


def _search_segment(
    postings: pa.Table, segment_metadata: pa.Table, scoring: Bm25, k: int
) -> pa.Table:
    doc_ids = segment_metadata["doc_ids"][0].values
    normalisers = segment_metadata["normalisers"][0].values.to_numpy()
    runs, doc_positions = (
        postings[name].combine_chunks().cast(pa.binary()) for name in ("runs", "places")
    )
    segment = Segment(runs, doc_positions, normalisers, len(doc_ids), scoring)

    queries_by_term = postings["askers"].combine_chunks()
    query_terms = queries_by_term.flatten()
    term_indices = pc.list_parent_indices(queries_by_term).to_numpy()
    weights = query_terms.field("weight").to_numpy()
    thresholds = query_terms.field("floor").to_numpy()
    query_codes = (
        query_terms.field("query")
        .field("item_id")
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    rows_by_query = np.split(
        np.argsort(query_codes), lengths_to_offsets(np.bincount(query_codes))[1:]
    )[:-1]

    hits = [np.zeros((3, 0), np.int64)]
    for rows in rows_by_query:
        top_docs, scores = segment.best(
            term_indices[rows], weights[rows], k, thresholds[rows[0]]
        )
        hits.append(np.stack([np.full(len(top_docs), rows[0]), top_docs, scores]))
    query_rows, doc_indices, hit_scores = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "query": query_terms.field("query").take(query_rows),
            "doc_id": doc_ids.take(doc_indices),
            "score": hit_scores,
        }
    )
