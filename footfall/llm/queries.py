"""Queries that run the operators with default settings on a directory of corpus tables, with reference SQL for some."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from footfall.llm import bpe, warc
from footfall.llm.batches import make_arrow_udf
from footfall.llm.columns import hint_broadcast_or_hash_join
from footfall.llm.decontamination import find_leaks
from footfall.llm.exact_dedup import mark_exact_duplicates
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.lm_scoring import cross_entropy_difference
from footfall.llm.near_dedup import group_near_duplicates
from footfall.llm.repeated_spans import remove_repeated_spans
from footfall.llm.tables import is_held_out, read_table
from footfall.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from footfall.workspace import new_temp_path, materialize_to_parquet


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the spans that already occurred earlier in the corpus."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY characters DESC, doc_id)
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
        "score",
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language; ``accepted_lang`` repeats it unless the distance is too large."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "accepted_lang",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and list the matching items."""
    docs_with_leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs_with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of near duplicates."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(1, total - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reachable JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with those labelled high quality as the target; lower is better."""
    labels = read_table(spark, data_dir, "labels").where(col("quality") == 1)
    target_labels = hint_broadcast_or_hash_join(
        materialize_to_parquet(
            labels.select("doc_id", "quality").distinct(), "good-documents"
        )
    )
    docs = read_table(spark, data_dir, "documents").join(
        target_labels, "doc_id", "left"
    )
    return cross_entropy_difference(docs, col("quality") == 1)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives to the shared directory, then read them back and build a page index."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir)).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       true AS is_intact
FROM referring
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE; return the token count and digests of the token ids and decoded text."""

    def hash_token_ids(token_ids: pa.Array) -> list:
        return [
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ]
        ]

    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.load_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(spark, "digest string", hash_token_ids)("token_ids")[
            "digest"
        ].alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
