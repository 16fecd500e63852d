"""Queries that run each corpus operator with its production settings on the full tables in a data folder.

Each ``<NAME>_SQL`` constant is a plain DuckDB SQL reference for a query's leading columns, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rideshed.llm.decontamination import measure_contamination
from rideshed.llm.exact_duplicates import find_exact_duplicates
from rideshed.llm.language import fit_language_model, identify_languages
from rideshed.llm.licenses import scan_licenses
from rideshed.llm.main_text import extract_main_text
from rideshed.llm.mixing import cycle_weights, plan_mix
from rideshed.llm.positional_index import PositionalIndex
from rideshed.llm.repeated_passages import remove_repeated_passages
from rideshed.llm.sharding import assign_shards
from rideshed.llm.simhash import find_near_duplicates
from rideshed.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
N_SHARDS = 24
BENCHMARK_WINDOW = 10
PASSAGE_WINDOW = 20
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus; the rest is ``held_out``."""
    docs = read_table(spark, data_folder, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def license_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's declared license, if any, and all matched license notices."""
    return scan_licenses(read_table(spark, data_folder, "documents")).select(
        "doc_id", "license", "coverage", "matches"
    )


def html_extraction(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


LOWER_ASCII_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {LOWER_ASCII_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""


def exact_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map each document to the copy to keep among its exact duplicates, which is the one with the largest id."""
    return find_exact_duplicates(read_table(spark, data_folder, "documents"))


def toxicity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each document's toxicity, training on labels for two thirds of the corpus; the rest is ``held_out``."""
    docs = read_table(spark, data_folder, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(
        docs, read_table(spark, data_folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "cues"
    )


def simhash_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its transitive near-duplicate cluster."""
    clustered = find_near_duplicates(
        read_table(spark, data_folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clustered.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def sharding(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, with a checksum of each text after the shuffle.

    The layout is recomputed whenever the shard count changes, so ``grown_shard`` is always null.
    """
    return assign_shards(
        read_table(spark, data_folder, "documents").select("doc_id", "text"), N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


DECONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item, words[start:start + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start FROM items WHERE len(words) > 0)
), tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS start FROM docs
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM tokens
), hit AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS position
    FROM runs, (SELECT DISTINCT len(phrase) AS n FROM windows), windows
    WHERE run[:n] = phrase AND len(phrase) = n
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hit GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def decontamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    index = PositionalIndex.build(read_table(spark, data_folder, "documents"))
    return measure_contamination(
        index, read_table(spark, data_folder, "benchmark"), BENCHMARK_WINDOW
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position FROM docs
), runs AS (
    SELECT *, string_agg(word, ' ')
              OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM tokens
), judged AS (
    SELECT *, position + 20 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, position) > 1 AS later
    FROM runs
), covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS removed FROM judged
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY position) FILTER (NOT removed) AS kept
    FROM covered GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc_id)
"""


def substring_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_folder, "documents"), PASSAGE_WINDOW
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def source_mixing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, along with its source's target."""
    docs = read_table(spark, data_folder, "documents")
    return plan_mix(
        docs, cycle_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).report()
