"""Queries that run each operator on a full table in a data directory, with production parameters.

For operators that rewrite text, the query returns counts and a digest instead of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.documents import text_or_empty
from kickstand.llm.line_dedup import drop_common_lines
from kickstand.llm.mixing import plan_mix, round_robin_weights
from kickstand.llm.multi_index import MultiIndex
from kickstand.llm.packing import pack_into_batches
from kickstand.llm.quality import classify_quality
from kickstand.llm.simhash import near_duplicate_groups
from kickstand.llm.substring_dedup import remove_repeated_passages
from kickstand.llm.suffix_dedup import remove_repeated_bytes
from kickstand.llm.token_counts import with_token_counts
from kickstand.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table from a data directory, excluding the held-out split."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all words into batches, using the length buckets that minimise padding."""
    return pack_into_batches(read_documents(spark, data_dir), max_length=CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return MultiIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    return drop_common_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
    FROM (
        SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
    )
), counted AS (
    SELECT normal, normal <> '' AND count(DISTINCT doc) >= 10 AS common FROM lines GROUP BY normal
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
        AS kept_sha256
FROM lines JOIN counted USING (normal)
GROUP BY doc, doc_id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    return with_token_counts(read_documents(spark, data_dir), TOKENIZER_FILE).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels from training."""
    labels = read_training_labels(spark, data_dir)
    _, scored = classify_quality(read_documents(spark, data_dir), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix the size of the corpus."""
    mix_plan = plan_mix(
        read_documents(spark, data_dir), round_robin_weights(*SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in earlier documents."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join("kept_words", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc, doc_id, len(parts) AS n_words, unnest(parts) AS word,
        generate_subscripts(parts, 1) AS place
    FROM split
), passages AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
), starts AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS again
    FROM passages
), covered AS (
    SELECT doc, place, word, coalesce(bool_or(again) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW), false) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id
"""
