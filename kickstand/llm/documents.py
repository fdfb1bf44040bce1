"""Shared column expressions and join helpers for document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Maximum in-memory size of results to broadcast. Above this, both sides of the join are shuffled.
MAX_BROADCAST_BYTES = 32 * 2**20

WHITESPACE = " \t\n\v\f\r"
_WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(column, F.lit(""))


def utf8_bytes(column: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def split_words(column: Column | str = "text") -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(column), F.lit(_WORD), 0)


def word_count(column: Column | str = "text") -> Column:
    """Count the words in the text."""
    return F.size(split_words(column)).cast("long")


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a text. A 64-bit hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Build the key that joins results back to a document, even if its id is null or duplicated.

    Only rows with the same id and text share a key, so duplicate texts alone do not cause skew.
    """
    return digest(
        F.concat(
            text_or_empty(F.col("doc_id").cast("string")), F.lit(":"), text_or_empty()
        )
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`, so array functions do not recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized `df` is small in memory, else a sort-merge join.

    By default Spark decides by file size. Duplicates compress so well that gigabytes of texts, or
    of arrays derived from them, could fall below the broadcast threshold.
    """
    size_bytes = (
        df.agg(F.sum(_estimate_size_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> DataFrame:
    """Left join materialized `results` to `docs`, matching `key` to `results.key` null-safely."""
    result_columns = [name for name in results.columns if name != "key"]
    left_key = unique_column_name(docs, "own_key")
    right_key = unique_column_name(docs, "found_key")
    left = docs.withColumn(left_key, key).drop(*result_columns)
    right = with_join_hint(results).withColumnRenamed("key", right_key)
    return left.join(right, F.col(left_key).eqNullSafe(F.col(right_key)), "left").drop(
        left_key, right_key
    )


def bounded_sample(df: DataFrame, sample_key: Column | str, limit: int) -> DataFrame:
    """Sample up to `limit` rows deterministically, taking the lowest hashes of `sample_key`."""
    normalized_hash = F.pmod(F.xxhash64(sample_key), F.lit(2**53)) / 2**53
    # Pre-filter to keep the final top-k small regardless of the number of upstream tasks.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(limit)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate size conservatively: 8 bytes per fixed-width value, else a header plus contents."""
    header_bytes = F.lit(24).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            header_bytes,
        )
    if isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_size_bytes(element, data_type.elementType)
        )
        return F.coalesce(
            F.aggregate(sizes, header_bytes, lambda total, size: total + size),
            header_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(header_bytes + F.octet_length(value), header_bytes)
    return F.lit(8)
