"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import (
    WHITESPACE,
    join_document_results,
    digest,
    document_key,
    bind_once,
    text_or_empty,
)
from kickstand.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents from `text`.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing A-Z,
    and are always kept if the normalized line is shorter than `min_length` characters. Retained
    lines keep their original content and order. Adds `n_lines`, the original line count, and
    `dropped`, the zero-based positions of the removed lines.

    A line is counted at most once per row, and duplicate rows are counted separately. Null or empty
    text counts as one empty line and is unchanged. Text becomes empty if all its lines are removed.
    """
    lines = F.split(text_or_empty(), "\n")
    line_hashes = materialize(
        docs.select(
            document_key().alias("key"),
            F.transform(lines, lambda line: _line_hash(line, min_length)).alias(
                "hashes"
            ),
        )
    )
    common_hashes = materialize(
        line_hashes.select(
            F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash")
        )
        .groupBy("hash")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("hash")
    )
    dropped_positions = materialize(
        line_hashes.select("key", F.posexplode("hashes").alias("position", "hash"))
        .filter(F.isnotnull("hash"))
        .join(common_hashes, "hash", "semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: all_lines[position]), "\n"
        )

    return join_document_results(docs, document_key(), dropped_positions).withColumns(
        {
            "text": F.when(F.isnull("dropped"), F.col("text")).otherwise(
                bind_once(lines, rebuild_text)
            ),
            "dropped": F.coalesce("dropped", F.array()),
            "n_lines": F.size(lines).cast("long"),
        }
    )


def _line_hash(line: Column, min_length: int) -> Column:
    """Hash the normalized line to a string, since string arrays deduplicate in linear time."""

    def hash_trimmed_line(trimmed: Column) -> Column:
        # `lower` is much faster, but would also change non-ASCII letters.
        lowercased = F.when(
            F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)
        ).otherwise(
            F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
        )
        return F.when(F.length(trimmed) >= min_length, F.base64(digest(lowercased)))

    return bind_once(F.btrim(line, F.lit(WHITESPACE)), hash_trimmed_line)
