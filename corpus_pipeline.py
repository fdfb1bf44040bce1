"""From raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
previous stage's full output. All but the last preserve their input columns, including extra ones.
See each stage's operator for how it handles nulls, empty texts and duplicate rows.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.line_dedup import drop_common_lines
from kickstand.llm.mixing import plan_mix, apply_mix_plan, round_robin_weights
from kickstand.llm.packing import pack_into_batches
from kickstand.llm.quality import drop_low_quality
from kickstand.llm.queries import (
    CONTEXT_TOKENS,
    SOURCE_WEIGHTS,
    read_documents,
    read_training_labels,
)
from kickstand.llm.simhash import drop_near_duplicates
from kickstand.session import build_session
from kickstand.sources.folders import Folder
from kickstand.sources.scratch import scratch_path
from kickstand.sources.tables import create_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, keeping all rows and updating `n_chars`."""
    cleaned_df = _apply_preserving_columns(docs, drop_common_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep their original id."""
    weights = round_robin_weights(*SOURCE_WEIGHTS)
    return _apply_preserving_columns(
        docs, lambda df: apply_mix_plan(plan_mix(df, weights))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training batches and return one row per sequence."""
    return pack_into_batches(docs, max_length=CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Each stage writes to a subdirectory of `target`, which defaults to a shared session scratch path.
    Rerunning with the same `target` resumes after the last completed stage.
    """
    target = Folder(spark, target or scratch_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = target / name
        if not stage_dir.exists():
            create_table(stage(spark, docs, sf_dir), stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator` and return only the input columns, aliasing extras to avoid collisions."""
    operator_columns = ["doc_id", "text", "source"]
    aliases = [
        name if name in operator_columns else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="the folder that gets one subfolder per stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.target)
