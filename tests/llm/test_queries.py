"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kickstand.llm import queries
from kickstand.llm.substring_dedup import remove_repeated_passages
from kickstand.llm.suffix_dedup import remove_repeated_bytes
from kickstand.sources.inputs import table_path
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tests.stopping import fail_first_task_attempt, stopped_before

EXPECTED_SCHEMAS = {
    queries.length_bucket_batches: "doc_id:bigint,start:bigint,n_tokens:bigint,bucket_length:int,"
    "padding:bigint,batch_id:bigint,slot:int",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.common_line_removal: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.repeated_byte_removal: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "source:string,copies:int",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.repeated_passage_removal: "doc_id:bigint,n_words:bigint,n_removed:bigint,"
    "kept_sha256:string",
}
EXPECTED_SCHEMAS[corpus_pipeline.run] = EXPECTED_SCHEMAS[queries.length_bucket_batches]


@pytest.fixture(scope="module")
def corpus_dir(data_root, tmp_path_factory):
    """The smallest sample corpus, with edge-case rows and name-colliding columns added."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    sample_dir = data_root / "sf0.001"
    docs = pq.read_table(table_path(sample_dir, "documents"))
    edge_cases = [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_case_documents()
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_cases, docs.schema)])
    for name in COLLIDING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, table_path(data_dir, "documents"))
    pq.write_table(
        pq.read_table(table_path(sample_dir, "labels")), table_path(data_dir, "labels")
    )
    return data_dir


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, data_root, tmp_path, query
):
    for table in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(table_path(data_root / "sf0.001", table))
        pq.write_table(schema.empty_table(), table_path(tmp_path, table))
    result = query(spark, str(tmp_path))
    assert (
        result.collect() == []
        and result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.common_line_removal, queries.COMMON_LINE_REMOVAL_SQL),
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["lines", "passages"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(corpus_dir, "documents")).create_view(
            "documents"
        )
        assert_same_table(
            query(spark, corpus_dir), connection.sql(sql).to_arrow_table()
        )


def test_nearest_neighbours_reaches_90_percent_recall(spark, data_root):
    table = pq.read_table(table_path(data_root / "sf0.1", "embeddings"))
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0])
        for neighbour_id in ids[
            np.lexsort((ids, -(vectors @ vector), ids == query_id))[:20]
        ]
    }
    actual = row_multiset(
        queries.nearest_neighbours(spark, str(data_root / "sf0.1")),
        "query_id",
        "vec_id",
    )
    assert actual.total() == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.01"
    labels = pq.read_table(table_path(sample_dir, "labels"))
    true_labels = {row["doc_id"]: row["quality"] for row in labels.to_pylist()}
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        {"doc_id": i, "quality": quality ^ (i in held_out)}
        for i, quality in true_labels.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema),
        table_path(tmp_path, "labels"),
    )
    (tmp_path / "documents.parquet").symlink_to(table_path(sample_dir, "documents"))

    scored_rows = sorted(queries.quality_scores(spark, str(sample_dir)).collect())
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scored_rows
    test_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in test_rows} == held_out
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in test_rows
    ) >= 0.95 * len(test_rows)


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, corpus_dir, tmp_path
):
    with stopped_before("source_mixing"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    files_before_resume = set(tmp_path.rglob("*.parquet"))
    packed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    assert files_before_resume < set(tmp_path.rglob("*.parquet"))

    raw = pq.read_table(table_path(corpus_dir, "documents"))
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table in stage_outputs:
        assert (table.schema.names, table.schema.types) == (
            raw.schema.names,
            raw.schema.types,
        )
        assert all(
            set(table[name].to_pylist()) == {"extra"} for name in COLLIDING_COLUMN_NAMES
        )
    filtered, line_deduped, doc_deduped, mixed = (
        table.to_pylist() for table in stage_outputs
    )

    passed_ids = {row["doc_id"] for row in filtered}
    labels = pq.read_table(table_path(corpus_dir, "labels")).to_pylist()
    assert sum(
        (row["doc_id"] in passed_ids) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)

    def max_line_frequency(rows):
        lines = (
            line
            for row in rows
            for line in set((row["text"] or "").split("\n"))
            if line
        )
        return max(Counter(lines).values())

    assert len(line_deduped) == len(filtered) and max_line_frequency(
        line_deduped
    ) < 10 <= max_line_frequency(filtered)
    assert all(
        row["n_chars"] == len(row["text"])
        for row in line_deduped
        if row["text"] is not None
    )
    assert (
        len({row["text"] for row in doc_deduped})
        == len(doc_deduped)
        < len(line_deduped)
    )
    copies = Counter(row["text"] for row in mixed)
    assert (
        copies.keys() < {row["text"] for row in doc_deduped}
        and 1 < max(copies.values()) <= 3
    )
    assert sum(row.n_tokens for row in packed) == sum(
        len(words(row["text"])) for row in mixed
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:-1]])
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, corpus_dir, stage):
    docs = documents(spark, edge_case_documents())
    result = stage(spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    assert (
        set()
        < set(row_multiset(result, "doc_id", "text"))
        <= set(edge_case_documents())
    )


@pytest.mark.parametrize(
    "remove, first",
    [(remove_repeated_bytes, ""), (remove_repeated_passages, random_text(0, 100))],
    ids=["bytes", "passages"],
)
def test_removes_duplicates_despite_task_failures(spark, remove, first):
    docs = documents(
        spark,
        [(1, random_text(0, 100)), (2, random_text(1, 100)), (3, random_text(0, 100))],
    )
    cleaned_df = remove(fail_first_task_attempt(docs.select("doc_id", "text")))
    assert set(row_multiset(cleaned_df, "doc_id", "text")) == {
        (1, first),
        (2, random_text(1, 100)),
        (3, ""),
    }
