"""Test token counts against a reference that encodes each text without splitting or batching."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import FixedLength

from kickstand.llm import token_counts
from kickstand.llm.batches import batch_by_size
from kickstand.llm.token_counts import (
    ANY_WHITESPACE,
    AT_SPACE,
    BEFORE_PUNCTUATION,
    BEFORE_SPACE,
    with_token_counts,
)
from tests.llm.corpora import documents, edge_case_documents

BOUNDARIES = {
    "word_bpe_49k.json": ANY_WHITESPACE | BEFORE_PUNCTUATION,
    "byte_bpe_50k.json": BEFORE_SPACE | BEFORE_PUNCTUATION,
    "piece_bpe_32k.model": AT_SPACE,
}
TEXT_FRAGMENTS = [*"   \n\t\u00a0\u0301Σ7_語", "the", "'s", "<|endoftext|>"]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counter(path):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", BOUNDARIES)
def test_splitting_and_batching_preserve_token_counts(spark, name):
    rng = random.Random(0)
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n))) for n in range(200)
    ]
    counts_df = with_token_counts(
        documents(spark, rows), name, piece_chars=9, batch_bytes=3000
    )
    count_tokens = reference_token_counter(get_tokenizer_path(name))
    actual = counts_df.collect()
    assert [row.n_tokens for row in actual] == [
        count_tokens(text or "") for _, text in rows
    ]


@pytest.mark.parametrize("name", BOUNDARIES)
def test_detects_safe_boundary_by_probing_tokenizer(name):
    path = get_tokenizer_path(name)
    encode = token_counts._build_encoder(path.suffix, path.read_bytes())
    assert token_counts._detect_safe_boundary(encode) == BOUNDARIES[name]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_text_without_spaces_is_encoded_in_small_chunks(spark, name):
    fragments = [
        *"日本語のア。、,.;+/'7İΣ\u0301\u3099\uff0c",
        "com",
        "'s",
        "<|endoftext|>",
    ]
    text = "".join(random.Random(1).choices(fragments, k=20_000))
    assert max(map(len, token_counts._split_text(text, BOUNDARIES[name], 1))) < 500
    counts_df = with_token_counts(documents(spark, [(1, text)]), name, piece_chars=1)
    assert counts_df.first().n_tokens == reference_token_counter(
        get_tokenizer_path(name)
    )(text)


def test_tokenizer_without_safe_boundaries_encodes_full_text_without_truncation(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    text = "the other one " * 50
    tokenizer.pre_tokenizer = FixedLength(4)
    expected = len(tokenizer.encode(text).ids)
    tokenizer.enable_truncation(8)
    tokenizer.save(str(tmp_path / "blocks.json"))
    docs_df = documents(spark, [(1, text)])
    counts_df = with_token_counts(docs_df, "blocks.json", tmp_path, piece_chars=5)
    assert counts_df.first().n_tokens == expected


def test_malformed_bytes_count_as_the_replacement_character(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'6120FF') AS text")
    expected = reference_token_counter(get_tokenizer_path("word_bpe_49k.json"))(
        "a \N{REPLACEMENT CHARACTER}"
    )
    assert (
        with_token_counts(docs_df, "word_bpe_49k.json").select("n_tokens").first()[0]
        == expected
    )


def test_batches_are_filled_by_size_not_by_count():
    assert list(batch_by_size([1, 1, 1, 9, 2, 2], int, 4)) == [[1, 1, 1], [9], [2, 2]]
