"""Count tokens with a real tokenizer, returning only the counts to Spark."""

import os
import re
from collections.abc import Callable, Iterator, Sequence, Sized
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kickstand.llm.batches import batch_by_size
from kickstand.llm.documents import text_or_empty

Encode = Callable[[list[str]], Sequence[Sized]]

# Keep each call small: a tokenizer's memory use is on the order of 100 times its input size.
_BYTES_PER_CALL = 128 * 1024


@dataclass(frozen=True)
class Boundary:
    """A split point that preserves tokenization. Text matched by `pattern` is discarded."""

    pattern: str
    between_all_words: bool = False

    def __or__(self, other: "Boundary") -> "Boundary":
        between_all_words = self.between_all_words or other.between_all_words
        return Boundary(f"{self.pattern}|{other.pattern}", between_all_words)


# For tokenizers that drop whitespace, attach a space to the next word, or prepend one to each text.
ANY_WHITESPACE = Boundary(r"[\x20\x09-\x0D]", between_all_words=True)
BEFORE_SPACE = Boundary(r"(?<=\w)(?= \w)")
AT_SPACE = Boundary(r"(?<=\w) (?=\w)")
NO_BOUNDARY = Boundary(r"(?!)")

# For texts without spaces, such as Chinese, Japanese or minified data: split before punctuation
# after an ASCII alphanumeric, kana or ideograph. Normalisation never merges or reclassifies these.
BEFORE_PUNCTUATION = Boundary(
    r"(?<=[0-9A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])(?=[,.;+/\u3001\u3002\uff0c])"
)

# Common phrases and whitespace edge cases where an unsafe boundary changes the token count.
_PROBE_TEXT = (
    "It is one of the best in the world, isn't it?  Of course 12 345 zxqv qjx\n\n\tif x:\r\n"
    "    return a_b \u0301e caf\u00e9 \u039f\u0394\u039f\u03a3 \u65e5\u672c \u8a9e\v\fend "
    "www.example.com/a.html,3.14;1,000+C++ e.g.\u65e5\u672c\u3001\u3067\u3059\u3002\u7684\uff0cx"
)


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    boundary: Boundary | None = None,
    piece_chars: int = 16_384,
    batch_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add `n_tokens`, the length of the encoded `text` without added special tokens or padding.

    `tokenizer_file` is a `tokenizers` .json or a `sentencepiece` .model file in `tokenizer_dir`,
    which defaults to `$TOKENIZER_DIR`. It is read on the driver and shipped with the tasks.

    Texts longer than `piece_chars` are split at the next safe `boundary`, which by default is
    detected by probing the tokenizer. A text with no boundary is encoded whole. Chunks are batched
    by `batch_bytes`, regardless of row count. If the tokenizer encodes words independently, each
    distinct word is encoded once per batch. None of this affects the counts, and there is no
    shuffle. A null or empty text has 0 tokens, and malformed UTF-8 is read as U+FFFD.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")) / tokenizer_file
    extension = path.suffix
    model_bytes = path.read_bytes()
    boundary = boundary or _detect_safe_boundary(_build_encoder(extension, model_bytes))

    @F.arrow_udf("long")
    def token_count(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(extension, model_bytes)
        count_fn = (
            _count_tokens_by_word if boundary.between_all_words else _count_tokens
        )
        for texts in arrow_batches:
            counts = np.zeros(len(texts), np.int64)
            chunks = (
                (row_index, chunk)
                for row_index, text in enumerate(texts)
                for chunk in _split_text(text.as_py(), boundary, piece_chars)
            )
            for batch in batch_by_size(
                chunks, lambda item: _size_in_bytes(item[1]), batch_bytes
            ):
                row_indices, chunk_texts = map(list, zip(*batch))
                np.add.at(counts, row_indices, count_fn(encode, chunk_texts))
            yield pa.array(counts)

    return docs.withColumn("n_tokens", token_count(F.make_valid_utf8(text_or_empty())))


def _build_encoder(extension: str, model_bytes: bytes) -> Encode:
    """Build a batch encoder that is single-threaded, since Spark already runs one task per core."""
    if extension == ".model":
        processor = SentencePieceProcessor(model_proto=model_bytes)
        return lambda texts: processor.encode(texts, num_threads=1)
    if extension != ".json":
        raise ValueError(
            f"a tokenizer file must end in .json or .model, not {extension!r}"
        )
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _detect_safe_boundary(encode: Encode) -> Boundary:
    """Find a split boundary that preserves the token count of every prefix of the probe text."""
    probes = [_PROBE_TEXT[:end] for end in range(1, len(_PROBE_TEXT) + 1)]
    expected = _count_tokens(encode, probes).tolist()

    def is_safe(boundary: Boundary) -> bool:
        return [
            _count_tokens(encode, [*_split_text(text, boundary, 1)]).sum()
            for text in probes
        ] == expected

    space_boundary = next(
        filter(is_safe, (ANY_WHITESPACE, BEFORE_SPACE, AT_SPACE)), None
    )
    if space_boundary is None:
        return NO_BOUNDARY
    return (
        space_boundary | BEFORE_PUNCTUATION
        if is_safe(space_boundary | BEFORE_PUNCTUATION)
        else space_boundary
    )


def _split_text(text: str, boundary: Boundary, piece_chars: int) -> Iterator[str]:
    start, pattern = 0, re.compile(boundary.pattern)
    while match := pattern.search(text, start + piece_chars):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def _size_in_bytes(text: str) -> int:
    return len(text.encode()) + 1


def _count_tokens(encode: Encode, texts: list[str]) -> np.ndarray:
    batches = batch_by_size(texts, _size_in_bytes, _BYTES_PER_CALL)
    return np.fromiter(
        (len(tokens) for batch in batches for tokens in encode(batch)), np.int64
    )


def _count_tokens_by_word(encode: Encode, texts: list[str]) -> np.ndarray:
    words = pc.ascii_split_whitespace(pa.array(texts))
    dict_encoded = pc.dictionary_encode(words.values)
    tokens_per_word = _count_tokens(encode, dict_encoded.dictionary.to_pylist())[
        dict_encoded.indices.to_numpy()
    ]
    return np.diff(np.append(0, tokens_per_word.cumsum())[words.offsets.to_numpy()])
