"""Small synthetic corpora and helpers for the corpus operator tests."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "own_key",
    "found_key",
    "hash",
    "position",
    "start",
    "end",
    "size",
    "length",
    "lot",
    "bucket",
    "copies",
    "threshold",
    "target",
    "removed",
    "dropped",
    "fingerprint",
    "n_tokens",
    "N_Removed",
    "features",
    "quality",
    "score",
    "count",
    "row",
    "odd.name",
)

Doc = tuple[int | None, str | None]


def random_text(seed: object, length: int, vocabulary: int = 5000) -> str:
    """Generate `length` random words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def edge_case_documents() -> list[Doc]:
    """Return rows covering nulls, empty and long texts, unusual characters, duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "one"),
        (9005, "Ünï\u00a0cödé ΟΔΟΣ İ 日本語\u2028\U0001f6b2"),
        (9010, "nul\x00byte\x1c\x85 e\u0301 <|endoftext|>"),
        (9006, random_text("long", 70_000)),
        (9007, "x" * 3000),
        (9008, random_text("first under this id", 90)),
        (9008, random_text("second under this id", 90)),
        (9009, random_text("repeated row", 90)),
        (9009, random_text("repeated row", 90)),
        (None, random_text("no id", 90)),
        (None, random_text("repeated row", 90)),
        (None, None),
        (-(2**63), random_text("lowest id", 90)),
        (2**63 - 1, random_text("lowest id", 90)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and optional `source`, plus name-colliding columns."""
    df = make_df(spark, "doc_id long, text string, source string", rows)
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def flagged_ranges(flags: list[bool]) -> tuple[tuple[int, int], ...]:
    """Return the half-open range of each maximal run of true flags."""
    return tuple(match.span() for match in re.finditer(b"\x01+", bytes(flags)))


def overlapping_documents(
    seed: int, count: int, tokens: list[str], separator: str
) -> list[Doc]:
    """Generate documents from random slices of a few sources, so duplicates overlap arbitrarily."""
    rng = random.Random(seed)
    sources = [rng.choices(tokens, k=90) for _ in range(3)]

    def sample_slice() -> list[str]:
        start = rng.randrange(60)
        return rng.choice(sources)[start : start + rng.randrange(45)]

    def generate_text() -> str:
        parts = (
            sample_slice() + rng.choices(tokens, k=rng.randrange(25)) for _ in range(3)
        )
        return separator.join(token for part in parts for token in part)

    return [(doc_id, generate_text()) for doc_id in rng.sample(range(count), count)]
