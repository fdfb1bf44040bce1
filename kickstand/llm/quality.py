"""Classify document quality with a Bradley-Terry ranking model and a quantile threshold.

The model assigns each text a raw score (the `merit` column), and one text is preferred to another
with probability sigmoid(difference of raw scores). Raw scores are only meaningful relative to each
other, so the decision threshold is set at a quantile of the raw scores in the corpus.
See Wettig et al., "QuRating: selecting high-quality data for training language models", 2024.
"""

import json
import math
import string
from collections import Counter
from dataclasses import asdict, dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import bounded_sample, utf8_bytes
from kickstand.sources.scratch import materialize

# Quality score of a document exactly at the decision threshold.
QUALITY_THRESHOLD = 0.3

# Maximum number of training documents per label, or of preference pairs.
MAX_EXAMPLES = 10_000

_PAIRS_PER_EXAMPLE = 4
_MIN_PAIRS = 10_000
_RIDGE_PENALTY = 1e-3
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
_BINS_PER_SCORE_UNIT = 64

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    bytes(set(string.punctuation.encode()) - set(b".,")),
    b"\n",
)
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES], float
)
_FEATURE_COUNT = len(_BYTE_CLASSES) + 8


@dataclass(frozen=True)
class Ranker:
    """A ranking model that is piecewise linear in each feature, with breakpoints at `knots`."""

    knots: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def fit(cls, preferred: np.ndarray, rejected: np.ndarray) -> "Ranker":
        """Minimize the logistic loss on pairwise feature differences using Newton's method."""
        if not len(preferred):
            return cls([np.zeros(1)] * _FEATURE_COUNT, np.zeros(0))
        quantiles = np.quantile(
            np.vstack([preferred, rejected]), _KNOT_QUANTILES, axis=0
        )
        knots = [np.unique(column) for column in quantiles.T]
        differences = _piecewise_linear_basis(
            preferred, knots
        ) - _piecewise_linear_basis(rejected, knots)
        weights = np.zeros(differences.shape[1])
        penalty = _RIDGE_PENALTY * len(differences)
        for _ in range(50):
            error_prob = 1 / (1 + np.exp(differences @ weights))
            gradient = penalty * weights - error_prob @ differences
            hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
            step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
            weights = weights - step
            if np.abs(step).sum() < 1e-6:
                break
        return cls(knots, weights)

    def merit(self, features: Column) -> Column:
        """Compute the raw score of each feature vector from `text_features`."""

        @F.arrow_udf("double")
        def compute_raw_scores(batch: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _piecewise_linear_basis(_to_feature_matrix(batch), self.knots)
                    * self.weights
                ).sum(axis=1)
            )

        return compute_raw_scores(features)


@dataclass(frozen=True)
class QualityModel:
    """A ranker and its minimum passing raw score, the `reject_share` quantile of a corpus."""

    ranker: Ranker
    threshold: float
    reject_share: float

    def score(self, raw_score: Column) -> Column:
        """Map a raw score to [0, 1] by a sigmoid equal to `QUALITY_THRESHOLD` at `threshold`."""
        return 1 / (
            1
            + (1 - QUALITY_THRESHOLD)
            / QUALITY_THRESHOLD
            * F.exp(self.threshold - raw_score)
        )

    def passes(self, text: Column | str = "text") -> Column:
        """Return whether the text meets the quality threshold."""
        return self.score(self.ranker.merit(text_features(text))) >= QUALITY_THRESHOLD

    def to_json(self) -> str:
        """Serialize the model to JSON so later jobs can apply it to other corpora."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, model_json: str) -> "QualityModel":
        """Deserialize a model produced by `to_json`."""
        fields = json.loads(model_json)
        ranker = fields.pop("ranker")
        return cls(
            Ranker([*map(np.array, ranker["knots"])], np.array(ranker["weights"])),
            **fields,
        )


def text_features(text: Column | str = "text") -> Column:
    """Extract language-agnostic features of the full text: byte classes, word lengths, repetition."""

    @F.arrow_udf("array<float>")
    def extract_batch_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_features(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return extract_batch_features(utf8_bytes(text))


def fit_preference_ranker(pairs: DataFrame, max_examples: int = MAX_EXAMPLES) -> Ranker:
    """Fit a ranker on up to `max_examples` text pairs in which `better` is preferred to `worse`."""
    sample = bounded_sample(pairs, F.struct("better", "worse"), max_examples)
    pair_features = sample.select(
        *(text_features(name).alias(name) for name in ("better", "worse"))
    )
    return Ranker.fit(
        *(
            _to_feature_matrix(column.combine_chunks())
            for column in pair_features.toArrow().columns
        )
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    ranker: Ranker | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> tuple[QualityModel, DataFrame]:
    """Fit a model and return it with `doc_id`, `score` and `predicted` for each row of `docs`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Unless a `ranker` is given, one
    is fitted on a sample of `max_examples` documents per label, pairing each positive example with
    several negatives. Scores depend only on the text. The threshold is the `reject_share` quantile
    of all documents' raw scores, or by default the quantile that minimizes classification errors
    over all labels. Equal raw scores always get the same prediction.

    Null labels, labels without an id and conflicting labels are ignored. Without examples of both
    classes there are no preference pairs, and every document passes. Null and empty texts are
    scored as an all-zero feature vector.
    """
    valid_labels = materialize(
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
        .drop("highest")
    )
    doc_features = materialize(docs.select("doc_id", text_features().alias("features")))
    ranker = ranker or _fit_label_ranker(
        materialize(doc_features.join(valid_labels, "doc_id")), max_examples
    )
    raw_scores = materialize(
        doc_features.select("doc_id", ranker.merit(F.col("features")).alias("merit"))
    )
    model = QualityModel(
        ranker,
        *_compute_threshold(
            raw_scores.join(valid_labels, "doc_id", "left"), reject_share
        ),
    )
    scores = raw_scores.select("doc_id", model.score(F.col("merit")).alias("score"))
    return model, scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows that pass `classify_quality`, recomputing features to avoid shuffling texts."""
    model, _ = classify_quality(docs, labels, reject_share)
    return docs.filter(model.passes())


def _fit_label_ranker(labelled_docs: DataFrame, max_examples: int) -> Ranker:
    def sample_features(label: int) -> np.ndarray:
        examples = labelled_docs.filter(F.col("quality") == label)
        sample = bounded_sample(examples, F.struct("doc_id", "features"), max_examples)
        return _to_feature_matrix(sample.toArrow()["features"].combine_chunks())

    positives = sample_features(1)
    negatives = sample_features(0)
    if not len(positives) or not len(negatives):
        return Ranker.fit(positives[:0], negatives[:0])
    num_pairs = max(
        _MIN_PAIRS, _PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
    )
    shuffled_indices = np.random.default_rng(0).permutation(num_pairs)
    return Ranker.fit(
        positives[np.arange(num_pairs) % len(positives)],
        negatives[shuffled_indices % len(negatives)],
    )


def _compute_threshold(
    raw_scores: DataFrame, reject_share: float | None
) -> tuple[float, float]:
    """Compute the threshold and the fraction of documents below it from a raw score histogram.

    Basis values lie in [0, 1], so the weights bound the raw scores and hence the number of bins.
    """
    histogram = raw_scores.groupBy(F.floor(F.col("merit") * _BINS_PER_SCORE_UNIT)).agg(
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    rows = sorted(map(tuple, histogram.collect()))
    if not rows:
        return 0.0, 0.0
    bins, *counts = np.array(rows).T
    # Index n of each array corresponds to the cutoff that rejects the n lowest bins.
    rejected, false_negatives, true_negatives = (
        np.append(0, count.cumsum()) for count in counts
    )
    lower_bounds = np.append(bins[0] - _BINS_PER_SCORE_UNIT, bins + 1)
    upper_bounds = np.append(bins, bins[-1] + _BINS_PER_SCORE_UNIT)
    if reject_share is not None:
        first = last = (
            np.searchsorted(rejected, reject_share * rejected[-1], "right") - 1
        )
    elif false_negatives[-1] and true_negatives[-1]:
        errors = false_negatives + true_negatives[-1] - true_negatives
        # Optimal cutoffs with no labelled document between them tie. The midpoint maximizes margin.
        first = errors.argmin()
        last = np.flatnonzero(
            (false_negatives == false_negatives[first])
            & (true_negatives == true_negatives[first])
        )[-1]
    else:
        first = last = 0
    threshold_bin = (lower_bounds[first] + upper_bounds[last]) // 2
    rejected_fraction = rejected[np.searchsorted(bins, threshold_bin)] / rejected[-1]
    return float(threshold_bin / _BINS_PER_SCORE_UNIT), float(rejected_fraction)


def _extract_features(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * _FEATURE_COUNT
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_trigrams = max(len(words) - 2, 0)
    num_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *(_BYTE_CLASS_MASKS @ byte_counts / len(text)).tolist(),
        math.log(len(words)),
        math.log(word_lengths.sum() / len(words)),
        np.count_nonzero(word_lengths <= 3) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (num_trigrams - num_distinct_trigrams) / len(words),
        1 - len(set(lines)) / len(lines),
    ]


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _FEATURE_COUNT).astype(float)


def _piecewise_linear_basis(
    features: np.ndarray, knots: list[np.ndarray]
) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    ramps = (
        (column[:, None] - edges[:-1]) / np.diff(edges)
        for column, edges in zip(features.T, knots)
    )
    return np.hstack([np.clip(ramp, 0, 1) for ramp in ramps])
