"""An additive model with one weight per level of each feature.

MLlib fits it on one weighted row per combination of levels. The fitted model is a few hundred
numbers, and scoring is an array lookup per feature inside generated code.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.models.features import Feature
from kickstand.operators.reshape import constant_rows
from kickstand.sources.scratch import materialize

# Weights are rounded, so that the order in which tasks add up their sums leaves no trace.
_DECIMALS = 4


@dataclass(frozen=True)
class Scorecard:
    """An `intercept`, and for each feature the `weights` of its levels."""

    intercept: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Mapping[str, Feature],
        label: Column,
        estimator: LogisticRegression | LinearRegression,
        prior_labels: Sequence[float],
    ) -> "Scorecard":
        """Fit `estimator` to a `label` that has few distinct values.

        Each of `prior_labels` counts as one more row, without features. They keep the fit defined
        when there are no rows, or no two labels.
        """
        levels = (feature.level.alias(name) for name, feature in features.items())
        cells = materialize(
            rows.groupBy(*levels, label.cast("double").alias("label")).count()
        )
        terms = F.array(
            *(F.concat(F.lit(f"{name}="), F.col(name)) for name in features)
        )
        priors = constant_rows(
            rows.sparkSession, ["label"], [(value,) for value in prior_labels]
        )
        examples = cells.select("label", "count", terms.alias("terms")).union(
            priors.select("label", F.lit(1), F.array())
        )
        vocabulary = [
            f"{name}={i}" for name, f in features.items() for i in range(f.size)
        ]
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
        model = estimator.fit(
            encoder.transform(examples), {estimator.weightCol: "count"}
        )

        fitted = iter(model.coefficients.toArray().round(_DECIMALS).tolist())
        weights = {
            name: list(islice(fitted, feature.size))
            for name, feature in features.items()
        }
        return cls(round(model.intercept, _DECIMALS), weights)

    def score(self, features: Mapping[str, Feature]) -> Column:
        """The intercept plus the weights of a row's levels."""
        points = (
            F.get(F.lit(self.weights[name]), f.level) for name, f in features.items()
        )
        return sum(points, F.lit(self.intercept))

    def to_json(self) -> str:
        """The model as text."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Scorecard":
        """The model that `to_json` wrote."""
        return cls(**json.loads(text))
