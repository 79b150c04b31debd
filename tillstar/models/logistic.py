"""Frequency-weighted logistic regression shared by the classifiers.

A case is a distinct combination of categorical and coarsely bucketed values, so one scan
aggregates any number of rows into a small table of cases. Training iterates over that table only,
and scoring evaluates the model once per case.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from tillstar.operators.joins import lookup_join
from tillstar.storage import (
    latest_version_path,
    materialize,
    next_version_path,
    publish_version,
)

# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 2**14
REG_PARAM = 1e-3

_VERSION_PREFIX = "version_"


def log2_bucket(col_name: str) -> Column:
    """Bucket a column's absolute value on a log2 scale."""
    return floor(log2(F.abs(col(col_name).cast("double")) + 1))


@dataclass(frozen=True)
class Classifier:
    """A classifier defined by grouping columns (``case``) and string or numeric features (``terms``)."""

    case: Mapping[str, Column]
    terms: Mapping[str, Column]

    def train(self, df: DataFrame, label_col: str, model_path: str) -> bool:
        """Fit the boolean ``label_col`` and save the model as the next version under ``model_path``.

        Returns True if a model was saved, or False if there are no labelled rows.
        """
        cases = materialize(
            df.dropna(subset=label_col)
            .withColumns(dict(self.case))
            .groupBy(*self.case, col(label_col).cast("double").alias("label"))
            .agg(count("*").alias("weight"))
        )
        if cases.isEmpty():
            return False
        estimator = LogisticRegression(
            weightCol="weight", family="binomial", regParam=REG_PARAM, tol=1e-5
        )
        spark = df.sparkSession
        version_path = next_version_path(spark, f"{model_path}/{_VERSION_PREFIX}")
        estimator.fit(self._with_features(cases)).save(version_path)
        publish_version(spark, version_path)
        return True

    def score(
        self, df: DataFrame, model_path: str, output_col: str, row_key: Sequence[str]
    ) -> DataFrame:
        """Add the latest model's probability as ``output_col``; null if any input is null."""
        rows_with_case = df.withColumns(dict(self.case))
        cases = self._with_features(rows_with_case.select(*self.case).distinct())
        version_path = latest_version_path(
            df.sparkSession, f"{model_path}/{_VERSION_PREFIX}"
        )
        if version_path is None:
            raise FileNotFoundError(f"No model has been stored at {model_path}.")
        scored = LogisticRegressionModel.load(version_path).transform(cases)
        probabilities = materialize(
            scored.select(
                *self.case, vector_to_array("probability")[1].alias(output_col)
            )
        )
        return lookup_join(
            rows_with_case, probabilities, list(self.case), row_key, "left"
        ).select(*df.columns, output_col)

    def _with_features(self, cases: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(self.terms),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        return hasher.transform(cases.withColumns(dict(self.terms)))
