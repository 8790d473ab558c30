"""Shared training utilities: deterministic partitioning and logistic models stored as tables."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default train/test split: models train on data before this timestamp and are tested on the rest.
TRAINING_CUTOFF = datetime(2025, 3, 14, tzinfo=UTC)

TRAINING_ROWS_PER_TASK = 100_000


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by `key`, so that seeded training is independent of the input layout."""
    num_partitions = max(1, math.ceil(row_count / TRAINING_ROWS_PER_TASK))
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals for storing model parameters."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(v).alias(n) for n, v in values.items())
    )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over named feature columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, key: str, features: Sequence[str], label: Column
    ) -> "LogisticModel":
        """Fit on the examples whose boolean `label` is not null.

        If either class is missing, the model predicts the smoothed positive rate for every row.
        """
        vector = array_to_vector(F.array(*features))
        train_df = examples.select(
            key, vector.alias("features"), label.cast("double").alias("label")
        )
        train_df = train_df.dropna(subset=["label"])
        count, positives = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, count):
            odds = (positives + 1) / (count - positives + 1)
            return cls(math.log(odds), dict.fromkeys(features, 0.0))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            repartition_deterministically(train_df, key, count)
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        schema = "intercept double, features array<string>, weights array<double>"
        params = spark.read.schema(schema).parquet(path).first()
        return cls(params.intercept, dict(zip(params.features, params.weights)))

    def save(self, spark: SparkSession, path: str) -> None:
        features = list(self.weights)
        weights = list(self.weights.values())
        params_df = create_single_row_df(
            spark, intercept=self.intercept, features=features, weights=weights
        )
        params_df.write.parquet(path)

    def probability(self) -> Column:
        """Return the predicted probability, rounded to six decimals to mask summation-order noise."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return F.bround(1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), 6)
