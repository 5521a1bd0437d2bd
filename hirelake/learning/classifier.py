"""Text classifier shared by all supervised tasks."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, lit

from hirelake.learning.features import with_features
from hirelake.session import checkpoint_rows
from hirelake.sources.journal import Folder

MAX_LABELS = 1000
# Number of feature hashing buckets. Keep it small, as smoothing applies even to unused buckets.
NUM_FEATURES = 2**15


def add_fallback_example(examples: DataFrame, label: object) -> DataFrame:
    """Add a placeholder example so that a model with no other training data predicts ``label``."""
    return examples.union(
        examples.sparkSession.sql("SELECT array(''), ?", args=[label])
    )


@dataclass(frozen=True)
class WordClassifier:
    """Naive Bayes model that predicts ``label`` from a ``words`` array, fit in one aggregation."""

    bayes: NaiveBayesModel
    labels: list

    @classmethod
    def train(cls, examples: DataFrame, model_type: str, smoothing: float) -> Self:
        """Fit the model on examples with ``words`` and ``label`` columns.

        The 'complement' type (Rennie et al., 2003) suits long texts with many imbalanced
        classes; 'multinomial' suits short texts, where class priors matter.
        """
        examples = checkpoint_rows(examples)
        label_counts = dict(examples.groupBy("label").count().take(MAX_LABELS + 1))
        if not 0 < len(label_counts) <= MAX_LABELS:
            raise ValueError(
                f"the examples must have 1 to {MAX_LABELS} different labels"
            )
        labels = sorted(label_counts)
        indexed_examples = examples.withColumn(
            "label", array_position(lit(labels), col("label")) - 1
        )
        estimator = NaiveBayes(modelType=model_type, smoothing=smoothing)
        return cls(estimator.fit(with_features(indexed_examples, NUM_FEATURES)), labels)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.bayes.save(f"{path}/bayes")
        Folder(SparkSession.active(), path).create_text(
            "labels.json", json.dumps(self.labels)
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        labels = json.loads(
            Folder(SparkSession.active(), path).read_text("labels.json")
        )
        return cls(NaiveBayesModel.load(f"{path}/bayes"), labels)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``words`` with the predicted ``label`` and its probability, ``confidence``."""
        predictions = self.bayes.transform(with_features(df, self.bayes.numFeatures))
        return predictions.select(
            *(name for name in df.columns if name != "words"),
            lit(self.labels)[col("prediction").cast("int")].alias("label"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
