"""Salary estimation for vacancies."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log,
    nvl2,
)

from hirelake.functions.expressions import evaluate_once
from hirelake.functions.markup import clean_lines
from hirelake.functions.phrases import (
    HIGHEST_SALARY,
    LOWEST_SALARY,
    pay_range,
    valid_salary_or_null,
)
from hirelake.learning.features import add_prefix, with_features, distinct_words

_TYPICAL_SALARY = (LOWEST_SALARY * HIGHEST_SALARY) ** 0.5

# Number of times each field's words are repeated. A higher weight means less regularization.
_FIELD_WEIGHTS = {
    "name": 4,
    "level": 4,
    "location": 2,
    "source": 2,
    "company": 1,
    "description": 1,
}
_PRIOR_EXAMPLES = 15
# A small feature space lets the normal equation solver fit in a single pass over the data.
_NUM_FEATURES = 1024


def with_salary_features(vacancies: DataFrame) -> DataFrame:
    """Add a baseline log salary, ``anchor``, and the ``features`` used to predict the residual.

    A salary stated in the description is such a strong signal that it becomes the baseline, and
    its format (from, to, exact or range) is the only feature.
    """
    weighted_words = (
        flatten(array_repeat(add_prefix(distinct_words(field), lit(field)), weight))
        for field, weight in _FIELD_WEIGHTS.items()
    )
    pay_format_sql = """
        array_repeat(
            CASE WHEN pay.salary_to IS NULL THEN 'pay:from'
                 WHEN pay.salary_from IS NULL THEN 'pay:to'
                 WHEN pay.salary_from = pay.salary_to THEN 'pay:exact'
                 ELSE 'pay:range' END,
            20
        )"""
    stated_salary = valid_salary_or_null(coalesce("pay.salary_from", "pay.salary_to"))
    tokenized_df = (
        vacancies.withColumn(
            "pay", evaluate_once(pay_range(clean_lines(col("description"))))
        )
        .withColumn("anchor", log(coalesce(stated_salary, lit(_TYPICAL_SALARY))))
        .withColumn(
            "words", nvl2(stated_salary, expr(pay_format_sql), concat(*weighted_words))
        )
    )
    return with_features(tokenized_df, _NUM_FEATURES).drop("pay", "words")


@dataclass(frozen=True)
class SalaryModel:
    """Ridge regression on log salary, so each word has a multiplicative effect."""

    regression: LinearRegressionModel

    @classmethod
    def train(cls, evidence: DataFrame) -> Self:
        """Fit on rows from ``with_salary_features`` that have a ``salary``.

        Empty input produces a model that predicts the baseline.
        """
        # Round to binary fractions, which sum exactly, so the fit is independent of row order.
        label_sql = "round((ln(salary) - anchor) * 4096) / 4096 AS label"
        examples = evidence.selectExpr("features", label_sql)
        num_examples = examples.count()
        if not num_examples:
            placeholder_df = evidence.sparkSession.sql(
                "SELECT array('') AS words, 0D AS label"
            )
            examples = with_features(placeholder_df, _NUM_FEATURES)
            num_examples = 1
        estimator = LinearRegression(
            solver="normal",
            regParam=_PRIOR_EXAMPLES / num_examples,
            standardization=False,
            aggregationDepth=3,
        )
        return cls(estimator.fit(examples))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(LinearRegressionModel.load(path))

    def predict(self, evidence: DataFrame) -> DataFrame:
        """Replace the feature columns with an ``estimate`` clamped to the valid salary range."""
        raw_estimate = exp(col("anchor") + col("prediction"))
        estimate = least(
            greatest(raw_estimate, lit(LOWEST_SALARY)), lit(HIGHEST_SALARY)
        )
        scored_df = self.regression.transform(evidence).withColumn("estimate", estimate)
        return scored_df.drop("anchor", "features", "prediction")
