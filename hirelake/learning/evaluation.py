"""Evaluation metrics for predictions on held-out data."""

from pyspark.sql import DataFrame


def _join_held_out_labels(
    predictions: DataFrame, annotations: DataFrame, target: str
) -> DataFrame:
    test_labels = annotations.filter(f"fold = 'test' AND {target} IS NOT NULL")
    return predictions.selectExpr("fetch_id", f"{target} AS predicted").join(
        test_labels.selectExpr("fetch_id", f"{target} AS actual"), "fetch_id"
    )


def accuracy(predictions: DataFrame, annotations: DataFrame, target: str) -> dict:
    """Compute single-label accuracy on the test fold."""
    labelled_predictions = _join_held_out_labels(predictions, annotations, target)
    metrics = labelled_predictions.selectExpr(
        "count(*) AS rows", "avg(int(predicted = actual)) AS accuracy"
    )
    return metrics.first().asDict()


def f1_score(predictions: DataFrame, annotations: DataFrame, target: str) -> dict:
    """Compute micro-averaged multi-label precision, recall and F1 on the test fold."""
    counts = _join_held_out_labels(predictions, annotations, target).selectExpr(
        "count(*) AS rows",
        "sum(size(array_intersect(predicted, actual))) AS hits",
        "sum(size(predicted)) AS predicted",
        "sum(size(array_distinct(array_compact(actual)))) AS actual",
    )
    metrics = counts.selectExpr(
        "rows",
        "try_divide(hits, predicted) AS precision",
        "try_divide(hits, actual) AS recall",
        "try_divide(2 * hits, predicted + actual) AS f1",
    )
    return metrics.first().asDict()


def mean_absolute_error(estimates: DataFrame) -> dict:
    """Compute the mean absolute error of ``estimate`` over rows with a non-null ``salary``."""
    metrics = estimates.selectExpr(
        "count(salary) AS rows", "avg(abs(estimate - salary)) AS mean_error"
    )
    return metrics.first().asDict()
