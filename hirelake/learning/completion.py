"""Use trained models to impute core table labels that the rules could not assign."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit, when

from hirelake.learning.classifier import WordClassifier
from hirelake.learning.features import distinct_words
from hirelake.vacancy import VACANCY_KEY

# Columns that can be imputed, mapped to the label assigned when no rule matches.
FALLBACK_LABELS = {"level": "unknown", "direction": "other"}


def impute_labels(
    core: DataFrame, target: str, model: WordClassifier | None
) -> DataFrame:
    """Predict ``target`` where no rule matched, and add ``<target>_basis``: rule, model or none."""
    basis_column = f"{target}_basis"
    can_predict = isnotnull("description") & lit(model is not None)
    core = core.withColumn(
        basis_column,
        when(col(target) != FALLBACK_LABELS[target], "rule")
        .when(can_predict, "model")
        .otherwise("none"),
    )
    if model is None:
        return core
    should_impute = col(basis_column) == "model"
    words = when(should_impute, distinct_words("description")).otherwise(array())
    return (
        model.predict(core.withColumn("words", words))
        .withColumn(target, when(should_impute, col("label")).otherwise(col(target)))
        .select(*core.columns)
    )


def build_imputation_report(
    core: DataFrame, details: DataFrame, annotations: DataFrame, target: str
) -> dict:
    """Report the number of imputed values and their accuracy against held-out vacancy labels."""
    imputed = core.filter(f"{target}_basis = 'model'").selectExpr(
        *VACANCY_KEY, f"{target} AS predicted"
    )
    test_labels = (
        annotations.filter(f"fold = 'test' AND {target} IS NOT NULL")
        .join(details, "fetch_id")
        .groupBy(*VACANCY_KEY, target)
        .count()
    )
    metrics = imputed.join(test_labels, VACANCY_KEY).selectExpr(
        "zeroifnull(sum(count)) AS test_pairs",
        f"sum(IF(predicted = {target}, count, 0)) / sum(count) AS accuracy",
    )
    return {"filled": imputed.count(), **metrics.first().asDict()}
