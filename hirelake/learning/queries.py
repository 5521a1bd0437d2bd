"""Entry points for model training.

Each supervised job trains on the 'train' fold, saves the model, then reloads it to score all
rows. It writes the model, a ``predictions`` table, and a ``report`` with the model path and
holdout metrics to ``<output_dir>/<name>``.
"""

import logging
import uuid
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.cards.details import get_latest_details
from hirelake.functions.phrases import valid_salary_or_null
from hirelake.functions.text import has_content
from hirelake.history.versions import current_rows
from hirelake.learning import completion, evaluation, new_terms, noise
from hirelake.learning.classifier import WordClassifier
from hirelake.learning.features import distinct_words
from hirelake.learning.salary import SalaryModel, with_salary_features
from hirelake.learning.tagger import StackTagger
from hirelake.learning.topics import with_topics
from hirelake.marts.core import build_core_rows
from hirelake.operators.sizing import repartition_if_small
from hirelake.session import checkpoint_rows, run_concurrently, new_scratch_dir
from hirelake.sources.inputs import read_input, read_lexicon
from hirelake.sources.journal import Journal
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY

log = logging.getLogger(__name__)

Model = TypeVar("Model", WordClassifier, StackTagger, SalaryModel)

SALARIES_HELD_OUT_FROM = date(2024, 10, 1)


def _publish(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    model: Model,
    predict: Callable[[Model], DataFrame],
    evaluate: Callable[[DataFrame], dict],
) -> DataFrame:
    job_dir = f"{output_dir or new_scratch_dir(spark, 'models')}/{name}"
    model_path = f"{job_dir}/model-{uuid.uuid4().hex}"
    model.save(model_path)
    predictions = Table(spark, f"{job_dir}/predictions").replace(
        predict(type(model).load(model_path))
    )
    metrics = evaluate(predictions)
    Journal(spark, f"{job_dir}/report").add({"model": model_path, "held_out": metrics})
    log.info("the %s model scores %s on held-out rows", name, metrics)
    return predictions


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "detail_texts")).filter(
        has_content("description")
    )


def _read_latest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest text per vacancy to avoid overweighting frequently fetched vacancies."""
    details = read_input(spark, data_dir, "detail_texts").drop("name", "tags")
    return repartition_if_small(
        get_latest_details(details.filter(has_content("description")))
    ).drop("fetched_at")


def _select_training_rows(
    texts: DataFrame, annotations: DataFrame, target: str
) -> DataFrame:
    """Select labelled training texts, deduplicated so repeated fetches don't bias the model."""
    labels = annotations.filter(f"fold = 'train' AND {target} IS NOT NULL")
    examples = texts.join(labels, "fetch_id").select("description", target).distinct()
    return examples.repartition(texts.sparkSession.sparkContext.defaultParallelism)


def _load_training_examples(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    annotations = read_input(spark, data_dir, "annotations")
    training_rows = _select_training_rows(
        _read_texts(spark, data_dir), annotations, target
    )
    return training_rows.select(
        distinct_words("description").alias("words"), col(target).alias("label")
    )


def _train(examples: DataFrame) -> WordClassifier:
    return WordClassifier.train(examples, "complement", smoothing=0.05)


def _classify(
    spark: SparkSession, data_dir: str, output_dir: str | None, target: str
) -> DataFrame:
    texts = _read_texts(spark, data_dir).select(
        "fetch_id", distinct_words("description").alias("words")
    )
    annotations = read_input(spark, data_dir, "annotations")

    def predict(model: WordClassifier) -> DataFrame:
        return model.predict(texts).withColumnRenamed("label", target)

    model = _train(_load_training_examples(spark, data_dir, target))
    evaluate = partial(evaluation.accuracy, annotations=annotations, target=target)
    return _publish(spark, output_dir, target, model, predict, evaluate)


def _load_or_train_classifier(
    spark: SparkSession, data_dir: str, output_dir: str, target: str
) -> WordClassifier | None:
    """Load the latest ``target`` model or train one. Return None without a model or labels."""
    report = Journal(spark, f"{output_dir}/{target}/report")
    model_path = report.latest().get("model")
    if model_path is None:
        examples = checkpoint_rows(_load_training_examples(spark, data_dir, target))
        if examples.isEmpty():
            return None
        model_path = f"{output_dir}/{target}/model-{uuid.uuid4().hex}"
        _train(examples).save(model_path)
        report.add({"model": model_path})
    return WordClassifier.load(model_path)


def learn_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict junior, middle or senior from the description, for titles that omit the level."""
    return _classify(spark, data_dir, output_dir, "level")


def learn_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the professional field from the description, for titles that match no rule."""
    return _classify(spark, data_dir, output_dir, "direction")


def learn_stack_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag descriptions with required technologies, including spellings missing from the lexicon."""
    texts = _read_texts(spark, data_dir)
    annotations = read_input(spark, data_dir, "annotations")
    training_rows = _select_training_rows(texts, annotations, "stack")
    model = StackTagger.train(training_rows, read_lexicon(spark, data_dir))
    evaluate = partial(evaluation.f1_score, annotations=annotations, target="stack")
    return _publish(
        spark,
        output_dir,
        "stack",
        model,
        lambda tagger: tagger.predict(texts),
        evaluate,
    )


def learn_noise_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a line classifier and remove page boilerplate from each description."""
    texts = _read_texts(spark, data_dir)
    annotations = read_input(spark, data_dir, "annotations")
    model = noise.train(_select_training_rows(texts, annotations, "noise_lines"))
    evaluate = partial(
        evaluation.f1_score, annotations=annotations, target="noise_lines"
    )
    predict = partial(noise.remove_noise, texts=texts)
    return _publish(spark, output_dir, "noise_lines", model, predict, evaluate)


def learn_salary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = SALARIES_HELD_OUT_FROM,
) -> DataFrame:
    """Estimate a salary for every vacancy, holding out those posted on or after ``since``."""
    vacancies = repartition_if_small(
        current_rows(read_input(spark, data_dir, "raw_vacancies"))
    ).withColumns(
        {
            "salary": valid_salary_or_null(col("salary")),
            "held_out": col("date_created") >= since,
        }
    )
    features_df = checkpoint_rows(
        with_salary_features(vacancies).select(
            *VACANCY_KEY, "salary", "held_out", "anchor", "features"
        )
    )

    def evaluate(estimates: DataFrame) -> dict:
        return evaluation.mean_absolute_error(estimates.filter("held_out"))

    model = SalaryModel.train(features_df.filter("salary IS NOT NULL AND NOT held_out"))
    predict = partial(SalaryModel.predict, evidence=features_df)
    return _publish(spark, output_dir, "salary", model, predict, evaluate).drop(
        "held_out"
    )


def discover_directions(
    spark: SparkSession, data_dir: str, topics: int = 12
) -> DataFrame:
    """Cluster vacancies into topics. Keywords not covered by any rule suggest a new direction."""
    texts = _read_latest_texts(spark, data_dir).select(
        *VACANCY_KEY, "fetch_id", "description"
    )
    return with_topics(texts, topics)


def discover_new_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose lexicon entries for unknown technologies and new spellings of known ones."""
    return new_terms.propose_new_terms(
        _read_latest_texts(spark, data_dir), read_lexicon(spark, data_dir)
    )
