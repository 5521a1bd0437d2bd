"""Entry points for parsing vacancy descriptions, names and locations."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.phrases import experience_range, pay_range
from hirelake.history.versions import current_rows
from hirelake.operators.sizing import repartition_if_small
from hirelake.sources.inputs import read_input, read_lexicon
from hirelake.texts import descriptions, rules, stack
from hirelake.vacancy import VACANCY_KEY


def _read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "detail_texts"))


def _vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_input(spark, data_dir, "raw_vacancies"))


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert descriptions to plain text for display and search."""
    return descriptions.clean_details(_read_details(spark, data_dir))


def description_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split descriptions by heading into sections such as duties and requirements."""
    return descriptions.split_sections(
        _read_details(spark, data_dir), read_lexicon(spark, data_dir)
    )


def site_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's boilerplate lines, such as footers and buttons."""
    return descriptions.find_boilerplate(
        _read_details(spark, data_dir), read_lexicon(spark, data_dir)
    )


def extract_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary in roubles from descriptions, since cards never include it."""
    return descriptions.extract_phrase_fields(_read_details(spark, data_dir), pay_range)


def extract_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the required years of experience from descriptions."""
    return descriptions.extract_phrase_fields(
        _read_details(spark, data_dir), experience_range
    )


def extract_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched vacancy's technologies and whether they appear in name, tags or text."""
    return stack.extract_mentions(
        _read_details(spark, data_dir), read_lexicon(spark, data_dir)
    )


def stack_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count technology mentions by section to show what parsing a single section would miss."""
    details = read_input(spark, data_dir, "detail_texts")
    return stack.count_mentions_by_section(details, read_lexicon(spark, data_dir))


def stack_dictionary_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the technology lexicon against human labels for false negatives and positives."""
    annotations = read_input(spark, data_dir, "annotations")
    lexicon = read_lexicon(spark, data_dir)
    return stack.evaluate_lexicon(_read_details(spark, data_dir), lexicon, annotations)


def assign_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vacancy's seniority from the site's stated level, falling back to its name."""
    vacancies = rules.with_level(
        _vacancies(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return vacancies.select(*VACANCY_KEY, "level", "basis")


def assign_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's professional field and the rule that determined it."""
    vacancies = rules.with_direction(
        _vacancies(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return vacancies.select(*VACANCY_KEY, "direction", "entry_id", "candidates")


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's cities, normalized to their canonical names."""
    return rules.extract_cities(
        _vacancies(spark, data_dir), read_lexicon(spark, data_dir)
    )
