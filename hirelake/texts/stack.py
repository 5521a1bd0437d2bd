"""Extract technology mentions from vacancy texts using the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hirelake.cards.details import get_latest_details
from hirelake.operators.lexicon import Lexicon
from hirelake.operators.sizing import repartition_if_small
from hirelake.texts.descriptions import split_sections

_SEARCHED_FIELDS = ["name", "tags", "description"]


def with_stack(df: DataFrame, lexicon: Lexicon, fields: list[str]) -> DataFrame:
    """Add per-field matches as ``stack_in_<field>`` and sorted distinct labels as ``stack``."""
    for field in fields:
        df = lexicon.with_matches(df, f"stack_in_{field}", "stack", field)
    labels = ", ".join(f"stack_in_{field}.label" for field in fields)
    return df.withColumn("stack", expr(f"sort_array(array_distinct(concat({labels})))"))


def extract_mentions(details: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per fetch and technology, flagging the fields that mention it."""
    matched = with_stack(details, lexicon, _SEARCHED_FIELDS)
    return (
        matched.selectExpr("*", "explode_outer(stack) AS technology")
        .filter("technology IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "technology",
            *(
                f"array_contains(stack_in_{field}.label, technology) AS in_{field}"
                for field in _SEARCHED_FIELDS
            ),
        )
    )


def count_mentions_by_section(details: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count vacancies per technology and section, and those mentioning it in no other section."""
    texts = repartition_if_small(get_latest_details(details.drop("name", "tags")))
    return (
        lexicon.with_matches(split_sections(texts, lexicon), "matches", "stack", "body")
        .selectExpr(
            "fetch_id",
            "section",
            "explode(array_distinct(matches.label)) AS technology",
        )
        .groupBy("fetch_id", "technology")
        .agg(expr("collect_list(section) AS sections"))
        .selectExpr(
            "technology",
            "explode(sections) AS section",
            "size(sections) = 1 AS only_here",
        )
        .groupBy("technology", "section")
        .agg(expr("count(*) AS vacancies"), expr("count_if(only_here) AS only_here"))
    )


def evaluate_lexicon(
    details: DataFrame, lexicon: Lexicon, annotations: DataFrame
) -> DataFrame:
    """Compute the lexicon's precision and recall per technology against human annotations."""
    labels = annotations.filter("stack IS NOT NULL").selectExpr(
        "fetch_id", "array_compact(stack) AS labelled"
    )
    return (
        with_stack(details, lexicon, _SEARCHED_FIELDS)
        .join(labels, "fetch_id")
        .selectExpr(
            "stack", "labelled", "explode(array_union(stack, labelled)) AS technology"
        )
        .selectExpr(
            "technology",
            "array_contains(stack, technology) AS found",
            "array_contains(labelled, technology) AS wanted",
        )
        .groupBy("technology")
        .agg(
            expr("count_if(found AND wanted) AS hits"),
            expr("count_if(NOT wanted) AS false_hits"),
            expr("count_if(NOT found) AS misses"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + false_hits) AS precision",
            "try_divide(hits, hits + misses) AS recall",
        )
    )
