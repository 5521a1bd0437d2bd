"""Match job seekers' saved requests to vacancies.

Requests are handled as rows, never as query text. Each gets a join key that every matching
vacancy must have, so an equi-join finds the candidates. Only requests without such a key are
compared against all vacancies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    row_number,
)

from hirelake.marts.companies import with_industry
from hirelake.operators.itemsets import aggregate_baskets
from hirelake.operators.sizing import broadcast_if_small
from hirelake.vacancy import VACANCY_KEY

SELECTABLE_COLUMNS = ["name", "company", "location", "salary"]

# A filter that is null in the request matches every vacancy.
_FILTERS = {
    "source": "vacancy.source = request.source",
    "level": "vacancy.level = request.level",
    "status": "vacancy.status = request.status",
    "name_has": "contains(folded_name, name_has)",
    "location_has": "contains(folded_location, location_has)",
    "date_from": "date_created >= date_from",
    "date_to": "date_created <= date_to",
    "stack": "size(array_except(request.stack, vacancy.stack)) = 0",
}
_EQUI_JOIN_KEYS = "'level:' || level, 'source:' || source, 'status:' || status, 'any'"


def _join_requests(
    vacancies: DataFrame,
    vacancy_keys: str,
    requests: DataFrame,
    request_key: str,
    *filters: str,
) -> DataFrame:
    """Join on ``request_key`` matching any of ``vacancy_keys``, then apply the named filters."""
    keyed_requests = requests.withColumns(
        {name: lower(name) for name in ("name_has", "location_has")}
    )
    keyed_requests = broadcast_if_small(
        keyed_requests.selectExpr("*", f"{request_key} AS key")
    )
    return (
        vacancies.withColumns(
            {f"folded_{name}": lower(name) for name in ("name", "location")}
        )
        .selectExpr("*", f"explode({vacancy_keys}) AS key")
        .alias("vacancy")
        .join(keyed_requests.alias("request"), "key")
        .filter(
            " AND ".join(
                f"(request.{name} IS NULL OR {_FILTERS[name]})" for name in filters
            )
        )
    )


def select_requested_rows(core: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the core rows matching each request, with unrequested columns set to null."""
    matches = _join_requests(
        core,
        f"transform(stack, item -> 'stack:' || item) || array({_EQUI_JOIN_KEYS})",
        requests.withColumn("stack", array_compact("stack")),
        f"coalesce('stack:' || get(stack, 0), {_EQUI_JOIN_KEYS})",
        *_FILTERS,
    )
    select_exprs = (
        f"IF(wanted IS NULL OR array_contains(wanted, '{name}'), {name}, NULL) AS {name}"
        for name in SELECTABLE_COLUMNS
    )
    return matches.selectExpr("request_id", "vacancy.source", "link", *select_exprs)


def find_matching_cards(cards: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one matching card per vacancy for each request with a ``name_has`` filter."""
    distinct_cards = (
        cards.filter("link IS NOT NULL AND name IS NOT NULL")
        .groupBy(*VACANCY_KEY, "name", "location")
        .agg(expr("min(card_id) AS card_id"))
    )
    # The join key is the first trigram of the search text, or '' if the text is too short.
    matches = _join_requests(
        distinct_cards,
        "array_union(regexp_extract_all(folded_name, '(?s)(?=(...))'), array(''))",
        requests.filter("name_has IS NOT NULL"),
        "regexp_extract(name_has, '(?s)^...', 0)",
        "name_has",
        "location_has",
        "source",
    )
    return matches.groupBy("request_id", "vacancy.source", "link").agg(
        expr("min(card_id) AS card_id")
    )


def find_missing_skills(core: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the open ``vacancies`` where a ``technology`` is the job seeker's only missing skill.

    A seeker missing just one of several technologies must know the first or the second, so those
    two are the join keys of each distinct stack. Single-technology stacks apply to every seeker
    and join on ''.
    """
    seeker_skills = requests.selectExpr(
        "request_id", "array_compact(coalesce(profile.skills, array())) AS skills"
    ).selectExpr("*", "explode(array_union(skills, array(''))) AS skill")
    return (
        aggregate_baskets(core.filter("status = 'existing'"), lit("all"), "stack")
        .selectExpr(
            "*", "explode(IF(size(items) = 1, array(''), slice(items, 1, 2))) AS skill"
        )
        .join(broadcast_if_small(seeker_skills), "skill")
        .withColumn("lacking", array_except("items", "skills"))
        .filter(
            "size(lacking) = 1 AND skill = coalesce(get(array_intersect(items, skills), 0), '')"
        )
        .groupBy("request_id", expr("lacking[0] AS technology"))
        .agg(expr("sum(weight) AS vacancies"))
    )


def best_offers(
    core: DataFrame, companies: DataFrame, requests: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` open vacancies per job seeker, by industry match, then shared skills.

    Vacancies with the same industry and stack score equally for every seeker, so only the ``top``
    most recent of them enter the join. In both rankings, each task keeps only its top rows before
    the shuffle.
    """
    newest_first = [desc("date_created"), *VACANCY_KEY]
    features_expr = (
        "array('industry:' || industry) || transform(stack, item -> 'skill:' || item)"
    )
    vacancies = (
        with_industry(core.filter("status = 'existing'"), companies)
        .selectExpr(*VACANCY_KEY, "date_created", f"{features_expr} AS offered")
        .withColumn(
            "age",
            row_number().over(Window.partitionBy("offered").orderBy(newest_first)),
        )
        .filter(col("age") <= top)
    )
    seeker_features = requests.selectExpr(
        "request_id",
        """array_compact(array_union(
               transform(coalesce(profile.industries, array()), item -> 'industry:' || item),
               transform(coalesce(profile.skills, array()), item -> 'skill:' || item)
           )) AS sought""",
    ).withColumn("trait", explode("sought"))
    rank_window = Window.partitionBy("request_id").orderBy(
        desc("industry_match"), desc("shared_skills"), *newest_first
    )
    # The join emits a pair once per shared feature; deduplicate by keeping only the first.
    return (
        vacancies.withColumn("trait", explode_outer("offered"))
        .join(broadcast_if_small(seeker_features), "trait")
        .withColumn("shared", array_intersect("offered", "sought"))
        .filter("trait = shared[0]")
        .withColumn("industry_match", expr("startswith(trait, 'industry:')"))
        .withColumn("shared_skills", expr("size(shared) - int(industry_match)"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top)
        .selectExpr(
            "request_id", "rank", *VACANCY_KEY, "industry_match", "shared_skills"
        )
    )
