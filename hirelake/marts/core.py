"""The core layer: the current row of each vacancy, cleaned and classified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.functions.dates import null_if_unknown_date
from hirelake.functions.markup import clean_text
from hirelake.functions.text import null_if_empty
from hirelake.operators.lexicon import Lexicon
from hirelake.operators.sizing import repartition_if_small
from hirelake.texts.rules import with_direction, with_level
from hirelake.texts.stack import with_stack
from hirelake.vacancy import VACANCY_KEY


def classify_vacancies(
    current_df: DataFrame, lexicon: Lexicon, *extra_cols: str
) -> DataFrame:
    """Build core rows without cleaning the description, which is sufficient for the marts.

    If present, ``tags`` is also searched for technologies. Any ``extra_cols`` pass through.
    """
    search_cols = [
        name for name in ("name", "description", "tags") if name in current_df.columns
    ]
    vacancies = with_direction(with_level(current_df, lexicon), lexicon)
    return (
        with_stack(vacancies, lexicon, search_cols)
        .withColumn("date_created", null_if_unknown_date("date_created"))
        .selectExpr(
            *VACANCY_KEY,
            *(
                f"nullif(trim({name}), '') AS {name}"
                for name in ("name", "location", "company")
            ),
            "level",
            "direction",
            "stack",
            "IF(salary > 0, salary, NULL) AS salary",
            "description",
            "date_created",
            "status",
            "date_closed",
            "version",
            *extra_cols,
        )
    )


def build_core_rows(current_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Clean the log's current rows and add level, direction and stack; unknown values are null."""
    description = null_if_empty(clean_text(col("description")))
    return classify_vacancies(repartition_if_small(current_df), lexicon).withColumn(
        "description", description
    )
