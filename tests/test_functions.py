"""Tests for column functions using hand-picked synthetic strings."""

import html
from datetime import date, datetime
from html.entities import html5

from pyspark.sql.functions import col, lit

from hirelake.cards.free_form_dates import parse_free_form_card_dates
from hirelake.cards.queries import parse_free_form_dates
from hirelake.functions.dates import (
    RUSSIAN_FORMATS,
    RUSSIAN_OR_ENGLISH_FORMATS,
    iso_date,
    parse_date,
)
from hirelake.functions.markup import clean_lines, clean_text, decode_entities
from hirelake.functions.phrases import experience_range, pay_range
from hirelake.functions.urls import canonical_link, resolve_url
from tests.support import run_sql_definition, evaluate_expression, create_df


def assert_column_function(spark, column_fn, cases):
    """Assert that a function of one string column maps each key of ``cases`` to its value."""
    results = evaluate_expression(
        spark, column_fn(col("text")), [(text,) for text in cases], "text string"
    )
    assert dict(zip(cases, results)) == cases


def test_parses_russian_dates(spark):
    run_date = lit(date(2023, 3, 1))
    assert_column_function(
        spark,
        lambda text: parse_date(text, run_date, RUSSIAN_FORMATS),
        {
            " 5\xa0ОКТЯБРЯ  2022 г. ": date(2022, 10, 5),
            "05 окт.": date(2023, 10, 5),
            "29 февраля 2024": date(2024, 2, 29),
            "31.12.2022": date(2022, 12, 31),
            "2022-12-31T23:59:59": date(2022, 12, 31),
            "Позавчера": date(2023, 2, 27),
            "365 дня назад": date(2022, 3, 1),
            **dict.fromkeys(
                ["29 февраля", "5 октябрь", "00.01.2023", "1 мая 0000", "today"]
            ),
            **dict.fromkeys(["5 октября 23", "вчера утром", "٥ мая", "", None]),
        },
    )


def test_parses_english_dates(spark):
    run_date = lit(date(2023, 3, 1))
    assert_column_function(
        spark,
        lambda text: parse_date(text, run_date, RUSSIAN_OR_ENGLISH_FORMATS),
        {
            "MAY 5, 2022": date(2022, 5, 5),
            "5 sep 2022": date(2022, 9, 5),
            "1 day ago": date(2023, 2, 28),
            "вчера": date(2023, 2, 28),
            **dict.fromkeys(["5 May", "May 5 2022", "Sep. 5, 2022", "June 31, 2022"]),
        },
    )


def test_iso_date_parsing_is_strict(spark):
    invalid_dates = [
        "2024-2-3",
        "2024-02-30",
        " 2024-02-03",
        "2024-02-03\n",
        "2024-02-03 10:00",
        "2024",
    ]
    assert_column_function(
        spark,
        iso_date,
        {"2024-02-03": date(2024, 2, 3), **dict.fromkeys(invalid_dates)},
    )


def test_parses_free_form_dates(spark):
    texts_by_date = {
        date(2023, 10, 5): [
            *(
                "Опубликовано 5 октября 2023 года",
                "Thursday, October 5th, 2023 at 10:30 PM",
            ),
            *(
                "5. Oktober 2023",
                "5 de octubre de 2023",
                "5 жовтня 2023 р.",
                "5 października 2023",
            ),
            *(
                "5 Ekim 2023",
                "2023年10月5日",
                "2023-10-05T10:00:00+03:00",
                "05/10/23",
                "5-Oct-23",
            ),
        ],
        date(2023, 10, 25): ["10/25/2023", "2023. október 25."],
        date(2023, 10, 1): ["Октябрь 2023"],
        date(2024, 2, 29): [
            "29 février",
            "Feb 29",
            "12 дней назад",
            "1 week 5 days ago",
        ],
        date(2024, 3, 12): ["только что", "aujourd'hui", "5 минут назад", "Tuesday"],
        date(2024, 3, 11): [
            "вчера в 23:15",
            "gestern",
            "10 hours ago",
            "в понедельник",
        ],
        date(2024, 3, 9): [
            "три дня назад",
            "vor 3 Tagen",
            "il y a 3 jours",
            "hace 3 días",
            "3天前",
        ],
        date(2024, 3, 5): ["неделю назад", "a week ago"],
        date(2024, 1, 12): ["2 месяца назад"],
        date(2023, 3, 12): ["last year"],
        date(2024, 3, 14): ["через 2 дня", "dans deux jours", "dentro de dos días"],
        date(2024, 3, 19): ["next week"],
        date(2024, 3, 10): [
            "vor zwei Tagen",
            "Avant-hier",
            "the day  before yesterday",
        ],
        date(2024, 2, 21): ["двадцать дней назад", "Posted 20 days ago"],
        date(2024, 2, 20): [
            *(
                "twenty-one days ago",
                "vor einundzwanzig Tagen",
                "il y a vingt et un jours",
            ),
            *("hace veintiún días", "hace tres semanas"),
        ],
        date(2023, 12, 6): [
            "il y a quatre-vingt-dix-sept jours",
            "hace noventa y siete días",
        ],
        date(2021, 6, 16): ["1000 days ago", "1 000 дней назад", "a thousand days ago"],
        date(2020, 10, 25): [
            "тысячу двести тридцать четыре дня назад",
            "hace mil doscientos treinta y cuatro días",
            *("vor tausendzweihundertvierunddreißig Tagen", "29616 hours ago"),
            "one thousand two hundred and thirty-four days ago",
        ],
        None: [
            *(
                "недавно",
                "30 февраля 2024 года",
                "13/13/2023",
                "12.13.2023",
                "9" * 30,
                "",
            ),
            *("полный день", "five days a week", "40 часов в неделю", "30 Tage Urlaub"),
            *(
                "umpteen days ago",
                "несколько дней назад",
                "hace poco",
                "9" * 400 + " days ago",
            ),
            *("1000000 days ago", "2-3 days ago", "32 janvier 2024"),
        ],
    }
    expected = {
        text: expected_date
        for expected_date, texts in texts_by_date.items()
        for text in texts
    }
    expected |= {
        "twelve days ago": date(2024, 2, 29),
        "il y a trois jours": date(2024, 3, 9),
    }
    expected |= {"this month": date(2024, 3, 12), "2 ay önce": date(2024, 1, 12)}
    expected |= dict.fromkeys(["gisteren", "igår"], date(2024, 3, 11))
    cards = [
        {"card_id": card_id, "date_text": text, "seen_at": datetime(2024, 3, 12, 9)}
        for card_id, text in enumerate([*expected, None])
    ]
    parsed_rows = parse_free_form_card_dates(
        create_df(spark, cards * 2, "listing_cards")
    ).collect()
    assert len(parsed_rows) == len(expected)
    assert {row.date_text: row.parsed for row in parsed_rows} == expected


def test_free_form_date_parser_matches_strict_parsers(spark, data_dir):
    strict_dates = {
        row["card_id"]: row["parsed"]
        for row in run_sql_definition(data_dir, "parse_mixed_dates")
    }
    free_form_dates = {
        row.card_id: row.parsed
        for row in parse_free_form_dates(spark, data_dir).collect()
    }
    assert [
        card_id
        for card_id, expected in strict_dates.items()
        if expected and free_form_dates[card_id] != expected
    ] == []


def test_resolve_url_matches_rfc_3986_examples(spark):
    assert_column_function(
        spark,
        lambda href: resolve_url(lit("http://a/b/c/d;p?q"), href),
        {
            "g:h": "g:h",
            "http:g": "http:g",
            "//g": "http://g",
            "": "http://a/b/c/d;p?q",
            "#s": "http://a/b/c/d;p?q#s",
            "?y": "http://a/b/c/d;p?y",
            "g?y/../x": "http://a/b/c/g?y/../x",
            "g#s/../x": "http://a/b/c/g#s/../x",
            "g;x=1/../y": "http://a/b/c/y",
            "..g": "http://a/b/c/..g",
            "g.": "http://a/b/c/g.",
            "./g/.": "http://a/b/c/g/",
            **dict.fromkeys([".", "./"], "http://a/b/c/"),
            **dict.fromkeys(["..", "../"], "http://a/b/"),
            **dict.fromkeys(
                ["/g", "../../g", "../../../../g", "/./g", "/../g"], "http://a/g"
            ),
            "HTTP://Up/%7e//x/./?": "HTTP://Up/%7e//x/?",
            None: None,
        },
    )


def test_resolve_url_handles_base_url_without_path(spark):
    base_url = lit("https://a.example?next=/x/y")
    assert_column_function(
        spark, lambda href: resolve_url(base_url, href), {"g": "https://a.example/g"}
    )


def test_canonicalizes_links(spark):
    assert_column_function(
        spark,
        canonical_link,
        {
            "HTTPS://A.example/Job//?utm_a=1&b=%41&utm_c#x?y": "https://a.example/Job?b=%41",
            "https://Me@A.example?UTM_a=1": "https://Me@a.example?UTM_a=1",
            "https://a.example/?": "https://a.example",
            "Relative/?utm_a#x": "Relative/?utm_a#x",
        },
    )


def test_decode_entities_matches_html_unescape(spark):
    numeric_refs = [
        "#65",
        "#x1F69A",
        "#X0000041",
        "#151",
        "#129",
        "#0",
        "#xD800",
        "#9999999999999",
    ]
    entities = [f"&{name}" for name in html5 if name.endswith(";")] + [
        f"&{ref};" for ref in numeric_refs
    ]
    assert_column_function(
        spark,
        decode_entities,
        {f"a{text}b": html.unescape(f"a{text}b") for text in entities},
    )


def test_clean_text_strips_markup_and_deduplicates_lines(spark):
    assert_column_function(
        spark,
        clean_text,
        {
            "<P class=x>one</p><li>two<br/>one": "one\ntwo",
            "a<b>b</b><pre>c</pre> < d > e <f": "abc < d > e <f",
            "<a title=<p>x": "x",
            "&amp;amp; &lt;p&gt;x&#59; &nope; R&D &copy": "&amp <p>x &nope R&D &copy",
            " a\t\xa0b \r\n\r\n a b;\nA b": "a b\nA b",
            " ;\n": "",
            None: None,
        },
    )


def test_clean_text_does_not_truncate_long_input(spark):
    lines = [f"line {number} &amp; <b" for number in range(40_000)]
    assert_column_function(
        spark, clean_text, {"\n".join(lines): "\n".join(lines).replace("&amp;", "&")}
    )


def test_extracts_pay_range(spark):
    assert_column_function(
        spark,
        lambda text: pay_range(clean_lines(text)),
        {
            "x\nОКЛАД: от 100\xa0000 до 90 000 рублей": (100_000, 90_000),
            "Доход:100–120тыс.₽ в месяц": (100_000, 120_000),
            "Зарплата: до 5 ₽": (None, 5),
            "Зарплата: от 999 999 999 999 тыс. руб": (999_999_999_999_000, None),
            "Зарплата: 7 ₽": (7, 7),
            **dict.fromkeys(
                ["Оклад: высокий\nОклад: 7 ₽", "Оклад: 7 $", "Наш оклад: 7 ₽", None]
            ),
        },
    )


def test_extracts_experience_range(spark):
    assert_column_function(
        spark,
        lambda text: experience_range(clean_lines(text)),
        {
            "Нам 20 лет\nОпыт важен\nОПЫТ 3–5 лет, из них 1 год": (3, 5),
            "2+ года опыта": (2, None),
            **dict.fromkeys(
                ["опыт 100 лет", "опыт 3 летних", "опыт 1,5 года", "опыт три года"]
            ),
        },
    )
