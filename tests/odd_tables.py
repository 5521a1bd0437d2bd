"""Generate small input tables in which nearly every row is an edge case. All data is synthetic.

Values are sampled from short lists, so ties, duplicates and key collisions are common. Each
table is skewed, with one hot key holding about a third of its rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.odd_pages import make_edge_case_page

SOURCES = ["social", "bank", "fintech", "portal", "unlisted"]
TERMS = ["SRE", "sre", "C++ Dev", "Аналитик, BI", "unplanned", "", None]
NAMES = [
    "Senior C++ developer",
    "  middle+ SQL аналитик ",
    "Jr. QA (ASP.NET, .NET)",
    "Стажёр/Lead: 100% C#",
    "JavaScript-разработчик",
    "Senior\xa0C++  DEVELOPER",
    "𐐀 SQL２ éSQL",
    " ",
    "",
]
LOCATIONS = [
    "Велеград",
    " велеград; Remote/REMOTE ,",
    "Удалённо, Удаленно",
    "\xa0",
    "all",
    "",
]
COMPANIES = ["Ромашка", " РОМАШКА ", "Лютик", "Лютик\t", "Nowhere", "unknown", ""]
LEVELS = ["Junior, Middle", "middle+", "Любой", "", ""]
DATE_STRINGS = [
    *(
        "5 октября 2023",
        " 05\xa0ОКТЯБРЯ  2023 Г. ",
        "29 фев.",
        "29 февраля 2023",
        "1 мая.",
    ),
    *("1 май", "31.12.2024", "1.12.2024", "2024-13-01", "2024-12-01T23:59:59"),
    "2024-12-01T25:00:00",
    *(
        "Позавчера",
        "999 дней назад",
        "1000 дней назад",
        "0 день назад",
        "5 окт г.",
        "вчера\n",
    ),
    *(
        "May 5, 2024",
        "5 sep 2024",
        "Sept 5, 2024",
        "5 May",
        "1 days ago",
        "TODAY",
        "",
        None,
    ),
]
DESCRIPTION_LINES = [
    *(
        "Требования:",
        "ТРЕБОВАНИЯ",
        "Требования::",
        "<h2>Ваш  опыт</h2>",
        "Задачи",
        "Откликнуться",
    ),
    *(
        "SQL Server; Java",
        "C, c++ и Spring Boot.",
        "<LI class='a'>Node.js</li><br/>",
        "ASP.NET",
    ),
    *(
        "a < b <b>и</b> c > d",
        "<a <p>x",
        "<pre>y</pre><h7>",
        "&amp;amp; &lt;p&gt; &#59; &nope;",
    ),
    *(
        "R&D &#x1F69A; &#8212",
        "one&#10;two",
        "\t \xa0",
        "  Откликнуться\r",
        "<unclosed",
    ),
    *(
        "Оклад: от 100 000 до 150 000 ₽",
        "ДОХОД:200–90тыс.руб",
        "Зарплата: до 7 тыс. ₽ и ещё",
    ),
    *(
        "Зарплата: 1234567890123 ₽",
        "оклад: от 5000 $",
        "Доход: 99 руб",
        "Оклад: от 1  2 ₽",
    ),
    *(
        "Опыт 3-5 лет, 1 год",
        "опыт 100 лет",
        "2+ ГОДА опыта",
        "Опыт 1,5 года",
        "опыт 2 летних",
    ),
]
LOG_MESSAGES = [
    *(
        "task finished",
        "task finished ",
        "task failed: a - b",
        "cards: 7",
        "cards: 999999999",
    ),
    *(
        "cards: 1234567890",
        "rows saved: 5",
        "rows saved: 6",
        "rows saved: x",
        "cards: 1\n",
        "",
    ),
]
LOG_CONTINUATION_LINES = [
    *("", "  at step 1", "2024-02-30 10:00:00,000 - a - INFO - no such day"),
    *(
        "2024-12-30 10:00:00,000 - a b - INFO - x",
        "2024-12-30 10:00:00,000 - a - info - x",
    ),
]
# Kind, keyword, label and priority.
LEXICON = [
    *(
        ("stack", word, word, 1)
        for word in ("C", "C++", "C#", ".NET", "SQL", "Java", "Node.js")
    ),
    ("stack", "sql", "SQL", 1),
    ("stack", "SQL Server", "SQL Server", 1),
    ("stack", "js", "JavaScript", 1),
    ("stack", "Spring Boot", "Spring", 1),
    ("stack", "Spring Boot", "Java", 1),
    ("level", "jr.", "junior", 3),
    ("level", "junior", "junior", 3),
    ("level", "СТАЖЁР", "junior", 1),
    ("level", "middle", "middle", 2),
    ("level", "middle+", "middle", 2),
    ("level", "senior", "senior", 1),
    ("level", "lead", "senior", 1),
    ("direction", "qa", "testing", 2),
    ("direction", ".net", "backend", 2),
    ("direction", "c++", "backend", 5),
    ("direction", "developer", "backend", 4),
    ("section", "требования", "duties", 2),
    ("section", "Требования", "requirements", 1),
    ("section", "ваш опыт", "requirements", 1),
    ("section", "задачи", "summary", 1),
    ("city", "велеград", "Велеград", 1),
    ("city", "remote", "Удалённо", 1),
    ("city", "Remote", "Anywhere", 1),
]
PROFESSIONS = [{"fullName": "sre"}, None, {}, "stray", 7, {"fullName": "C++ Dev"}]
CONFIG_FILES = {
    "terms.csv": 'SRE,extra\r\n\n"Аналитик, BI"\r\n \t\nC++ Dev\nSRE',
    "odd name=1/2.csv": (
        '"two\nlines",x\n" a ""b"" "\r\n,second\n#not a comment\nback\\slash\r\n""\n'
    ),
    "empty.csv": "",
    "notes.txt": "SRE",
    "variables.json": json.dumps(
        {"base_bank": "b", "professions": PROFESSIONS}, indent=2
    ),
    "array.json": '[{"base_bank": "b"}]',
    "trailing.json": '{"base_bank": "b"} {}',
    "quotes.json": "{'base_bank': 'b'}",
    "scalar.json": '{"professions": "none", "base_bank": "b", "base_social": null}',
    "empty.json": "",
}


def _random_vacancy_key(draw):
    if draw.random() < 1 / 3:
        return {"source": "social", "link": "https://jobs.example/pinned"}
    return {
        "source": draw.choice(SOURCES),
        "link": f"https://jobs.example/{draw.randrange(16)}",
    }


def _random_timestamp(draw):
    start = datetime(2024, 12, 24) + timedelta(
        draw.choice([0, 1, 2, 3, 6, 7, 8, 9, 10, 14, 15])
    )
    return start + draw.choice(
        [timedelta(0), timedelta(hours=9), timedelta(1, microseconds=-1)]
    )


def _random_date(draw):
    return date(2024, 9, 1) + timedelta(
        draw.choice([0, 1, 15, 30, 31, 45, 46, 60, 100])
    )


def _random_description(draw):
    return "\n".join(draw.choices(DESCRIPTION_LINES, k=draw.choice([0, 1, 4, 12, 25])))


def _random_value_or_none(draw, values):
    return draw.choice([None, *values])


def _shuffle_with_duplicates(draw, rows):
    all_rows = (
        rows + draw.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 8)
    )
    return draw.sample(all_rows, len(all_rows))


def _random_card(draw, card_id):
    vacancy = _random_vacancy_key(draw)
    seen_at = _random_timestamp(draw)
    link = vacancy["link"]
    links_with_params = [f"{link}//?utm_a=1#x", f"{link}?b=2&utm_a=", f"{link}?b=2"]
    link_variants = [*links_with_params, link.upper(), "no/#", ""]
    delay = draw.choice([-0.5, 0, 3600, 3600.000001, 4 * 86400])
    return {
        "card_id": card_id,
        "source": vacancy["source"],
        "term": draw.choice(TERMS),
        "link": (
            link if draw.random() < 0.8 else _random_value_or_none(draw, link_variants)
        ),
        "name": _random_value_or_none(draw, NAMES[: draw.choice([1, len(NAMES)])]),
        "location": _random_value_or_none(
            draw, LOCATIONS[: draw.choice([1, len(LOCATIONS)])]
        ),
        "level": _random_value_or_none(draw, LEVELS[:1]),
        "company": _random_value_or_none(draw, COMPANIES[-2:]),
        "date_text": draw.choice(DATE_STRINGS) if draw.random() < 0.5 else None,
        "seen_at": seen_at,
        "received_at": seen_at + timedelta(seconds=delay),
    }


def _random_detail(draw, fetch_id):
    return {
        "fetch_id": fetch_id,
        **_random_vacancy_key(draw),
        "fetched_at": _random_timestamp(draw),
        "name": _random_value_or_none(draw, NAMES),
        "tags": _random_value_or_none(
            draw, ["SQL\n\xa0SQL \r\n\nsql\nC#", "Spring\nBoot", ""]
        ),
        "description": _random_value_or_none(draw, [_random_description(draw)] * 5),
    }


def _random_log_row(draw, row_id):
    created = _random_date(draw)
    return {
        "row_id": row_id,
        **_random_vacancy_key(draw),
        "name": draw.choice(NAMES[: draw.choice([1, len(NAMES)])]),
        "location": draw.choice(LOCATIONS),
        "level": draw.choice(LEVELS),
        "company": draw.choice(COMPANIES[: draw.choice([1, len(COMPANIES)])]),
        "salary": _random_value_or_none(
            draw, [0, -1, 1, 90_000, 90_001, 250_000, 2**31 - 1]
        ),
        "description": _random_description(draw),
        "date_created": created if draw.random() < 0.9 else date(1970, 1, 1),
        "date_of_download": _random_date(draw),
        "status": draw.choice(["existing", "existing", "closed", "closed", "Existing"]),
        "date_closed": _random_value_or_none(
            draw, [created + timedelta(days) for days in (-1, 0, 1, 14, 15)]
        ),
        "version": draw.choice([0, 1, 1, 2, 2, 3, 5, 2**14 - 1, 2**14, 2**32 - 1]),
        "sign": draw.choice([1, 1, -1]),
        "inserted_at": datetime(2024, 11, 1)
        + timedelta(draw.choice([-95, -31, -1e-6, 0, 45])),
    }


def _random_export_file(draw, file_id):
    header = draw.choice(
        [
            "link;name;location;level;company;vacancy_date;date_of_download;description",
            "link;name;company;tags;description;date_of_download",
            "date_of_download;date;link;colour",
        ]
    ).split(";")
    dates = ["2024-03-01", "2024-03-02"] * 4 + [
        "1970-01-01",
        "2024-02-30",
        "2024-3-1",
        "NaT",
    ]
    texts = ["nan", "", " a ", 'say "x"; y', "two\r\nlines\n", '"', "back\\"]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=";", lineterminator=draw.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    for _ in range(draw.choice([0, 3, 12])):
        links = [f"https://jobs.example/{number}" for number in (1, 2, 90, 91, 92)] + [
            "nan"
        ]
        record = [
            draw.choice(links if name == "link" else dates if "date" in name else texts)
            for name in header
        ]
        writer.writerow(draw.choice([record] * 6 + [record[:-1], [*record, ""], []]))
    trailing_text = draw.choice(
        ["", '2024-03-01;;x;"never\nclosed', '2024-03-01;;5" disk;b', ";", " "]
    )
    content = buffer.getvalue() + trailing_text if file_id else ""
    return file_id, draw.choice(SOURCES[:2]), f"{file_id}.txt", content


def _random_log_line(draw, line_id):
    logged_at = datetime(2024, 12, 31, 23) + timedelta(seconds=450 * draw.randrange(16))
    level = draw.choice(["INFO"] * 3 + ["ERROR"])
    message = draw.choice(LOG_MESSAGES)
    header = f"{logged_at},{draw.choice(['000', '999'])} - a-b.c - {level} - {message}"
    run_id = 0 if draw.random() < 1 / 3 else draw.randrange(40)
    source = draw.choice(SOURCES[:2])
    return (
        line_id,
        run_id,
        source,
        draw.choice([header, header, draw.choice(LOG_CONTINUATION_LINES)]),
    )


def _random_company(draw, company_id):
    """Generate a company row. IDs 0-19 form a chain, 20 is its own parent, 21-23 form a cycle."""
    parent_overrides = {0: None, 20: 20, 21: 23}
    parent_id = (
        company_id - 1
        if company_id < 24
        else _random_value_or_none(draw, [999, *range(0, 40, 3)])
    )
    name = draw.choice(COMPANIES) if draw.random() < 0.4 else f"Unit {company_id}"
    industry = draw.choice([None, None, "media", "games"])
    return company_id, name, parent_overrides.get(company_id, parent_id), industry


def _random_request(draw, request_id):
    filters = {
        "source": SOURCES,
        "name_has": ["", "%", "(", "c++", "SENIOR", "стажЁр", "_", "' OR 1=1 --"],
        "location_has": ["", "ВЕЛЕГРАД", "/"],
        "level": ["senior", "unknown"],
        "status": ["existing", "closed"],
        "stack": [[], [None], ["C++", None, "C++"], ["SQL", "Java"], ["sql"]],
        "date_from": [date(2024, 9, 16)],
        "date_to": [date(2024, 9, 2), date(2024, 10, 16)],
    }
    profile = {
        "industries": _random_value_or_none(
            draw, [[], ["media", None, "media"], ["games", "SQL"]]
        ),
        "skills": _random_value_or_none(
            draw, [[], ["SQL", "SQL", None, "C++"], ["Java", "media"]]
        ),
    }
    return {
        "request_id": request_id,
        **{
            name: draw.choice(values)
            for name, values in filters.items()
            if draw.random() < 0.3
        },
        "wanted": _random_value_or_none(
            draw, [[], ["name", None, "name", "phone"], ["salary", "company"]]
        ),
        "profile": _random_value_or_none(draw, [profile] * 3),
    }


def _random_page_capture(draw, page_id):
    vacancy = _random_vacancy_key(draw)
    kind = draw.choice(["listing"] * 5 + ["detail"] * 4 + ["other"])
    listing_url = (
        f"https://jobs.example/List/?text={draw.choice(['sre', 'c+++dev', 'SRE'])}"
    )
    return {
        "page_id": page_id,
        "url": listing_url if kind == "listing" else vacancy["link"],
        "html": make_edge_case_page(draw, vacancy["source"], kind),
        "source": vacancy["source"],
        "term": draw.choice(TERMS),
        "kind": kind,
        "captured_at": datetime(2024, 12, 30)
        + timedelta(hours=draw.choice([0, 9, 24, 72, 96])),
    }


def generate_edge_case_tables(seed):
    """Return the generated rows for each input table, keyed by table name."""
    draw = random.Random(seed)

    def generate_rows(row_factory, count, id_step=1):
        return [row_factory(draw, index * id_step) for index in range(count)]

    return {
        "captures": _shuffle_with_duplicates(
            draw, generate_rows(_random_page_capture, 400)
        ),
        "listing_cards": _shuffle_with_duplicates(
            draw, generate_rows(_random_card, 600)
        ),
        "detail_texts": generate_rows(_random_detail, 200),
        "raw_vacancies": generate_rows(_random_log_row, 500, id_step=300),
        "export_files": generate_rows(_random_export_file, 30),
        "companies": generate_rows(_random_company, 40),
        "task_logs": _shuffle_with_duplicates(
            draw, generate_rows(_random_log_line, 300, id_step=1500)
        ),
        "user_requests": generate_rows(_random_request, 30),
        "annotations": [
            {
                "fetch_id": fetch_id,
                "fold": "test",
                "stack": _random_value_or_none(draw, [[], ["SQL", "Go", None]]),
            }
            for fetch_id in range(0, 260, 2)
        ],
        "lexicon": [(index, *entry) for index, entry in enumerate(LEXICON)],
        "config_files": list(CONFIG_FILES.items()),
        "sites": [
            (
                source,
                "https://jobs.example/List/",
                "Лютик" if source == "fintech" else None,
            )
            for source in SOURCES[:4]
        ],
    }
