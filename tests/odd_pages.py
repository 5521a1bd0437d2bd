"""Deliberately malformed career-site pages. All markup is synthetic test data."""

TEXTS = [
    "Инженер",
    "\n  R&amp;D&nbsp;<b>lab</b>;<!-- <i>no</i> -->s ",
    "a<br>b<script>'</div>'</script> &lt;c&gt; 1 < 2",
    "<i>never closed",
    "",
]
HREFS = [
    *(f'href="/{number}"' for number in range(6)),
    "HREF='https://jobs.example/pinned'",
    "href=/pinned",
    'title="a > b" href = "../x/./y/..?a=1&amp;b=%7e#Top"',
    'href=""',
    'data-href="/none"',
]
BODIES = [
    "<p>One;\n two<br/>three<p>&laquo;four&raquo;",
    "lead<UL><li>a<li> ; <li>b</UL>tail</span><style>p{}</style>",
    "<span>in<div>block</span>after<h2>end</h2>",
    "",
]


def _wrap_at_path(path, content):
    """Nest content at a path of 1-based div positions, e.g. [1, 3, 2], padding with empty siblings."""
    for position in reversed(path):
        content = "<div></div><span></span>" * (position - 1) + f"<div>{content}</div>"
    return content


def _make_fields(rng, classes, last_field_texts=TEXTS):
    texts = [*rng.choices(TEXTS, k=len(classes) - 1), rng.choice(last_field_texts)]
    fields = [
        f'<span class="x {name}">{text}</span>' for name, text in zip(classes, texts)
    ]
    non_matching_html = (
        f'<span class="{classes[0]}x {classes[0].upper()}">decoy</span><img src="x">'
    )
    return non_matching_html + "".join(fields[: rng.choice([None] * 6 + [-1])])


def _make_card(rng, source):
    href = rng.choice(HREFS)
    if source == "social":
        fields = _make_fields(
            rng, ["title-block", "result-item-unit", "result-item-place"]
        )
        return f'<A CLASS="result-item" {href}>{fields}</a>'
    if source == "bank":
        fields = _make_fields(
            rng, ["Text-sc-36c35j-0"] * 5, ["вчера", "May 5, 2024", "30 февраля"]
        )
        return f'<div class="Xstyled__Card-sc-192d1yv-1x"><a {href}></a>{fields}<a href="/s"></div>'
    if source == "fintech":
        return (
            f"<li class=eM3bvP><a {href}></a>{_make_fields(rng, ['gM3bvP'] * 3)}</li>"
        )
    link = f'<a href="/saved"></a><a class="lc-jobs-vacancy-card__link" {href}></a>'
    return f'<div class="lc-jobs-vacancy-card">{link}{_make_fields(rng, ["lc-styled-text"])}</div>'


def _make_listing(rng, source):
    cards = "".join(_make_card(rng, source) for _ in range(rng.choice([0, 2, 7])))
    containers = {
        "social": "<div><div></div></div>" + _wrap_at_path([1, 1, 2, 1, 1], cards),
        "bank": _wrap_at_path([1, 1, 2, 3, 1, 1, 3, 1, 3, 2], cards),
        "portal": f'<main class="lc-jobs-vacancies-list">{cards}</main>',
    }
    return f"{containers.get(source, cards)}<aside>{_make_card(rng, source)}</aside>"


def _make_detail(rng, source):
    body = rng.choice(BODIES)
    if source == "bank":
        return _wrap_at_path([1, 1, 2, 3, 1, 1, 3, 3], body)
    parts = [
        '<i class="lc-styled-text__text">menu</i><div class="lc-jobs-content-header"></div>',
        f'<div class="lc-jobs-content-header"><h1 class="lc-styled-text__text">{body}</h1></div>',
        '<div class="lc-jobs-tags-block"><div>SQL;</div><div>"Go"</div></div>',
        f'<main class="section dyzaXu lc-jobs-vacancy-mvp__description">{body}</main>',
    ]
    return "".join(rng.sample(parts, 3))


def make_edge_case_page(rng, source, kind):
    """Generate a listing or detail page that may be null, blank, truncated or an error page."""
    content = (
        _make_detail(rng, source) if kind == "detail" else _make_listing(rng, source)
    )
    script = f"<SCRIPT>'{_make_card(rng, source).replace('script', 'b')}'</SCRIPT>"
    page = f"<!DOCTYPE html><html><head><meta a=b>{script}</head><body>{content}</body></html>"
    truncated_page = page[: page.rindex("</span>")]
    return rng.choice(
        [page] * 8 + [truncated_page, None, "", " ", "<html><body><h1>503"]
    )
