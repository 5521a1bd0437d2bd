"""A simple, unoptimized reference parser for captured pages, built on the standard library."""

from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.support import read_input_rows

BLOCK_TAGS = {"br", "p", "div", "ul", "ol", "li", "h1", "h2", "h3", "h4", "h5", "h6"}
SITES = ["social", "bank", "fintech", "portal"]
EMPTY_FIELDS = dict.fromkeys(["name", "location", "level", "company", "date_text"])


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs[::-1]}
        )
        if tag not in ("br", "meta", "img", "hr", "input", "link"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "_text").text = data


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def text(element):
    return " ".join("".join(element.itertext()).split())


def extract_block_text(element):
    def delimit_blocks(node):
        inner_text = (node.text or "") + "".join(map(delimit_blocks, node))
        return f"\0{inner_text}\0" if node.tag in BLOCK_TAGS else inner_text

    lines = (" ".join(line.split()) for line in delimit_blocks(element).split("\0"))
    return "\n".join(filter(None, lines))


def find_by_class(element, class_name):
    return [
        node
        for node in element.findall(".//*")
        if class_name in node.get("class", "").split()
    ]


def read_distinct_pages(data_dir, kind=None):
    pages_by_id = {
        page["page_id"]: page for page in read_input_rows(data_dir, "captures")
    }
    return [page for page in pages_by_id.values() if kind in (None, page["kind"])]


def _find_card_elements(root, source):
    """Return the card elements, or None if the listing container is missing."""
    if source == "fintech":
        return find_by_class(root, "eM3bvP")
    if source == "bank":
        containers = root.findall(
            "html/body/div/div/div[2]/div[3]/div/div/div[3]/div/div[3]/div[2]"
        )
        divs = containers[0].findall(".//div") if containers else []
        card_elements = [
            div for div in divs if "styled__Card-sc-192d1yv-1" in div.get("class", "")
        ]
        return card_elements if containers else None
    if source == "social":
        containers = root.findall("html/body/div/div[1]/div[2]/div/div")
        return find_by_class(containers[0], "result-item") if containers else None
    containers = (
        find_by_class(root, "lc-jobs-vacancies-list") if source == "portal" else []
    )
    return find_by_class(containers[0], "lc-jobs-vacancy-card") if containers else None


def _parse_card(card, page):
    """Return the card's link and fields, or a rejection reason if any are missing."""
    anchors, field_selectors = {
        "social": (
            [card],
            {
                "name": ("title-block", 0),
                "location": ("result-item-place", 0),
                "company": ("result-item-unit", 0),
            },
        ),
        "bank": (
            card.findall(".//a"),
            {
                name: ("Text-sc-36c35j-0", index)
                for name, index in {
                    "name": 0,
                    "location": 2,
                    "company": 3,
                    "date_text": 4,
                }.items()
            },
        ),
        "fintech": (
            card.findall(".//a"),
            {"name": ("gM3bvP", 0), "level": ("gM3bvP", 1), "location": ("gM3bvP", 2)},
        ),
        "portal": (
            find_by_class(card, "lc-jobs-vacancy-card__link"),
            {"company": ("lc-styled-text", 0)},
        ),
    }[page["source"]]
    if not anchors or anchors[0].get("href") is None:
        return "no_link"
    try:
        fields = {
            name: text(find_by_class(card, css)[index])
            for name, (css, index) in field_selectors.items()
        }
    except IndexError:
        return "missing_field"
    return {"link": urljoin(page["url"], anchors[0].get("href")), **fields}


def parse_listing_cards(page):
    """Return each card's fields or rejection reason, or None if the listing container is missing."""
    elements = _find_card_elements(parse_html(page["html"]), page["source"])
    return None if elements is None else [_parse_card(card, page) for card in elements]


def _sort_by_capture_order(rows):
    return sorted(
        rows, key=lambda row: (row["captured_at"], row["page_id"], row.get("position"))
    )


def cards(data_dir):
    """Return all valid cards with their page's columns and ``day``, oldest first."""
    return _sort_by_capture_order(
        {
            **page,
            "day": page["captured_at"].date(),
            "position": position,
            **EMPTY_FIELDS,
            **card,
        }
        for page in read_distinct_pages(data_dir, "listing")
        for position, card in enumerate(parse_listing_cards(page) or [])
        if isinstance(card, dict)
    )


def detail(page):
    def extract_first_text(elements):
        return extract_block_text(elements[0]) if elements else None

    root = parse_html(page["html"])
    description = extract_first_text(
        {
            "social": find_by_class(root, "section"),
            "bank": root.findall(
                "html/body/div[1]/div/div[2]/div[3]/div/div/div[3]/div[3]"
            ),
            "fintech": find_by_class(root, "dyzaXu"),
            "portal": find_by_class(root, "lc-jobs-vacancy-mvp__description"),
        }.get(page["source"])
    )
    portal_root = root if page["source"] == "portal" else parse_html("")
    headers = find_by_class(portal_root, "lc-jobs-content-header")
    return {
        **{name: page[name] for name in ("page_id", "source", "captured_at")},
        "link": page["url"],
        "name": extract_first_text(
            headers and find_by_class(headers[0], "lc-styled-text__text")
        ),
        "tags": extract_first_text(find_by_class(portal_root, "lc-jobs-tags-block")),
        "description": description and description.replace(";", ""),
    }


def details(data_dir):
    """Return the parsed fields of all detail pages, oldest first."""
    return _sort_by_capture_order(map(detail, read_distinct_pages(data_dir, "detail")))
