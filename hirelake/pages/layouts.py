"""Selectors for each career site. Update ``LAYOUTS`` to add a site or handle a redesign."""

from typing import NamedTuple

from hirelake.pages.dom import Selector, Path, SelectorChain

CARD_FIELDS = ["name", "location", "level", "company", "date_text"]
DETAIL_FIELDS = ["name", "tags", "description"]


class Layout(NamedTuple):
    """Selector chains that locate a site's data. An empty chain selects its starting element.

    ``container`` and ``detail_fields`` start at the page root, ``link`` and ``card_fields`` at a card.
    """

    container: SelectorChain
    card: Selector
    link: SelectorChain
    card_fields: dict[str, SelectorChain]
    detail_fields: dict[str, SelectorChain]
    has_search: bool = True


def _class_selector(css_class: str, skip: int = 0) -> SelectorChain:
    return (Selector(css_class=css_class, skip=skip),)


_FIRST_ANCHOR = (Selector(tag="a"),)

# CSS classes and element paths for the four supported sites.
LAYOUTS = {
    "social": Layout(
        container=(Path("/html/body/div/div[1]/div[2]/div/div"),),
        card=Selector(css_class="result-item"),
        link=(),
        card_fields={
            "name": _class_selector("title-block"),
            "location": _class_selector("result-item-place"),
            "company": _class_selector("result-item-unit"),
        },
        detail_fields={"description": _class_selector("section")},
    ),
    "bank": Layout(
        container=(
            Path("/html/body/div/div/div[2]/div[3]/div/div/div[3]/div/div[3]/div[2]"),
        ),
        card=Selector(tag="div", class_part="styled__Card-sc-192d1yv-1"),
        link=_FIRST_ANCHOR,
        card_fields={
            "name": _class_selector("Text-sc-36c35j-0"),
            "location": _class_selector("Text-sc-36c35j-0", skip=2),
            "company": _class_selector("Text-sc-36c35j-0", skip=3),
            "date_text": _class_selector("Text-sc-36c35j-0", skip=4),
        },
        detail_fields={
            "description": (
                Path("/html/body/div[1]/div/div[2]/div[3]/div/div/div[3]/div[3]"),
            )
        },
    ),
    "fintech": Layout(
        container=(),
        card=Selector(css_class="eM3bvP"),
        link=_FIRST_ANCHOR,
        card_fields={
            "name": _class_selector("gM3bvP"),
            "level": _class_selector("gM3bvP", skip=1),
            "location": _class_selector("gM3bvP", skip=2),
        },
        detail_fields={"description": _class_selector("dyzaXu")},
        has_search=False,
    ),
    "portal": Layout(
        container=_class_selector("lc-jobs-vacancies-list"),
        card=Selector(css_class="lc-jobs-vacancy-card"),
        link=_class_selector("lc-jobs-vacancy-card__link"),
        card_fields={"company": _class_selector("lc-styled-text")},
        detail_fields={
            "name": _class_selector("lc-jobs-content-header")
            + _class_selector("lc-styled-text__text"),
            "tags": _class_selector("lc-jobs-tags-block"),
            "description": _class_selector("lc-jobs-vacancy-mvp__description"),
        },
    ),
}

SITES_WITHOUT_SEARCH = [
    source for source, layout in LAYOUTS.items() if not layout.has_search
]
