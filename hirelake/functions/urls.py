"""Build, resolve and canonicalize URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    when,
)

from hirelake.functions.expressions import let
from hirelake.functions.text import null_if_empty

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = f"^(?:{_SCHEME})?(?://[^/?#]*)?"
_PATH_PARTS = f"(?s)({_ORIGIN}+[^/?#]*)/([^?#]*)(.*)"
_LINK_PARTS = r"(?s)^(.*?://)([^/?]*@)?([^/?]*)([^?]*)\??(.*)"


def build_search_url(base_url: Column | str, term: Column | str) -> Column:
    """Build a site's search URL, lowercasing the term and encoding its spaces as '+'."""
    return concat(base_url, lit("?text="), replace(lower(term), lit(" "), lit("+")))


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    origin, path, suffix = (
        regexp_extract(url, _PATH_PARTS, group) for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"(?:^|/)\.\.?\z", "$0/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    normalized_url = concat(
        origin, lit("/"), array_join(resolved_segments, "/"), suffix
    )
    return when(url.contains("/.") & url.rlike(_PATH_PARTS), normalized_url).otherwise(
        url
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL, per RFC 3986, section 5.2.

    Case and percent-encoding are preserved.
    """
    page_url = regexp_extract(base_url, "^[^?#]*", 0)
    directory_url = regexp_extract(
        regexp_replace(page_url, r"^[^/]*//[^/]*\z", "$0/"), "(?s)^.*/", 0
    )
    prefix = (
        when(href.startswith("//"), regexp_extract(base_url, f"^{_SCHEME}", 0))
        .when(href.startswith("/"), regexp_extract(base_url, _ORIGIN, 0))
        .when(href.rlike(f"^{_SCHEME}"), "")
        .otherwise(directory_url)
    )
    return (
        when(
            (href == "") | href.startswith("#"),
            concat(substring_index(base_url, "#", 1), href),
        )
        .when(href.startswith("?"), concat(page_url, href))
        .otherwise(let(concat(prefix, href), _remove_dot_segments))
    )


def canonical_link(link: Column) -> Column:
    """Normalize a URL so that equivalent links compare equal.

    Removes the fragment, trailing slashes and 'utm_' parameters, and lowercases the scheme and
    host. Strings without '://' are returned unchanged.
    """
    defragged_url = substring_index(link, "#", 1)
    scheme, userinfo, host, path, query = (
        regexp_extract(defragged_url, _LINK_PARTS, group) for group in range(1, 6)
    )
    query_params = F.filter(split(query, "&"), lambda param: ~param.startswith("utm_"))
    canonical_url = concat_ws(
        "?",
        concat(lower(scheme), userinfo, lower(host), rtrim(path, lit("/"))),
        null_if_empty(array_join(query_params, "&")),
    )
    return (
        when(defragged_url.contains("://"), canonical_url)
        .when(link.contains("://"), defragged_url)
        .otherwise(link)
    )
