"""Column expressions for extracting hosts and building sort keys from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    trim,
)

_SCHEME_AND_USER = r"(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
_URL_PATTERN = rf"^{_SCHEME_AND_USER}(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_HOST, _PORT, _PATH, _QUERY = 1, 2, 3, 4
# Characters that would break a WARC header or an index line.
_ESCAPES = {" ": "%20", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(lower(url), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or an empty string if there is none."""
    return _extract_url_part(coalesce(trim(url), lit("")), _HOST)


def to_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL, or return ``about:blank`` if it is null or empty."""
    for character, escape in _ESCAPES.items():
        url = replace(url, lit(character), lit(escape))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def to_surt_key(uri: Column) -> Column:
    """Build a SURT key that sorts a site's pages together, such as ``org,example)/path?a=1&b=2``.

    The key ignores case, scheme, user info, ``www``, default ports, query parameter order and the fragment.
    """
    labels = split(
        regexp_replace(_extract_url_part(uri, _HOST), r"^www\d*\.|\.$", ""), r"\."
    )
    port = regexp_replace(_extract_url_part(uri, _PORT), r"^:(80|443)?$", "")
    path = regexp_replace(_extract_url_part(uri, _PATH), r"^$", "/")
    query_params = sort_array(
        array_remove(split(_extract_url_part(uri, _QUERY), "&"), "")
    )
    query = nullif(array_join(query_params, "&"), lit(""))
    reversed_host = array_join(reverse(labels), ",")
    return concat_ws("?", concat(reversed_host, port, lit(")"), path), query)
