"""Column expressions for parsing page paths and URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    try_url_decode,
)


def page_kind(urlname: Column | str) -> Column:
    """Extract the first path segment, e.g. ``/item`` from ``/item/garden/101``."""
    return substring_index(lower(trim(urlname)), "/", 2)


def page_section(urlname: Column | str) -> Column:
    """Extract the first two path segments, e.g. ``/item/garden`` from ``/item/garden/101``."""
    return substring_index(lower(trim(urlname)), "/", 3)


def host(url: Column | str) -> Column:
    """Extract the URL's host, or an empty string if absent. Unlike ``parse_url``, this tolerates malformed URLs."""
    return regexp_extract(url, r"//([^/?#]*)", 1)


def query_string(url: Column | str) -> Column:
    """Extract the URL's query string, which identifies the campaign or search, or an empty string if absent."""
    return regexp_extract(url, r"\?([^#]*)", 1)


def query_parameter(url: Column | str, name: str) -> Column:
    """Extract the URL-decoded value of a query parameter, or null if it is absent or empty."""
    raw_value = regexp_extract(url, rf"^[^#]*?[?&]{re.escape(name)}=([^&#]*)", 1)
    return nullif(coalesce(try_url_decode(raw_value), raw_value), lit(""))


def normalized_host(url: Column | str) -> Column:
    """Return the lowercase host without a ``www.`` or ``m.`` prefix, so desktop and mobile hosts match."""
    return regexp_replace(lower(host(url)), r"^(www|m)\.", "")
