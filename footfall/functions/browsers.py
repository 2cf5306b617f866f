"""Device and browser detection from user-agent strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

# Keyword regex for each device class. The first match wins.
DEVICE_PATTERNS = {
    "tablet": "tablet|ipad",
    "phone": "phone|mobile|android",
    "desktop": "desktop|windows|macintosh|x11",
}

# Regex preceding each browser's version. The first match wins, as most user agents also name browsers listed later.
BROWSER_PATTERNS = {
    "Edge": "Edg(?:e|A|iOS)?/",
    "Opera": "OPR/",
    "Samsung Internet": "SamsungBrowser/",
    "Firefox": "(?:Firefox|FxiOS)/",
    "Chrome": "(?:Chrome|CriOS)/",
    "Safari": "AppleWebKit/.* Version/",
    "Internet Explorer": "(?:MSIE |Trident/.* rv:)",
}


def device_class(user_agent: Column | str) -> Column:
    """Return the matching device class from ``DEVICE_PATTERNS``, or ``other`` for scripts, probes, etc."""
    user_agent_lower = lower(user_agent)
    return coalesce(
        *[
            when(user_agent_lower.rlike(pattern), device)
            for device, pattern in DEVICE_PATTERNS.items()
        ],
        lit("other"),
    )


def browser(user_agent: Column | str) -> Column:
    """Return the browser and major version using ``BROWSER_PATTERNS``, falling back to the first product token."""
    candidates = [
        concat(
            lit(f"{name}/"),
            nullif(regexp_extract(user_agent, f"{pattern}([0-9]+)", 1), lit("")),
        )
        for name, pattern in BROWSER_PATTERNS.items()
    ]
    return coalesce(*candidates, regexp_extract(user_agent, "^[^ .]*", 0))
