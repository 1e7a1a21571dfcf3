"""Column expressions for the request and URL rules of cleaning.

All matching is literal and case-sensitive; URLs are never decoded,
lower-cased or stripped of their query string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request prefixes of static assets and avatar-server calls, dropped by cleaning.
# The second has no trailing slash, so '/uc_server_old' is dropped as well.
STATIC_PREFIXES = ("GET /static/", "GET /uc_server")

# Method prefixes removed from the request, slash included; one at most.
METHOD_PREFIXES = ("GET /", "POST /")

# Protocol suffix removed from the end of the request; other protocols stay.
PROTOCOL_SUFFIX = " HTTP/1.1"

# Substring that marks a request to the registration page.
REGISTRATION_MARKER = "member.php?mod=register"


def is_static(request: Column, prefixes: Sequence[str] = STATIC_PREFIXES) -> Column:
    """True when the request starts with one of the static prefixes."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | request.startswith(p)
    return cond


def strip_method(request: Column, prefixes: Sequence[str] = METHOD_PREFIXES) -> Column:
    """Remove one leading method prefix such as ``GET /``."""
    out = None
    for p in prefixes:
        branch = request.substr(F.lit(len(p) + 1), F.length(request))
        out = F.when(request.startswith(p), branch) if out is None else out.when(request.startswith(p), branch)
    return out.otherwise(request)


def strip_protocol(url: Column, suffix: str = PROTOCOL_SUFFIX) -> Column:
    """Remove one trailing protocol suffix such as `` HTTP/1.1``."""
    return F.when(url.endswith(suffix), url.substr(F.lit(1), F.length(url) - len(suffix))).otherwise(url)


def request_url(request: Column) -> Column:
    """The stored URL: method prefix, then protocol suffix removed.

    ``GET / HTTP/1.1`` gives the empty string (the home page), while
    ``HEAD /a HTTP/1.1`` keeps its method and ``GET /a HTTP/1.0`` its protocol.
    """
    return strip_protocol(strip_method(request))


def is_registration(url: Column, marker: str = REGISTRATION_MARKER) -> Column:
    """True when the URL contains the registration marker anywhere."""
    return url.contains(marker)
