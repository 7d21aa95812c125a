"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.text import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters identify the traffic source and never affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|mc_eid|msclkid)(=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to ``host/path?query`` so that equivalent URLs compare equal.

    Removes the scheme, user info, default port, leading ``www.``, empty and dot segments, tracking
    parameters and fragment. The path is percent-decoded and query parameters are sorted. Returns
    null if there is no host.
    """
    host = _canonical_host(url)
    return F.when(
        host != "", F.concat(host, _canonical_path(url), _canonical_query(url))
    )


def reversed_host_key(url: Column) -> Column:
    """Return the canonical URL with its host reversed, so a site and its subdomains sort together.

    ``https://blog.example.org/a`` becomes ``org,example,blog)/a``. Keys contain no spaces or control
    characters. All inputs without a host map to the key ``)/``.
    """
    reversed_host = F.array_join(F.reverse(F.split(_canonical_host(url), r"\.")), ",")
    key = F.concat(
        reversed_host, F.lit(")"), _canonical_path(url), _canonical_query(url)
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _canonical_host(url: Column) -> Column:
    return F.regexp_replace(
        extract_host(url), r"(?s)\A(.*@)?(www\.)?|\.?(:80|:443|:)?\z", ""
    )


def _canonical_path(url: Column) -> Column:
    """Normalize the path from right to left, with each ``..`` skipping the next named segment."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return F.struct(skip_count.alias("cancelled"), suffix.alias("rest"))

    def prepend_segment(state: Column, segment: Column) -> Column:
        skip_count = state["cancelled"]
        suffix = state["rest"]
        return (
            F.when(segment.isin("", "."), state)
            .when(segment == "..", make_state(skip_count + 1, suffix))
            .when(skip_count > 0, make_state(skip_count - 1, suffix))
            .otherwise(make_state(skip_count, F.concat(F.lit("/"), segment, suffix)))
        )

    path = extract_path(url)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    resolved = F.aggregate(
        F.reverse(F.split(decoded, "/")),
        make_state(F.lit(0), F.lit("")),
        prepend_segment,
    )
    return F.concat(F.lit("/"), F.substr(resolved["rest"], F.lit(2)))


def _canonical_query(url: Column) -> Column:
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.array_join(F.sort_array(params), "&")
    return F.regexp_replace(query, r"(?s)\A(?=.)", "?")
