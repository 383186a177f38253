"""Spark column expressions for parsing URLs and extracting lexical features."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    greatest,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    substring_index,
    translate,
)

# Captures the host, path and query string after the first scheme separator.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Any port or user name is included. The result is empty if the URL is null or has no ``://``.
    """
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the raw path, from the host to the next ``?`` or ``#``; empty if there is no path."""
    return _part(url, 2)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL, keyed by name. Features are never null."""
    url, query = coalesce(url, lit("")), _part(url, 3)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "symbol_ratio": _match_ratio(url, "[^0-9A-Za-z/.:]"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": _count_matches(query, "[^&;]+"),
        "tracking_parameters": _count_matches(
            query, "(^|[&;])(utm_[a-z]*|ref|aff[a-z_]*|[a-z]*clid)="
        ),
        "host_hyphens": _count_matches(host, "-"),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
        "has_fragment": url.contains("#").cast("int"),
        "is_secure": _count_matches(url, "(?i)^https:"),
    }


def url_suffixes(host: Column, path: Column) -> dict[str, Column]:
    """Return the components shared by many URLs, which are used as keys for target encoding."""
    return {
        "ending": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "subdomain": substring_index(host, ".", -3),
        "section": substring_index(path, "/", 2),
        "extension": lower(regexp_extract(path, r"\.([0-9A-Za-z]{1,8})\z", 1)),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits; 0 for an empty string."""
    sorted_chars = array_join(sort_array(split(text, "")), "")
    char_runs = regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0)
    weighted_log_sum = aggregate(
        char_runs, lit(0.0), lambda acc, run: acc + F.length(run) * log2(F.length(run))
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_log_sum / length


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / greatest(F.length(text), lit(1))
