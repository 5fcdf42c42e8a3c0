"""URL parsing and allowlist/blocklist rule matching."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from kickstand.llm.texts import lower_ascii, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Top-level domains always count as suffixes.
COMPOUND_SUFFIXES = frozenset("""
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk
    com.mx com.sg com.tr com.tw com.ua edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk
    """.split())

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url_column: str = "url") -> Column:
    """Extract the lowercased authority after the first ``://``. Empty if there is no ``://``."""
    return lower_ascii(regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, 1))


def extract_path(url_column: str = "url") -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, 2)


def normalize_host(host: Column) -> Column:
    """Strip user info, port and trailing dot, so a site cannot use them to appear as a new host."""
    return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")


def extract_suffix_and_domain(
    host: Column, compound_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a normalized host's public suffix and registered domain. An IP is its own domain."""

    def get_last_labels(n_labels: int | Column) -> Column:
        return call_function("substring_index", host, lit("."), -lit(n_labels))

    suffix_depth = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        suffixes = [
            suffix for suffix in compound_suffixes if suffix.count(".") + 1 == n_labels
        ]
        suffix_depth = when(
            get_last_labels(n_labels).isin(suffixes), n_labels
        ).otherwise(suffix_depth)
    is_ip_address = host.rlike(r"(\]|(^|\.)\d+)\z")
    return (
        when(is_ip_address, "").otherwise(get_last_labels(suffix_depth)),
        when(is_ip_address, host).otherwise(get_last_labels(suffix_depth + 1)),
    )


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return ``(rule, verdict)`` for the longest matching rule, or null. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        best_match = best_match.when(
            is_match, struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return best_match
