"""Allow or block URLs using rules and a domain blocklist, without joining to either.

Each entry is encoded as a lookup key such as "block example.org/es/". Each URL generates a few
candidate keys, and a Bloom cascade over all candidates in the corpus tests membership exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.bloom_cascade import BITS_PER_KEY, MAX_BYTES, with_matching_keys
from stakefile.llm.text import lower_ascii, null_to_empty
from stakefile.runtime import checkpoint_to_storage

# Hostname keywords that indicate adult, gambling, drug, advertising or abusive sites.
BLOCKLIST_KEYWORDS = """
    adult porn xxx escort casino bets betting poker slots pills viagra
    ads adserver tracker spam malware phishing warez
""".split()
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict` and any `blocked_domain`.

    `rules` has `verdict` (allow or block), `host` and `path`. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, and
    block wins ties. If no rule matches, a URL is blocked if it is under a `host` in
    `blocked_domains`, and allowed otherwise. A null rule path is treated as empty; entries without
    a host or verdict are ignored. Lists too large for one cascade of `max_bytes` take several passes.

    A null URL, or one without "://", has an empty host and path and is allowed. IDs may be null,
    URLs are never truncated, and duplicate rows are preserved. Extra columns are ignored, and
    empty input returns no rows.
    """
    urls = _parse_urls(pages)
    entries = checkpoint_to_storage(
        rules.selectExpr("verdict AS kind", "host", "coalesce(path, '') AS path")
        .filter("kind IN ('allow', 'block') AND left(path, 1) IN ('', '/')")
        .union(blocked_domains.selectExpr("'domain'", "host", "''"))
        .filter("host != ''")
        .withColumn("host", lower_ascii(F.col("host")))
    )
    entry_keys = entries.selectExpr("concat(kind, ' ', host, path) AS key")

    def longest_match_sql(condition: str) -> str:
        keys_with_length = f"transform(filter(listed, key -> {condition}), key -> struct(length(key), key))"
        return f"array_max({keys_with_length}).key"

    is_domain = "startswith(key, 'domain ')"
    return (
        with_matching_keys(
            urls, _candidate_lookup_keys(entries), entry_keys, bits_per_key, max_bytes
        )
        .select(
            "*",
            *to_aliased_columns(
                rule=longest_match_sql(f"NOT {is_domain}"),
                domain=longest_match_sql(is_domain),
            ),
        )
        .selectExpr(
            *urls.columns,
            "substring(rule, instr(rule, ' ') + 1) AS rule",
            "coalesce(substring_index(rule, ' ', 1), nvl2(domain, 'block', 'allow')) AS verdict",
            "substring(domain, instr(domain, ' ') + 1) AS blocked_domain",
        )
    )


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Build a blocklist of crawled `host` suffixes, each from the first label with a keyword."""
    keyword_pattern = rf"(^|-)({'|'.join(map(re.escape, keywords))})(-|$)"
    labels = F.split("host", r"\.")
    first_match = F.array_position(
        F.transform(labels, lambda label: label.rlike(keyword_pattern)), True
    ).cast("int")
    domain = F.concat_ws(".", F.slice(labels, first_match, F.size(labels)))
    return (
        _parse_urls(pages)
        .filter(first_match > 0)
        .select(domain.alias("host"))
        .distinct()
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.select("page_id", lower_ascii(host).alias("host"), path.alias("path"))


def _candidate_lookup_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct entry kind, host label count and path length."""
    key_formats = entries.selectExpr(
        "kind", r"size(split(host, r'\.'))", "length(path)"
    ).distinct()
    keys = ", ".join(
        f"concat('{kind} ', substring_index(host, '.', {-num_labels}), left(path, {path_length}))"
        for kind, num_labels, path_length in sorted(key_formats.collect())
    )
    return F.expr(f"CAST(array({keys}) AS array<string>)")
