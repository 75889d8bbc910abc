"""Allow or block URLs using host and path rules and a blocklist of individual URLs.

Rules and blocklisted URLs form a lookup table with canonical join keys. Each URL is expanded into
a few candidate keys. A blocked Bloom filter drops nearly all unmatched keys before the shuffle,
and an exact hash join on the rest removes its false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from propensity.functions.columns import literal_array
from propensity.llm.bloom import MAX_BYTES, BlockedBloomFilter
from propensity.llm.tables import join_results, prepare_build_side, text_or_empty

RULE_SCHEMA = "host string, path string, verdict string"
URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches user info, a leading www, a trailing dot and the default HTTP and HTTPS ports.
HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Matches tracking and empty query parameters.
TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|)(=|\z)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for the ``url`` column.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest match
    takes precedence, with ties broken by longer host, then block over allow. A null rule path
    matches every path. Rules without a host or a valid verdict are ignored.

    A URL with no matching rule is blocked if its canonical form equals that of a ``url`` in
    ``blocklist``, and allowed otherwise. A null URL, or one without ``://``, has an empty host and
    path and is allowed.
    """
    rules = _valid_rules(rules)
    lookup = rules.select(concat("host", "path").alias("key"), "host", "verdict")
    if blocklist is not None:
        blocked_urls = blocklist.select(
            _canonical_url_key().alias("key"), lit("block").alias("verdict")
        )
        lookup = lookup.unionByName(blocked_urls.dropna(), allowMissingColumns=True)
    lookup = prepare_build_side(lookup.distinct(), 2 * octet_length("key"))
    bloom = BlockedBloomFilter.build(lookup, max_filter_bytes)

    rule = when(isnotnull("host"), col("key"))
    precedence = struct(length(rule), length("host"), "verdict", rule.alias("rule"))
    verdicts = (
        _url_join_keys(pages, rules)
        .filter(bloom.might_contain(col("key")))
        .join(lookup, "key")
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select(col("url").alias("key"), "best.rule", "best.verdict")
    )
    return join_results(pages, text_or_empty("url"), verdicts).withColumns(
        {
            "host": _host(),
            "path": _url_part(2),
            "verdict": coalesce("verdict", lit("allow")),
        }
    )


def canonical_url() -> Column:
    """Return the canonical form of the ``url`` column, or null if it has no host.

    Strips the scheme, ``HOST_STRIP_PATTERN`` matches, trailing slashes, ``TRACKING_PARAM_PATTERN``
    parameters and the fragment, and sorts the remaining query parameters.
    """
    host = nullif(regexp_replace(_host(), HOST_STRIP_PATTERN, ""), lit(""))
    parameters = F.filter(
        split(_url_part(3), "&"),
        lambda parameter: ~parameter.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(host, concat_ws("?", rtrim(_url_part(2), lit("/")), query))


def _url_part(group_index: int) -> Column:
    return regexp_extract(text_or_empty("url"), URL_PARTS, group_index)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _canonical_url_key() -> Column:
    # Rule keys never start with a slash, so the prefix prevents collisions.
    return concat(lit("//"), canonical_url())


def _valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _ascii_lower("host").alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    is_well_formed = col("host").rlike(r"^[^/]+\z") & col("path").rlike(r"^(/|\z)")
    return normalized.filter(is_well_formed & col("verdict").isin("allow", "block"))


def _url_join_keys(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``url`` into its canonical join ``key`` plus one key per rule shape.

    A shape is a (host label count, path length) pair, so even large rule sets have few shapes.
    """
    label_count = size(split("host", r"\.")).alias("labels")
    path_length = length("path").alias("length")
    shapes = [
        shape.asDict()
        for shape in rules.select(label_count, path_length).distinct().collect()
    ]

    def build_rule_key(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(suffix, left("path", shape["length"]))

    rule_keys = transform(
        literal_array(shapes, "struct<labels: int, length: int>"), build_rule_key
    )
    keys = array_distinct(array_compact(array_append(rule_keys, _canonical_url_key())))
    urls = pages.select(
        text_or_empty("url").alias("url"),
        _host().alias("host"),
        _url_part(2).alias("path"),
    )
    return urls.select("url", explode(keys).alias("key"))
