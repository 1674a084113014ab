"""Allow/block filtering of pages by their URL and its aliases.

Redirects and canonical links mark two URLs as aliases of the same page. A block on one URL therefore propagates to
its whole connected component, except for URLs explicitly allowed by a rule. Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from airshed.llm.corpus import text_or_empty
from airshed.operators.components import connected_components
from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|fbclid|gclid|ref)(?:=|$)"
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^<>]*+>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_PATTERN = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if absent."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no host part."""
    return _url_part(url, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (action, host, path) rules. Read long lists from storage instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule has an ``action`` (``allow`` or ``block``), a ``host`` and a ``path``. It matches URLs on that host or
    its subdomains by path prefix. The longest match takes precedence, with ties resolved in favour of ``allow``.
    Rules with a null field are ignored. Alias links come from each page's canonical and meta refresh tags, and
    from ``redirects`` (``url``, ``target``), such as a crawler's HTTP redirect log. Redirect chains may be of any
    length, contain cycles, and pass through URLs that were never crawled.

    The result has ``page_id``, ``host``, ``path``, the directly matched ``rule`` or null, and the ``verdict``. For
    a page blocked through an alias, ``blocked_by`` is the lexicographically smallest blocked URL. Pages are allowed
    by default, including those whose URL is null or has no host.
    """
    url = col("url")
    parsed_pages = materialise(
        pages.select(
            "page_id",
            text_or_empty("url"),
            _extract_redirect_targets(text_or_empty("html")).alias("targets"),
        )
    )
    links = parsed_pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target").dropna())
    links = materialise(
        links.select("url", _resolve_url(url, col("target")).alias("target"))
    )

    urls = (
        parsed_pages.select("url")
        .union(links.select(explode(array("url", "target"))))
        .distinct()
    )
    rule_matches = materialise(_select_best_rules(urls, rules))
    edges = links.select(
        _normalise_url(url).alias("node"), _normalise_url(col("target")).alias("other")
    ).filter("node != other")
    components = materialise(connected_components(edges))

    def with_alias_class(df: DataFrame, salt_column: str) -> DataFrame:
        joined = join_lookup(
            df.withColumn("node", _normalise_url(url)),
            components,
            ["node"],
            [salt_column],
            "left",
        )
        return joined.withColumn("alias_class", coalesce("component", "node"))

    blocked_classes = with_alias_class(
        rule_matches.filter("action = 'block'"), "url"
    ).groupBy("alias_class")
    blocked_classes = materialise(blocked_classes.agg(F.min("url").alias("blocked_by")))
    pages_with_rules = with_alias_class(
        join_lookup(parsed_pages, rule_matches, ["url"], ["page_id"], "left"), "page_id"
    )
    return join_lookup(
        pages_with_rules, blocked_classes, ["alias_class"], ["page_id"], "left"
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        expr("coalesce(action, if(blocked_by IS NULL, 'allow', 'block'))").alias(
            "verdict"
        ),
        when(isnull("rule"), col("blocked_by")).alias("blocked_by"),
    )


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each ``url`` that matches any rule.

    Each URL is exploded into join keys: every suffix of its host, with its path truncated to each prefix length
    used by that domain's rules. A URL therefore joins only to matching rules, however many its domain has.
    """
    rules = rules.filter("action IN ('allow', 'block')").select(
        "action",
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        col("path").alias("prefix"),
    )
    rules = materialise(rules.dropna().distinct())
    prefix_lengths = materialise(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )

    url = col("url")
    domains_sql = "explode(transform(labels, (_, n) -> array_join(slice(labels, n + 1, size(labels)), '.'))) AS domain"
    prefixes_sql = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS prefix"
    parsed_urls = urls.select(
        url, split(url_host(url), r"\.").alias("labels"), url_path(url).alias("path")
    )
    domain_matches = join_lookup(
        parsed_urls.selectExpr("url", "path", domains_sql),
        prefix_lengths,
        ["domain"],
        ["url"],
    )
    priority = expr(
        "struct(length(domain || prefix), action = 'allow', domain || prefix AS rule, action)"
    )
    return (
        join_lookup(
            domain_matches.selectExpr("url", "domain", prefixes_sql),
            rules,
            ["domain", "prefix"],
            ["url"],
        )
        .groupBy("url")
        .agg(F.max(priority).alias("winner"))
        .select("url", "winner.rule", "winner.action")
    )


def _extract_redirect_targets(html: Column) -> Column:
    """Extract the targets of canonical and meta refresh tags, ignoring tags inside comments and scripts."""
    targets = transform(
        regexp_extract_all(html, lit(_TAG_PATTERN), 0),
        lambda tag: concat(
            regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        ),
    )
    return transform(
        array_remove(targets, ""),
        lambda target: replace(target, lit("&amp;"), lit("&")),
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        return (
            when(
                segment == "..",
                F.slice(segments, 1, greatest(size(segments) - 1, lit(1))),
            )
            .when(segment == ".", segments)
            .otherwise(array_append(segments, segment))
        )

    ref_path, ref_query = (
        regexp_extract(reference, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    path = (
        when(ref_path == "", url_path(base))
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(
            concat(regexp_extract(url_path(base), r"(?s)^(.*)/", 1), lit("/"), ref_path)
        )
    )
    normalised_path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )
    scheme = substring_index(base, "://", 1)
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, lit(":"), reference))
        .when((ref_path == "") & (ref_query == ""), base)
        .otherwise(
            concat(scheme, lit("://"), url_host(base), normalised_path, ref_query)
        )
    )


def _normalise_url(url: Column) -> Column:
    """Strip parts that servers commonly normalise: scheme, ``www.``, trailing slash, tracking parameters, fragment."""
    host = nullif(regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", ""), lit(""))
    query_params = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        host,
        regexp_replace(url_path(url), "/$", ""),
        lit("?"),
        array_join(query_params, "&"),
    )


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
