"""URL allow and block rules with alias resolution, implemented using only DataFrame functions.

Two URLs are aliases if a redirect or canonical link connects them or, heuristically, if they differ only by a `www.`
or `m.` host prefix, a trailing slash or index page, or tracking parameters. Connected components of the alias graph
are computed with the distributed star algorithm in `operators.graph`, and a block on any URL propagates to the rest
of its component. A URL that directly matches an allow rule stays allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.frames import join_summary, materialize_with_cleanup
from procurelens.operators.graph import find_component_members

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Match comments and scripts in full so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)="


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if missing."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme name and fragment and lowercase the host. Return null if the URL has no host."""
    host = extract_host(url)
    return F.when(
        host != "",
        F.concat(F.lit("://"), host, F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1)),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return F.btrim(value, F.lit("\"' \t\r\n"))


def _extract_target_url(tag: Column) -> Column:
    """Extract the target URL of a canonical link or meta refresh tag; null or empty for any other tag."""
    refresh_target = F.regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    reference = F.when(
        _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute(tag, "href"),
    ).when(F.lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_target)
    return F.replace(reference, F.lit("&amp;"), F.lit("&"))


def _resolve_relative_path(path: Column, base_path: Column) -> Column:
    """Resolve a relative path against `base_path`, handling any number of leading `./` and `../` segments."""
    dot_prefix = F.regexp_extract(path, r"^(?:\.\.?(?:/|\z))*+", 0)
    segments = F.split(base_path, "/")
    parent_segments = F.slice(
        segments,
        1,
        F.greatest(
            F.size(segments) - 1 - F.regexp_count(dot_prefix, F.lit(r"\.\.")), F.lit(1)
        ),
    )
    return F.concat_ws("/", parent_segments, F.substr(path, F.length(dot_prefix) + 1))


def _resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve a reference against `base_url` to get an absolute URL."""
    path, query = (
        F.regexp_extract(reference, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    absolute_path = F.when(path == "", extract_path(base_url)).when(
        path.startswith("/"), path
    )
    absolute_path = absolute_path.otherwise(
        _resolve_relative_path(path, extract_path(base_url))
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .otherwise(F.concat(F.lit("://"), extract_host(base_url), absolute_path, query))
    )


def _extract_aliases(html: Column, base_url: Column) -> Column:
    """Extract the normalized target URLs of a page's canonical links and meta refresh redirects."""
    references = F.transform(
        F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), _extract_target_url
    )
    urls = F.transform(
        F.filter(references, lambda ref: ref.rlike("^[^#]")),
        lambda ref: _resolve_url(ref, base_url),
    )
    return F.transform(urls, _normalize_url)


def _canonicalize_url(url: Column) -> Column:
    """Strip any `www.` or `m.` host prefix, trailing slash or index page, and tracking parameters."""
    host = F.regexp_replace(extract_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(extract_path(url), r"/(index\.html?)?\z", "")
    parameters = F.split(F.regexp_extract(url, r"(?s)\?(.*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return F.concat(
        F.lit("://"), host, path, F.when(query == "", "").otherwise("?"), query
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `ruling` for each `address`. Unmatched addresses are omitted."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    rules = materialize_with_cleanup(
        valid_rules.groupBy(host.alias("domain"), path.alias("prefix")).agg(
            F.min("verdict").alias("ruling")
        )
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    # Look up each address once per distinct prefix length of a domain instead of comparing it with every rule.
    prefix_lengths = materialize_with_cleanup(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )

    def extract_host_suffix(label_count: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )

    suffix_count = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    domains = addresses.select(
        "address",
        extract_host(F.col("address")).alias("host"),
        extract_path(F.col("address")).alias("path"),
    ).withColumn(
        "domain",
        F.explode(F.transform(F.sequence(F.lit(1), suffix_count), extract_host_suffix)),
    )
    prefixes = (
        join_summary(domains, prefix_lengths, "domain", "inner")
        .withColumn("length", F.explode("lengths"))
        .select("address", "domain", F.left("path", "length").alias("prefix"))
    )
    rule = F.concat("domain", "prefix")
    return (
        join_summary(prefixes, rules, ["domain", "prefix"], "inner")
        .groupBy("address")
        .agg(
            F.min(F.struct(-F.length(rule), "ruling", rule.alias("rule"))).alias("best")
        )
        .select("address", "best.rule", "best.ruling")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
    follow_custom: bool = True,
) -> DataFrame:
    """Apply `rules` (`verdict`, `host`, `path`) to `pages` (`page_id`, `url`, `html`).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence, with ties resolved to `allow`. An unmatched page is blocked if any of its aliases is blocked, and
    otherwise gets `default`. Aliases come from canonical links, meta refresh tags, the crawler's `redirects`
    (`source`, `target`) and, if `follow_custom` is set, heuristic URL canonicalization. They need not appear in
    `pages`. Scheme and fragment are ignored when comparing URLs.

    Returns one row per input row with `page_id`, `host`, `path`, the directly matched `rule` or null, the `verdict`,
    and `blocked_alias`, the URL (without scheme) from which a block was inherited.

    A null URL, or one without `://`, has an empty host and path and gets `default`; null HTML has no links. Duplicate
    rows and rows with null or shared ids are each evaluated. A null rule path is treated as empty, and rules with no
    host or an unknown verdict are ignored. Empty input produces an empty result, and extra columns are ignored.
    """
    url = F.col("url").cast("string")
    url_parts = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _normalize_url(url).alias("address"),
    )
    parsed = materialize_with_cleanup(
        pages.select("page_id", "html", *url_parts)
        .withColumn(
            "aliases", _extract_aliases(F.col("html").cast("string"), F.col("address"))
        )
        .drop("html")
    )
    edges = parsed.select(
        F.col("address").alias("source"), F.explode("aliases").alias("target")
    )
    if follow_custom:
        edges = edges.union(
            parsed.select("address", _canonicalize_url(F.col("address")))
        )
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                _normalize_url(F.col("source")), _normalize_url(F.col("target"))
            )
        )
    members = find_component_members(materialize_with_cleanup(edges))
    alias_components = members.union(
        members.select("component", "component").distinct()
    ).toDF("address", "component")

    rule_matches = materialize_with_cleanup(
        _match_rules(
            parsed.select("address").union(alias_components.select("address")), rules
        )
    )
    blocked_components = (
        alias_components.join(rule_matches.where(F.col("ruling") == BLOCK), "address")
        .groupBy("component")
        .agg(F.substr(F.min("address"), F.lit(len("://") + 1)).alias("blocked_alias"))
    )
    inherited_blocks = join_summary(
        alias_components.join(rule_matches, "address", "left_anti"),
        blocked_components,
        "component",
        "inner",
    )
    decisions = rule_matches.unionByName(
        materialize_with_cleanup(
            inherited_blocks.select(
                "address", F.lit(BLOCK).alias("ruling"), "blocked_alias"
            )
        ),
        allowMissingColumns=True,
    )
    verdict = F.coalesce("ruling", F.lit(default)).alias("verdict")
    return join_summary(parsed, decisions, "address").select(
        "page_id", "host", "path", "rule", verdict, "blocked_alias"
    )
