"""URL allow and block rules, with blocks propagated to a page's aliases through redirects and canonical links.

Redirects and canonical links form the edges of an address graph, in which each connected component holds the
aliases of one page. A block on any alias applies to all aliases without a rule of their own, unless one of them is
explicitly allowed. A non-normalized address is treated as a redirect to its normalized form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.columns import with_struct_fields
from annals.llm.frames import stored
from annals.llm.graph import components
from annals.llm.text import ascii_lower, or_empty
from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import tidying_up

RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:base|link|meta)\s[^<>]*>)"
)
_IS_BASE = r"(?is)^<base.*\shref\s*="
_IS_CANONICAL = r"""(?is)^<link.*\srel\s*=\s*["']?canonical["'\s/>]"""
_IS_REFRESH = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh["'\s/>]"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""

# Parts of the authority that do not change the host: user info, a trailing dot and the default HTTP(S) ports.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::(?:80|443)?)?\z"

# Matches a percent sign unless it encodes an unreserved character: a letter, a digit or one of - . _ ~
_NEEDED_ESCAPE = r"(?i)%(?![46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def _extract_query(url: Column) -> Column:
    return F.regexp_extract(url, r"://[^?#]*(\?[^#]*)?", 1)


def _extract_address(url: Column) -> Column:
    """Strip a URL's scheme and fragment, which do not identify the page. Return null if it has no host."""
    return F.when(
        _extract_host(url) != "",
        F.concat(F.lit("://"), _extract_host(url), _path(url), _extract_query(url)),
    )


def _remove_dot_segments(relative_path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in a path relative to the root, and return the absolute path."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", path)
            .otherwise(F.concat_ws("/", path, segment))
        )

    # A trailing dot segment refers to a directory.
    segments = F.split(F.regexp_replace(relative_path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    has_dot_segments = relative_path.rlike(r"(?<![^/])\.\.?(?![^/])")
    return F.when(
        has_dot_segments, F.reduce(segments, F.lit(""), apply_segment)
    ).otherwise(F.concat(F.lit("/"), relative_path))


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against ``base``."""
    directory = F.when(reference.startswith("/"), "").otherwise(
        F.regexp_extract(_path(base), "^/(.*/)?", 1)
    )
    path = _remove_dot_segments(
        F.concat(directory, F.regexp_extract(reference, "^/?([^?#]*)", 1))
    )
    origin = F.concat(F.lit("://"), _extract_host(base))
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), F.concat(origin, _path(base), reference))
        .otherwise(F.concat(origin, path, F.regexp_extract(reference, "[?#].*", 0)))
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the ``url`` and ``target`` of each canonical link and meta refresh redirect in the pages' ``html``.

    Relative targets resolve against the page's first ``<base>``, or else its URL. A null ``html`` yields no links.
    """
    page_tags = pages.select(
        "url", F.regexp_extract_all("html", F.lit(_HEAD_TAG), 1).alias("tags")
    )
    first_base = F.get(F.filter("tags", lambda tag: tag.rlike(_IS_BASE)), 0)
    page_tags = page_tags.withColumn("base", F.regexp_extract(first_base, _HREF, 1))
    # With a plain explode, Catalyst would run the regex on each page a second time to filter out pages without tags.
    tags = page_tags.select("url", "base", F.explode_outer("tags").alias("tag"))
    reference = F.coalesce(
        F.when(tags.tag.rlike(_IS_CANONICAL), F.regexp_extract("tag", _HREF, 1)),
        F.when(
            tags.tag.rlike(_IS_REFRESH), F.regexp_extract("tag", _REFRESH_TARGET, 1)
        ),
    )
    links = tags.withColumn(
        "reference", F.replace(reference, F.lit("&amp;"), F.lit("&"))
    ).where("reference != ''")
    with_base = links.withColumn(
        "base",
        F.when(links.base != "", _resolve_url(links.url, links.base)).otherwise(
            links.url
        ),
    )
    return with_base.select(
        "url", _resolve_url(with_base.base, with_base.reference).alias("target")
    )


def build_normalization_links(pages: DataFrame) -> DataFrame:
    """Return each non-normalized ``url`` with its normalized form as the ``target``.

    Following RFC 3986 section 6, a normalized URL has no user info, default port, trailing dot in the host,
    unnecessary percent-encoding, dot segment or empty path. These links stop such variants from bypassing a block.
    A URL without a host yields no link.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    url_parts = with_struct_fields(
        pages.select("url"),
        F.struct(_extract_host(url).alias("host"), _path(url).alias("path")),
    )
    escaped_path = F.replace(
        F.regexp_replace(path, _NEEDED_ESCAPE, "%25"), F.lit("+"), F.lit("%2B")
    )
    relative_path = F.substr(
        F.when(path.contains("%"), F.url_decode(escaped_path)).otherwise(path), F.lit(2)
    )
    normalized = F.concat(
        F.regexp_replace(host, _HOST_STRIP_PATTERN, ""),
        _remove_dot_segments(relative_path),
    )
    unnormalized_urls = url_parts.where(
        (host != "") & (normalized != F.concat(host, path))
    )
    return unnormalized_urls.select(
        "url", F.concat(F.lit("://"), normalized, _extract_query(url)).alias("target")
    )


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    Each path is truncated to every prefix length used by its domain's rules, and the prefixes serve as join keys.
    This avoids a cross join of pages and rules on sites that have many of both.
    """
    valid_rules = rules.dropna(subset=["host", "path"]).where(
        "verdict IN ('allow', 'block')"
    )
    normalized_rules = valid_rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
    )
    verdicts = aggregate_by_keys(
        normalized_rules, ["domain", "prefix"], verdict="min(verdict)"
    )
    prefix_lengths = aggregate_by_keys(
        normalized_rules, ["domain"], lengths="collect_set(length(prefix))"
    )
    (max_depth,) = normalized_rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()

    domains_sql = f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    domain_matches = lookup_join(
        host_paths.selectExpr("host", "path", f"explode({domains_sql}) AS domain"),
        prefix_lengths,
        ["domain"],
        "inner",
    )
    prefixes_sql = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    path_prefixes = domain_matches.selectExpr(
        "host", "path", "domain", f"explode({prefixes_sql}) AS prefix"
    )
    prefix_matches = lookup_join(path_prefixes, verdicts, ["domain", "prefix"], "inner")
    rule_matches = prefix_matches.selectExpr(
        "host", "path", "verdict", "domain || prefix AS rule"
    )
    best_matches = aggregate_by_keys(
        rule_matches, ["host", "path"], best="min(struct(-length(rule), verdict, rule))"
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _find_blocked_aliases(
    edges: DataFrame, nodes: DataFrame, rule_matches: DataFrame
) -> DataFrame:
    """Return each ``address`` that has a blocked alias and no allowed one, with the rule in ``blocked_by``."""
    node_ids = nodes.select("address", "node")
    indexed_edges = edges.join(node_ids.toDF("source", "one"), "source").join(
        node_ids.toDF("target", "other"), "target"
    )
    members = nodes.join(
        components(indexed_edges.select("one", "other")), "node", "left"
    ).selectExpr("address", "host", "path", "coalesce(component, node) AS component")
    component_verdicts = aggregate_by_keys(
        members.join(rule_matches, ["host", "path"]),
        ["component"],
        blocked="every(verdict = 'block')",
        blocked_by="min(rule)",
    )
    return lookup_join(
        members, component_verdicts.where("blocked"), ["component"], "inner"
    ).select("address", "blocked_by")


@tidying_up
def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Assign an allow or block verdict to every page.

    A rule matches a URL on its host or a subdomain if the rule's path is a prefix of the URL's. The longest rule
    wins, and allow wins ties. A page with no matching rule is allowed unless it is an alias of a blocked address.

    A URL that is null or lacks ``://`` has an empty host and path, and no aliases. Links to or from such a URL are
    ignored, as are rules with a null field or an unknown verdict. Every row of ``pages``, including duplicates,
    produces one output row, and extra columns are ignored. Empty input returns no rows.

    Args:
        pages: ``page_id`` and ``url``.
        rules: ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. May contain millions of rows.
        links: ``url`` and ``target``, from ``extract_page_links``, ``build_normalization_links`` or a crawler's
            redirect log. Neither endpoint has to appear in ``pages``.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule`` or null, ``verdict``, and ``blocked_by``: the rule
        that blocked the page through an alias, or null.
    """
    url, address = F.col("url"), F.col("address")
    endpoints = links.select(
        _extract_address(url).alias("source"),
        _extract_address(F.col("target")).alias("target"),
    )
    edges = stored(endpoints.distinct(), "page-links").where("source != target")
    linked_addresses = edges.select(
        F.explode(F.array("source", "target")).alias("address")
    ).distinct()
    indexed_addresses = linked_addresses.select(
        "*", _extract_host(address), _path(address), F.monotonically_increasing_id()
    )
    nodes = stored(
        indexed_addresses.toDF("address", "host", "path", "node"), "addresses"
    )

    parsed = pages.select(
        "page_id", _extract_host(url), _path(url), _extract_address(url)
    ).toDF("page_id", "host", "path", "address")
    rule_matches = stored(
        _match_longest_rules(
            parsed.select("host", "path").union(nodes.select("host", "path")), rules
        ),
        "ruled",
    )
    joined = lookup_join(
        lookup_join(parsed, rule_matches, ["host", "path"]),
        _find_blocked_aliases(edges, nodes, rule_matches),
        ["address"],
    )
    return joined.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(blocked_by IS NULL, 'allow', 'block')) AS verdict",
        "if(rule IS NULL, blocked_by, NULL) AS blocked_by",
    )
