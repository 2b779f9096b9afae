"""URL filtering: rules by host and path, spread over redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.components import connected_components
from faremill.llm.staging import Staging

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The address that variants of a URL share.

    Scheme, ``www.``, query, fragment, a closing slash and ``.html`` don't
    count; null without a host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(?:\.html?|/)$", "")))


def declared_target(html: Column) -> Column:
    """The link that a page names as canonical or sends its reader on to, as it is written; else null."""
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>;]+)", 1)
    return F.coalesce(F.nullif(canonical, F.lit("")), F.nullif(refresh, F.lit("")))


def resolved(link: Column, url: Column) -> Column:
    """The absolute URL of a link on the page ``url``; null if either is null.

    Query and fragment of the page's own URL are left out, and dot segments
    (``../``) stay as they are written.
    """
    part = lambda pattern: F.regexp_extract(url, pattern, 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(part(r"(?s)^.*?:(?=//)"), link))
        .when(link.startswith("/"), F.concat(part(r"(?s)^.*?://[^/?#]*"), link))
        .when(link.rlike("^[?#]"), F.concat(part(r"(?s)^.*?://[^?#]*"), link))
        .otherwise(F.concat(part(r"(?s)^.*?://[^/?#]*"), F.lit("/"), F.regexp_extract(path_of(url), "(?s)^/(.*/)?", 1), link))
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, action) of the longest rule that fits, or null.

    A rule (action, host, path) fits its host and all subdomains when the
    path starts with the rule's.
    """
    found = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(action).alias("action")),
        )
        for action, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    ]
    return F.coalesce(*found)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Return (key, host, path, rule, verdict) for every page.

    A page that a rule fits gets that rule's verdict.  Any other page is
    judged by its aliases, all URLs joined to it by redirects, canonical
    links or a shared address, whether or not they are pages of the table:
    blocked if a rule blocks one of them, unless a rule expressly allows one.
    Pages without a blocked alias are allowed, so are null URLs and those
    without a host.  The rules are a short policy list.
    """
    staging = Staging(pages.sparkSession)
    host, path = host_of(F.col(url)), path_of(F.col(url))
    link = F.col("link")
    judged = pages.select(
        F.col(key).alias("key"), host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("found"),
        address(F.col(url)).alias("address"), F.col(url).alias("url"), declared_target(F.col(html)).alias("link"),
    ).withColumn("link", F.when(link.isNotNull(), resolved(link, F.col("url")))).select("*", address(link).alias("target"), matching_rule(host_of(link), path_of(link), rules).alias("there"))
    judged = staging.write(
        judged.select("key", "host", "path", "found.rule", "found.action", "address", "target", F.col("there.action").alias("target_action")), "judged"
    )
    placed = connected_components(judged, "address", "target", staging)
    ends = judged.select("address", "action").union(judged.select("target", "target_action"))
    aliases = staging.write(
        ends.where("address is not null").join(placed.withColumnRenamed("node", "address"), "address", "left")
        .groupBy(F.coalesce("component", "address").alias("component"), "address")
        .agg(F.max(F.expr("action <=> 'block'")).alias("blocked"), F.max(F.expr("action <=> 'allow'")).alias("allowed")),
        "aliases",
    )
    spread = aliases.groupBy("component").agg((F.max("blocked") & ~F.max("allowed")).alias("blocked")).where("blocked")
    blocked = aliases.select("address", "component").join(spread, "component").select("address", F.lit("block").alias("spread"))
    return judged.join(blocked, "address", "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("action", "spread", F.lit("allow")).alias("verdict")
    )
