"""Judge urls by allow and block rules, and pass block decisions on to aliases.

Urls are aliases when redirects or canonical links lead from one to another,
over any number of steps. A url's own rule decides first. A url without one takes
the decision of its alias group: allow if a member is explicitly allowed,
else block if a member is blocked, else allow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # fits this host and its subdomains
    path: str  # fits paths that start with it


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case. Empty for null or where there is no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does. Of two equally
    long rules, the one that allows wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def served_url(url: Column) -> Column:
    """The address that a site's usual redirects lead to: https, no ``www.`` or ``m.``, no
    fragment, no tracking parameters, no ``.html`` or slash at the end."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(url_path(url), r"(?:\.html?|/)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(?:utm_[^=]*|ref)(?:=|$)") & (p != "")), "&")
    return F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges of crawled pages (``url``, ``html``): from each
    url to its served address, to its page's canonical link and to the target of
    its refresh tag. Columns ``url`` and ``to``."""
    href = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?i)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*([^"'\s>]+)"""
    to = F.array(served_url(F.col("url")), F.regexp_extract("html", href, 1), F.regexp_extract("html", refresh, 1))
    return (pages.where(F.col("url").contains("://")).select("url", F.explode(to).alias("to"))
            .where(F.col("to").contains("://") & (F.col("to") != F.col("url"))))


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Judge every row of ``pages`` (``url`` and any other columns but those added).

    ``links`` has the edges ``url`` and ``to`` between urls. Adds ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` (allow or block). A null url, and one
    without ``://``, has no aliases and is allowed; repeated rows are judged alike.
    """
    judged = (pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
              .withColumn("fit", _fitting_rule(F.col("host"), F.col("path"), rules)))
    groups = connected_components(links.select("url", "to")).toDF("alias", "alias_group")
    # The group's decision counts every known address, links' targets that are no pages included.
    own = _fitting_rule(url_host(F.col("alias")), url_path(F.col("alias")), rules)["verdict"]
    decided = (groups.withColumn("own", own).where("own IS NOT NULL").groupBy("alias_group")
               .agg(F.min("own").alias("group_verdict")))  # allow comes before block
    passed_on = groups.join(decided, "alias_group").where("group_verdict = 'block'").select("alias", "group_verdict")
    return (judged.join(passed_on, F.col("url") == F.col("alias"), "left")
            .withColumns({"rule": F.col("fit.rule"),
                          "verdict": F.coalesce("fit.verdict", "group_verdict", F.lit("allow"))})
            .drop("fit", "alias", "group_verdict"))
