"""Judge URLs by host and path rules, and pass block decisions on to their aliases.

URLs that redirect to one another, or name one another as canonical, are one page
under several names. Rules decide the names they fit; a name that no rule fits takes
the decision of its group.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.llm.components import connected_components
from recordforge.llm.decontamination import LOWER, UPPER
from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=])))")


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host_col: Column, path_col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """struct(rule, verdict) of the longest fitting rule, or null.

    ``rules`` are (verdict, "host/path"): a rule fits its host and all subdomains, when the path starts with its path.
    """
    out: Column = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host_col == name) | host_col.endswith("." + name)) & path_col.startswith("/" + rest)
        out = F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def decoded(value: str) -> str:
    """An attribute's value with its HTML entities decoded; &copy=1 is a parameter, not a sign."""
    return ENTITY.sub(lambda m: unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0], value)


def resolved(url: str, base: str, target: str) -> str:
    """What a link in the page at ``url`` leads to; ``base`` is the page's own base for links, or empty."""
    target = decoded(target)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    try:
        return urljoin(urljoin(url, decoded(base)), target)
    except ValueError:  # not a URL, such as one with a single bracket
        return target


def alias_edges(pages: DataFrame) -> DataFrame:
    """(url, target) of canonical links and refresh redirects in ``html``, with relative targets resolved."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [resolved(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(targets, pa.string())], ["url", "target"])

    tags = ((CANONICAL, HREF), (REFRESH, REFRESH_URL))
    targets = F.array(*(F.regexp_extract(F.regexp_extract("html", tag, 0), part, 1) for tag, part in tags))
    base = F.when(F.array_max(targets) != "", F.regexp_extract("html", BASE, 1)).otherwise("")
    found = pages.where("url IS NOT NULL").select("url", base.alias("base"), F.explode(targets).alias("t")).where("t != ''")
    return found.mapInArrow(resolve, "url string, target string")


def page_name(url: Column) -> Column:
    """A URL without fragment and with a lower-case host: what redirects and canonical links are matched by."""
    return F.concat_ws("", host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict, by_alias for every row of ``pages`` (page_id, url, html).

    Further ``redirects`` (url, target) may come from crawl logs. A name that no rule fits is
    allowed when its group has an explicitly allowed name, else blocked when it has a blocked one, else allowed.
    Null URLs, or ones without ://, fit no rule and have no aliases. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    edges = [alias_edges(pages)] + ([redirects.select("url", "target")] if redirects is not None else [])
    named = cut_lineage(reduce(DataFrame.unionByName, edges).select(page_name(F.col("url")).alias("a"), page_name(F.col("target")).alias("b")).where("a != '' AND b != ''").distinct())
    groups = connected_components(named)
    own = rule_for(F.regexp_extract("node", r"^[^/?#]*", 0), F.regexp_extract("node", r"(?s)^[^/?#]*([^?]*)", 1), rules)["verdict"]
    member = groups.withColumn("own", own)
    verdicts = member.groupBy("component").agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked"))
    blocked = member.join(verdicts.where("blocked AND NOT coalesce(allowed, false)"), "component").select(F.col("node").alias("name"), F.lit(True).alias("by_alias"))
    judged = pages.select("page_id", page_name(F.col("url")).alias("name"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = judged.withColumn("r", rule_for(F.col("host"), F.col("path"), rules)).join(blocked, "name", "left")
    alias = F.col("r").isNull() & F.coalesce("by_alias", F.lit(False))
    return judged.select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(alias, "block").otherwise("allow")).alias("verdict"), alias.alias("by_alias"),
    )
