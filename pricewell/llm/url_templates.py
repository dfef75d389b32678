"""Filtering pages by their URL: hand-written rules first, then learned path templates.

The paths of each host form a tree. Numbers inside a path segment are always a
wildcard. Below each node, segments of few pages are a wildcard too, as are those
whose share of good labelled pages doesn't differ from their siblings' by more than
chance. What is left are templates such as ``/en/*/#.html``. Each is judged
by its share of good pages, smoothed towards that of the template above it, so a
template with few labelled pages follows its host, and a host follows the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.session import materialize

DEPTH = 6               # path segments that templates tell apart; later ones are one wildcard
LEAST_PAGES = 20        # pages of a segment that is kept as written
LEAST_DEVIATION = 3.0   # standard errors between a segment and its siblings that keep it apart
PRIOR_PAGES = 20.0      # labelled pages that the template above counts as
LEAST_PURITY = 0.5      # share of good pages below which a template is blocked


@dataclass(frozen=True)
class UrlRule:
    """A verdict (``allow`` or ``block``) for a host with its subdomains, below a path such as ``/en/``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case, and the path up to ``?`` or ``#``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def smoothed(good: str, labelled: str, above: Column) -> Column:
    return (F.col(good) + PRIOR_PAGES * above) / (F.col(labelled) + PRIOR_PAGES)


def totals(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "good")])


def distinct_branches(rows: DataFrame) -> DataFrame:
    """Per ``host`` and ``template``, the next segments that are kept as written."""
    branches = totals(rows, "host", "template", "segment")
    nodes = totals(branches, "host", "template").select(
        "host", "template", F.col("labelled").alias("all_labelled"), F.col("good").alias("all_good"))
    rest, rest_good = F.col("all_labelled") - F.col("labelled"), F.col("all_good") - F.col("good")
    pooled = (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
    one = F.lit(1)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(one, "labelled") + F.try_divide(one, rest)))
    differs = F.abs(F.try_divide("good", "labelled") - F.try_divide(rest_good, rest)) > LEAST_DEVIATION * error
    large = branches.where(F.col("pages") >= LEAST_PAGES)
    return large.join(nodes, ["host", "template"]).where(differs).select(
        "host", "template", "segment", F.lit(True).alias("kept"))


def path_templates(urls: DataFrame) -> DataFrame:
    """``template`` and ``purity`` of every ``host`` and ``shape`` in ``urls`` (``host``, ``shape``, ``good``).

    A shape is the list of a path's segments with numbers replaced. All pages
    of the same shape are one row from here on.
    """
    rows = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good"))
    rows = materialize(rows)
    share = rows.agg((F.sum("good") + 1) / (F.sum("labelled") + 2)).first()[0] or 0.5
    hosts = totals(rows, "host").select("host", smoothed("good", "labelled", F.lit(share)).alias("purity"))
    rows = materialize(rows.join(hosts, "host").withColumn("template", F.lit("")))
    for level in range(DEPTH):
        deeper = F.size("shape") > level
        open_rows = rows.where(deeper).withColumn("segment", F.get("shape", F.lit(level)))
        if open_rows.isEmpty():
            break
        named = open_rows.join(distinct_branches(open_rows), ["host", "template", "segment"], "left")
        # A wildcard keeps the ending of its segments, such as .html.
        ending = F.regexp_extract("segment", r"(\.[A-Za-z]{1,5})$", 1)
        wildcard = F.when(F.col("segment").rlike(r"^#(\.[A-Za-z]{1,5})?$") | (F.col("segment") == ""), F.col("segment")).otherwise(F.concat(F.lit("*"), ending))
        named = named.withColumn("template", F.concat("template", F.lit("/"), F.when(F.col("kept"), F.col("segment")).otherwise(wildcard)))
        judged = totals(named, "host", "template").select(
            "host", "template", F.col("labelled").alias("all_labelled"), F.col("good").alias("all_good"))
        named = named.join(judged, ["host", "template"]).withColumn("purity", smoothed("all_good", "all_labelled", F.col("purity")))
        rows = materialize(named.select(*rows.columns).unionByName(rows.where(~deeper)))
    return rows.select("host", "shape", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``good``).

    ``good`` says whether a labelled page is wanted, and is null on others.
    Returns ``page_id``, ``host``, ``path``, the longest ``rule`` that fits, the
    ``verdict``, and the ``template`` and ``purity`` that decide where no rule
    fits. A null URL or one without ``://`` has an empty host and path, and is
    judged as one host. Repeated rows each get their verdict. Other columns are
    ignored. Without labels every template is as good as bad, which allows it.
    """
    host, path = host_and_path(F.col("url"))
    segments = F.split(F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "#"), "/")
    urls = pages.select("page_id", "good", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("shape", F.when(F.col("path") == "", F.array().cast("array<string>")).otherwise(F.slice(segments, 1, DEPTH)))
    chosen = longest_rule(rules)
    verdict = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return urls.join(path_templates(urls), ["host", "shape"]).withColumn("chosen", chosen).select(
        "page_id", "host", "path", "chosen.rule", F.coalesce("chosen.verdict", verdict).alias("verdict"), "template", "purity")
