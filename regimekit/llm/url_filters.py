"""Judges urls by rules, and where no rule fits by what the rules say of similar urls.

Urls of one host are made by few templates. Path segments that many of its pages share
stay as they are; all others vary, and become wildcards that keep only their form.
Templates of a host that differ in fixed segments alone, and that are blocked at much the
same rate, are merged. A template is rejected if its share of blocked pages among those
that rules decide, smoothed by that of all pages, is high.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimekit.sources.tables import materialize

#: Start of a url (domain and its subdomains, then path) and the verdict on it.
#: The longest rule that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Segments told apart; what follows is read as part of the last one.
DEPTH = 6
#: Share of a host's pages from which a segment is fixed, and pages it needs.
FIXED, FEWEST = 0.02, 3
#: Largest difference in smoothed blocked shares of neighbours that are merged.
NEAR = 0.1
#: Weight of the overall share, in pages, and the share from which a template is rejected.
PRIOR, REJECTED = 2.0, 0.9
#: Rows of a host meet its fixed segments in this many places, so that a host with most
#: pages is spread out.
PLACES = 32


def host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, letters
    A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        name = F.concat(F.lit("."), F.col("host"))
        found = F.when(name.endswith(f".{domain}") & F.col("path").startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def spread(groups: DataFrame) -> DataFrame:
    """Each row once for every place."""
    return groups.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))


def templates(pages: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, place, template, form) of (page_id, host, path, rule).

    ``template`` has a wildcard for each segment that varies: ``#`` for numbers and ``*``
    for others, with the file type. In ``form``, fixed segments are wildcards as well.
    """
    place = F.pmod(F.xxhash64("page_id", "path"), F.lit(PLACES)).cast("int").alias("place")
    pages = pages.select("*", place, F.split("path", "/", DEPTH).alias("segments"))
    each = pages.select("host", F.posexplode("segments").alias("at", "segment"))
    often = (
        each.groupBy("host", "at", "segment").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST)
        .join(pages.groupBy("host").agg(F.count("*").alias("pages")), "host")
        .where(F.col("n") >= FIXED * F.col("pages"))
    )
    # A host has at most 1 / FIXED of them at each depth.
    fixed = often.groupBy("host").agg(F.collect_set(F.concat_ws("/", "at", "segment")).alias("fixed"))
    wildcard = "concat(if(s rlike '^[0-9]+([.][A-Za-z]+)?$', '#', '*'), regexp_extract(s, '[.][A-Za-z]{1,5}$', 0))"
    varied = lambda same: F.array_join(
        F.expr(f"transform(segments, (s, i) -> case when s = '' then '' when array_contains(fixed, concat(i, '/', s)) then {same} else {wildcard} end)"), "/"
    )
    rows = pages.join(spread(fixed), ["host", "place"], "left").withColumn("fixed", F.coalesce("fixed", F.array().cast("array<string>")))
    return rows.select("page_id", "host", "path", "rule", "place", varied("s").alias("template"), varied("'='").alias("form"))


def rejected(rows: DataFrame) -> DataFrame:
    """(host, template) of the templates to reject, from ``templates`` with ``blocked``:
    what the page's rule says, or null."""
    known = rows.groupBy("host", "form", "template").agg(F.count("blocked").alias("decided"), F.count_if("blocked").alias("bad"))
    overall = known.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("decided")), F.lit(0.0)).alias("overall"))  # one row
    smoothed = lambda bad, decided: (bad + PRIOR * F.col("overall")) / (decided + PRIOR)
    alike = Window.partitionBy("host", "form").orderBy("rate", "template")
    apart = F.coalesce(F.col("rate") - F.lag("rate").over(alike) > NEAR, F.lit(False))
    branch = Window.partitionBy("host", "form", "branch")
    return (
        known.crossJoin(F.broadcast(overall))
        .withColumn("rate", smoothed(F.col("bad"), F.col("decided")))
        .withColumn("apart", apart.cast("int"))
        .withColumn("branch", F.sum("apart").over(alike))
        .withColumn("purity", smoothed(F.sum("bad").over(branch), F.sum("decided").over(branch)))
        .where(F.col("purity") >= REJECTED)
        .select("host", "template")
    )


def judged(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template), one row for each page.

    ``rule`` is the longest rule that fits, or null, and ``verdict`` is what it says;
    without a rule it is ``block`` if the page's template is rejected, else ``allow``.
    Null urls and urls without ``://`` have an empty host and path. Repeated rows are
    kept, and each counts.
    """
    url = F.col("url").cast("string")
    rows = pages.select("page_id", host(url).alias("host"), path(url).alias("path"))
    rows = materialize(templates(rows.withColumn("rule", fitting(rules))), "urls")
    says = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")]
    bad = spread(rejected(rows.withColumn("blocked", says == "block"))).withColumn("rejected", F.lit("block"))
    joined = rows.join(bad, ["host", "template", "place"], "left")
    return joined.select("page_id", "host", "path", "rule", F.coalesce(says, "rejected", F.lit("allow")).alias("verdict"), "template")
