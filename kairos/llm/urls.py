"""URL filters: a tree of path templates per host, judged by labelled purity.

Rules of host and path prefix decide first. All other pages are judged by where
they lie in their host's tree of path templates:

* Segments that look like numbers or identifiers become wildcards at once. So
  does a level with very many children that hold few pages each.
* A branch whose labelled pages don't differ significantly from its parent's is
  merged with its like: it takes the parent's estimate. The others of one parent are merged
  into a worse and a better group, of which each gets an estimate smoothed towards the parent's.
* The tree goes down level by level until no branch has labelled pages left to tell apart.
* Templates with a smoothed share of bad pages above ``REJECT`` are blocked.

All steps work on counts for each host and template, so a host that holds a
third of all pages is aggregated before it is shuffled.

Defined results: a null url, or one without ``://``, has an empty host and path;
pages
without any label near them get the overall share of bad pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import ASCII_LOWER, ASCII_UPPER, materialize, read_corpus

#: Verdict by host and path prefix; a rule fits its host and all subdomains.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: A level is variable from so many children on that hold fewer pages than this on average.
MANY_CHILDREN = 20
FEW_PAGES = 5
#: Labelled pages that the parent's estimate counts for, and the deviation that sets a branch apart.
PRIOR = 5.0
APART = 2.0
REJECT = 0.5


def parse_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return F.translate(part(1), ASCII_UPPER, ASCII_LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``rules`` is a short list: it becomes part of the plan."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _template(path: Column) -> Column:
    """The segments of a path, with those that are plainly variable generalised."""
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(segments, lambda x: F.when(x.rlike(r"^[0-9]++(\.[A-Za-z]{1,5})?$"), F.regexp_replace(x, "^[0-9]+", "{n}"))
                       .when(x.rlike(r"^(?=.*[0-9])[0-9A-Fa-f-]{8,}$"), F.lit("{id}")).otherwise(x))


def _with_wildcard(tree: DataFrame, level: int) -> DataFrame:
    """Replace the segments of a level wherever it is variable; the levels above are done."""
    tree = tree.withColumn("above", F.slice("path", 1, level))
    children = tree.filter(F.size("path") > level).groupBy("host", "above", F.get("path", F.lit(level)).alias("child")).agg(F.sum("n").alias("n"))
    variable = (children.groupBy("host", "above").agg(F.count("*").alias("children"), F.sum("n").alias("n"))
                .filter((F.col("children") >= MANY_CHILDREN) & (F.col("n") < FEW_PAGES * F.col("children")))
                .select("host", "above", F.lit(True).alias("variable")))
    below = F.slice("path", level + 2, F.greatest(F.size("path") - level - 1, F.lit(0)))
    return tree.join(variable, ["host", "above"], "left").withColumn("path", F.when(
        F.col("variable") & (F.size("path") > level), F.concat("above", F.array(F.lit("*")), below)).otherwise(F.col("path"))).drop("above", "variable")


def _judged_level(tree: DataFrame, level: int) -> DataFrame:
    """Give each branch of a level its share of bad pages; ``bad_share`` is its parent's so far."""
    branch = F.when(F.size("path") >= level, F.slice("path", 1, level))
    tree = tree.withColumns({"branch": branch, "parent": F.slice("path", 1, max(level - 1, 0))})
    above = F.col("above_share")
    sums = tree.filter("branch IS NOT NULL").groupBy("host", "parent", "branch").agg(
        F.sum("labelled").alias("n_"), F.sum("bad").alias("bad_"), F.first("bad_share").alias("above_share")).filter("n_ > 0")
    off = F.col("bad_") / F.col("n_") - above
    apart = sums.filter(F.abs(off) > APART * F.sqrt(above * (1 - above) / F.col("n_"))).withColumn("worse", off > 0)
    merged = apart.groupBy("host", "parent", "worse").agg(
        ((F.sum("bad_") + PRIOR * F.first("above_share")) / (F.sum("n_") + PRIOR)).alias("own_share"))
    own = apart.select("host", "parent", "branch", "worse").join(merged, ["host", "parent", "worse"]).select("host", "branch", "own_share")
    return tree.join(own, ["host", "branch"], "left").withColumn(
        "bad_share", F.coalesce("own_share", "bad_share")).drop("own_share", "branch", "parent")


def template_purity(pages: DataFrame) -> DataFrame:
    """``host``, ``template``, generalised ``path`` and ``bad_share`` from ``host``, ``template`` and ``bad``."""
    counts = pages.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    tree = materialize(counts.withColumn("path", F.col("template")), "url_tree")
    everything = tree.agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")).first()
    overall = ((everything.all_bad or 0) + 0.5) / ((everything.all_labelled or 0) + 1)
    tree, level = _judged_level(tree.withColumn("bad_share", F.lit(overall)), 0), 0
    while True:
        tree = materialize(tree, "url_tree")
        # Deeper levels matter only where a branch has both good and bad pages.
        mixed = tree.filter(F.size("path") > level).groupBy("host", F.slice("path", 1, level)).agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).filter("bad > 0 AND bad < labelled")
        if mixed.isEmpty():
            return tree.select("host", "template", "path", "bad_share")
        tree, level = _judged_level(_with_wildcard(tree, level), level + 1), level + 1


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` in a struct ``judged``.

    ``pages`` has ``url`` and ``bad``: whether a page is known to be bad; null if unknown.
    Verdicts of rules count as labels where there is none.
    """
    rules = RULES if rules is None else rules
    host, path = parse_url(F.col("url"))
    own = pages.withColumn("_u", F.struct(host.alias("host"), path.alias("path")))
    own = own.withColumn("_rule", matching_rule(F.col("_u.host"), F.col("_u.path"), rules))
    verdict = F.lit(None).cast("string")
    for name in sorted(rules):
        verdict = F.when(F.col("_rule") == name, F.lit(rules[name])).otherwise(verdict)
    own = own.withColumns({"_verdict": verdict, "_host": F.col("_u.host"), "_template": _template(F.col("_u.path"))})
    labelled = own.select(F.col("_host").alias("host"), F.col("_template").alias("template"),
                          F.coalesce(F.col("bad"), F.col("_verdict") == "block").alias("bad"))
    purity = template_purity(labelled).select(
        F.col("host").alias("_host"), F.col("template").alias("_template"), F.col("path").alias("_path"), "bad_share")
    found = own.drop("bad_share").join(purity, ["_host", "_template"], "left")
    return found.select(*[c for c in pages.columns if c != "judged"], F.struct(
        "_u.host", "_u.path", F.col("_rule").alias("rule"),
        F.coalesce("_verdict", F.when(F.col("bad_share") > REJECT, "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("_path", "/")).alias("template"), F.col("bad_share")).alias("judged"))


def looks_bad(html: Column) -> Column:
    """Whether a page's visible words are mostly strewn with symbols; null for pages without words."""
    text = F.regexp_replace(F.replace(html, F.lit("&amp;"), F.lit("&")), r"<[^>]*+>", " ")
    words = F.regexp_count(text, F.lit(r"\S++"))
    return F.when(words > 0, 3 * F.regexp_count(text, F.lit(r"[#*$%&|!]++")) > words)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its host and path, the rule that fits, and whether the url is allowed."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", looks_bad(F.col("html")).alias("bad"))
    return judge_urls(materialize(pages, "labelled_pages")).select("page_id", "judged.*")
