"""Personal data: candidate spans judged by boosted trees, found and redacted.

High-recall generators propose spans, which may overlap: the strict formats of
e-mail addresses, IP addresses, payment cards and telephone numbers, and looser
ones (numbers of card length, national telephone numbers, long hexadecimal
secrets). A candidate that passes its kind's own check (octet range, Luhn digit,
number of digits) is always personal data.

The others are judged by gradient-boosted trees. The trees learn from all
candidates how often a given format in a given context passes the check; where
nearly all do, one that fails is most likely a mistyped or mangled value and is
taken too. Thresholds are calibrated per generator on held-out documents.

Everything on the corpus is DataFrame code. The trees are fitted to counts of
feature combinations, at most a few thousand rows whatever the corpus, and
applied as a SQL expression.

Defined results: a null text has no spans; positions count code points and ends
are exclusive; secrets, national numbers and what the trees add give way to the other
checked spans, and of those that overlap each other the first stays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import read_corpus

KINDS = ("email", "ip", "card", "phone", "secret")

#: Kind and pattern of each generator. Lookbehinds and possessive quantifiers only keep
#: matching linear: ``\\G`` lets a match start where the last one ended.
GENERATORS = {
    "email": ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("card", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    "local": ("phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "secret": ("secret", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}+(?![0-9A-Za-z])"),
}
BASE = ("email", "ip", "card", "phone")

#: Cheap tests that every text with a match passes; most texts need no more than these.
NUMBER = "_text RLIKE '[0-9][0-9 .()-]{5}'"
GATES = {"email": "contains(_text, '@')", "phone": "contains(_text, '+')", "ip": NUMBER, "card": NUMBER, "local": NUMBER,
         "secret": "_text RLIKE '[0-9A-Fa-f]{32}'"}

#: Words that announce a value of some kind.
CUES = "card|visa|konto|tarjeta|carte|phone|tel|call|fax|mail|ip|host|token|key|secret|password"

MAX_DIGITS = 20
TREES = 30
RATE = 0.3
PRECISION = 0.9
#: Held-out candidates of a generator needed for a threshold.
EVIDENCE = 20


def _prefix_sums(lengths: str) -> str:
    """SQL for running sums of an array, built in blocks so that long arrays stay cheap."""
    return f"""
      aggregate(sequence(1, greatest(size({lengths}), 1), 256),
        named_struct('at', 0, 'blocks', CAST(array() AS array<array<int>>)),
        (a, k) -> transform(array(aggregate(slice({lengths}, k, 256),
            named_struct('at', a.at, 'sums', CAST(array() AS array<int>)),
            (b, x) -> named_struct('at', b.at + x, 'sums', concat(b.sums, array(b.at + x))))),
          b -> named_struct('at', b.at, 'blocks', concat(a.blocks, array(b.sums))))[0],
        a -> flatten(a.blocks))"""


_DIGITS = "regexp_replace({v}, '[^0-9]+', '')"


def _luhn(digits: str) -> str:
    return f"""aggregate(sequence(1, length({digits})), 0, (s, i) -> s + CAST(substr({digits}, -i, 1) AS int)
        * IF(i % 2 = 0, 2, 1) - IF(i % 2 = 0 AND substr({digits}, -i, 1) > '4', 9, 0)) % 10 = 0"""


#: The check of each generator, on the value ``v`` and its digits ``d``.
CHECKS = {
    "email": "true",
    "ip": "forall(split(v, '[.]'), p -> length(ltrim('0', p)) < 4 AND coalesce(try_cast(ltrim('0', p) AS int), 0) <= 255)",
    "card": f"IF(length(d) BETWEEN 14 AND 19, {_luhn('d')}, false)",
    "phone": "length(d) BETWEEN 10 AND 15",
    "local": "substr(d, 1, 1) > '1' AND substr(d, 4, 1) > '1'",
    "secret": "v RLIKE '[A-Fa-f]' AND v RLIKE '[0-9]' AND size(array_distinct(split(v, ''))) > 8",
}


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_candidates``: every proposed span with its features, in no special order."""
    df = docs.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    df = df.withColumns({
        f"_m_{g}": F.when(F.expr(GATES[g]), F.regexp_extract_all("_text", F.lit(p), 0)).otherwise(F.array().cast("array<string>"))
        for g, (_, p) in GENERATORS.items()})
    spans = []
    for name, (kind, pattern) in GENERATORS.items():
        sql = pattern.replace("\\", "\\\\").replace("'", "\\'")
        matches, gaps = f"_m_{name}", f"split(_text, '{sql}')"
        lengths = f"""transform({matches}, (m, i) ->
            length(get(g, i)) + IF(i = 0, 0, length(get({matches}, i - 1))))"""
        wanted = "length(d) BETWEEN 12 AND 20" if name == "card" else "true"
        # Texts without a match aren't split.
        starts = f"""flatten(transform(IF(size({matches}) = 0, array(), array({gaps})),
            g -> transform(array({lengths}), l -> {_prefix_sums('l')})[0]))"""
        df = df.withColumn(f"_s_{name}", F.expr(starts))
        spans.append(f"""filter(transform({matches}, (v, i) -> transform(array({_DIGITS.format(v='v')}), d -> IF({wanted},
            named_struct('generator', '{name}', 'kind', '{kind}', 'start', get(_s_{name}, i),
              'stop', get(_s_{name}, i) + length(v), 'checked', {CHECKS[name]},
              'digits', least(length(d), {MAX_DIGITS}), 'spaced', CAST(v RLIKE '[ ()-]' AS int),
              'around', substr(_text, greatest(get(_s_{name}, i) - 23, 1), length(v) + 25 + least(0, get(_s_{name}, i) - 24)),
              'length', length(v)), NULL))[0]), x -> x IS NOT NULL)""")
    found = df.withColumn("_found", F.expr(f"concat({', '.join(spans)})"))
    # ``around`` holds up to 24 characters before the value, the value, and one after it.
    before = "substr(x.around, 1, least(x.start, 24))"
    after = "substr(x.around, least(x.start, 24) + x.length + 1, 1)"
    edge = "CASE WHEN {c} RLIKE '[0-9A-Za-z_]$' THEN 2 WHEN {c} RLIKE '[^ \\\\n\\\\t]$' THEN 1 ELSE 0 END"
    return found.withColumn("_candidates", F.expr(f"""transform(_found, x -> named_struct(
        'generator', x.generator, 'kind', x.kind, 'start', x.start, 'stop', x.stop, 'checked', x.checked,
        'digits', x.digits, 'spaced', x.spaced, 'before', {edge.format(c=before)}, 'after', {edge.format(c=after)},
        'cue', CAST(lower({before}) RLIKE '\\\\b({CUES})\\\\b' AS int)))""")).select(*docs.columns, "_candidates")


FEATURES = ("digits", "spaced", "before", "after", "cue", *(f"is_{g}" for g in GENERATORS))


@dataclass
class Tree:
    """A decision of two levels; ``value`` is set at leaves."""

    value: float = 0.0
    feature: str | None = None
    at_most: int = 0
    below: Tree | None = None
    above: Tree | None = None

    def sql(self, x: str) -> str:
        if self.feature is None:
            return f"{self.value:.6f}D"
        feature = f"({x}.generator = '{self.feature[3:]}')" if self.feature.startswith("is_") else f"{x}.{self.feature}"
        test = f"NOT {feature}" if self.feature.startswith("is_") else f"{feature} <= {self.at_most}"
        return f"IF({test}, {self.below.sql(x)}, {self.above.sql(x)})"

    def score(self, row: dict) -> float:
        if self.feature is None:
            return self.value
        return (self.below if row[self.feature] <= self.at_most else self.above).score(row)


def _grow(rows: list[dict], depth: int) -> Tree:
    """Newton boosting: split where the gain in squared gradient over curvature is largest."""
    gain = lambda part: sum(r["g"] for r in part) ** 2 / (sum(r["h"] for r in part) + 1.0)
    best, chosen = gain(rows) + 1e-6, None
    for feature in FEATURES if depth else ():
        for value in sorted({r[feature] for r in rows})[:-1]:
            parts = [r for r in rows if r[feature] <= value], [r for r in rows if r[feature] > value]
            if (total := gain(parts[0]) + gain(parts[1])) > best:
                best, chosen = total, (feature, value, parts)
    if chosen is None:
        return Tree(RATE * sum(r["g"] for r in rows) / (sum(r["h"] for r in rows) + 1.0))
    feature, value, parts = chosen
    return Tree(0.0, feature, value, _grow(parts[0], depth - 1), _grow(parts[1], depth - 1))


@dataclass
class SpanModel:
    """Boosted trees and, per generator, the least score that is taken."""

    trees: list[Tree]
    thresholds: dict[str, float]

    def accepts(self, x: str) -> str:
        """SQL: whether the trees take candidate ``x``."""
        if not self.thresholds:
            return "false"
        least = " ".join(f"WHEN '{g}' THEN {t:.6f}D" for g, t in sorted(self.thresholds.items()))
        return f"coalesce({' + '.join(t.sql(x) for t in self.trees)} >= CASE {x}.generator {least} END, false)"


def fit_trees(counts: list[dict]) -> SpanModel:
    """Fit to rows of features, ``held_out``, ``n`` candidates and how many were ``checked``."""
    for r in counts:
        r.update({f"is_{g}": int(r["generator"] == g) for g in GENERATORS}, f=0.0)
    training = [r for r in counts if not r["held_out"]]
    trees = []
    for _ in range(TREES if training else 0):
        for r in training:
            p = 1 / (1 + math.exp(-r["f"]))
            r["g"], r["h"] = r["checked"] - r["n"] * p, r["n"] * p * (1 - p)
        trees.append(_grow(training, 2))
        for r in training:
            r["f"] += trees[-1].score(r)
    thresholds = {}
    for generator in GENERATORS if trees else ():
        own = sorted(((round(sum(t.score(r) for t in trees), 6), r["n"], r["checked"])
                      for r in counts if r["held_out"] and r["generator"] == generator), reverse=True)
        n = good = 0
        for k, (score, more, checked) in enumerate(own):
            n, good = n + more, good + checked
            last_of_score = k + 1 == len(own) or own[k + 1][0] < score
            if last_of_score and n >= EVIDENCE and good >= PRECISION * n:
                thresholds[generator] = score - 1e-5
    return SpanModel(trees, thresholds)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the trees to all candidates in ``docs``; every second text is held out."""
    keys = ["generator", "digits", "spaced", "before", "after", "cue"]
    rows = with_candidates(docs.select("text")).select(
        (F.pmod(F.xxhash64("text"), F.lit(2)) == 1).alias("held_out"), F.explode("_candidates").alias("c"))
    # At most as many rows as there are combinations of features.
    counts = rows.groupBy("held_out", *[F.col(f"c.{k}").alias(k) for k in keys]).agg(
        F.count("*").alias("n"), F.sum(F.col("c.checked").cast("int")).alias("checked"))
    return fit_trees([r.asDict() for r in counts.orderBy("held_out", *keys).collect()])


def _order(kinds: tuple[str, ...]) -> str:
    return " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(kinds))


def without_overlaps(spans: str) -> str:
    """SQL: of sorted spans, those that start where the last one taken has ended; built in blocks like the sums above."""
    none = f"slice({spans}, 1, 0)"
    return f"""
      aggregate(sequence(1, greatest(size({spans}), 1), 256), named_struct('end', 0, 'blocks', transform({none}, x -> {none})),
        (a, k) -> transform(array(aggregate(slice({spans}, k, 256), named_struct('end', a.end, 'taken', {none}),
            (b, x) -> IF(x.start >= b.end, named_struct('end', x.stop, 'taken', concat(b.taken, array(x))), b))),
          b -> named_struct('end', b.end, 'blocks', concat(a.blocks, array(b.taken))))[0],
        a -> flatten(a.blocks))"""


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: arrays of (start, rank, kind, stop), in order."""
    span = f"named_struct('start', x.start, 'rank', CASE x.kind {_order(KINDS)} END, 'kind', x.kind, 'stop', x.stop)"
    base = ", ".join(f"'{g}'" for g in BASE)
    df = with_candidates(docs)
    df = df.withColumn("_base", F.expr(
        f"sort_array(transform(filter(_candidates, x -> x.checked AND x.generator IN ({base})), x -> {span}))"))
    df = df.withColumn("_more", F.expr(f"""sort_array(transform(filter(_candidates, x ->
        NOT (x.checked AND x.generator IN ({base})) AND (x.checked OR {model.accepts('x')})
        AND NOT exists(_base, b -> b.start < x.stop AND x.start < b.stop)), x -> {span}))"""))
    df = df.withColumn("_more", F.expr(without_overlaps("_more")))
    return df.withColumn("_spans", F.expr("sort_array(concat(_base, _more))")).drop("_more", "_candidates")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as ``<email>``."""
    df = find_personal_data(docs, model)
    # Checked spans of different kinds may overlap: a span then starts where those before it end.
    df = df.withColumn("_ends", F.expr("""
        aggregate(_spans, CAST(array() AS array<int>), (a, x) ->
          concat(a, array(greatest(x.stop, IF(size(a) = 0, 0, a[size(a) - 1])))))"""))
    parts = F.expr("""concat(
        transform(_spans, (x, i) -> concat(
          substring(text, IF(i = 0, 0, _ends[i - 1]) + 1, greatest(x.start - IF(i = 0, 0, _ends[i - 1]), 0)),
          IF(i > 0 AND x.start < _ends[i - 1], '', concat('<', x.kind, '>')))),
        array(substring(text, _ends[size(_ends) - 1] + 1)))""")
    text = F.when(F.size("_spans") == 0, F.col("text")).otherwise(F.array_join(parts, ""))
    return df.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Fit the trees to ``docs`` and redact them."""
    return redact(docs, fit_span_model(docs))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: checked values by kind, and all spans of personal data."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    counts = [F.expr(f"CAST(size(filter(_base, x -> x.kind = '{k}')) AS long)").alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"), _listed("_spans").alias("spans"),
                        (F.size("_spans") > 0).alias("has_personal_data"))
