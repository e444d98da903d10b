"""Finds personal data in texts by patterns and by weak supervision.

Emails, IP addresses, payment cards and international phone numbers follow
strict patterns.  Names and other numbers do not: labelers that look at a
candidate's form, at a list of first names, and at the words before it vote on
it or abstain.  Expectation-maximisation estimates how far to trust each
labeler from how they agree; a naive Bayes classifier then learns from the
resulting probabilities and decides on every candidate span.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dqloop.sources.storage import materialize, new_work_dir

# These match as [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on do, but in time that grows with the
# text: a match starts where its run of characters does, and possessive quantifiers keep Java from recursing.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spans that only the classifier can tell.
CANDIDATES = {
    "number": r"(?<![\w.+-])(?:[0-9]{3}[ .-][0-9]{2}[ .-][0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![\w-])",
    "name": r"(?<![\w-])(?:\p{Lu}\p{Ll}++ ){1,2}+\p{Lu}\p{Ll}++(?![\w-])",
}
FIRST_NAMES = """
    Alice Anna Anne Antonio Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emma Eva Frank Hannah Hans James
    Jan Jean John José Juan Julia Karl Laura Linda Louis Lucas Maria María Marie Mark Martin Mary Michael Miguel Nina
    Olivia Patricia Paul Peter Pierre Robert Sarah Sofia Stefan Susan Thomas William
""".split()
BEFORE = r"(?i)\b(?:name|named|mr|mrs|ms|dr|dear|contact|call|phone|tel|mobile|ssn|passport|signed|regards|born|nombre|nom|herr|frau|señor|señora|monsieur|madame)\b[^\w]*(?:\w+[^\w]+)?$"
NOT_BEFORE = r"(?i)\b(?:version|isbn|price|total|page|chapter|item|serial|order|the|in|of)[^\w]*$"
LABELERS = ("form", "listed", "before", "company")
FEATURES = ("kind", "words", *LABELERS)
#: A candidate counts as personal data from this probability.
THRESHOLD = 0.9


def _octets_fit(ip: Column) -> Column:
    return F.rlike(ip, F.lit(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"))


def _luhn(card: Column) -> Column:
    digits = F.transform(F.split(F.reverse(F.regexp_replace(card, "[^0-9]", "")), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def spans(text: Column, pattern: str) -> Column:
    """All matches: an array of ``start``, ``end``, ``match`` and ``before`` (up to 40 characters), in code points.

    Adding to an array copies it.  So matches are placed in groups of about the
    square root of their number, and each group from where it starts.
    """
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), lambda m, b: F.struct(m.alias("match"), b.alias("gap")))
    found = F.filter(found, lambda x: x["match"].isNotNull())

    def length(group: Column) -> Column:
        return F.aggregate(group, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["match"]))

    def place(group: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,match:string,before:string>>)").alias("out"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + F.length(x["gap"])
            end = begin + F.length(x["match"])
            span = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match"), F.right(x["gap"], F.lit(40)).alias("before"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

        return F.aggregate(group, start, step, lambda done: done["out"])

    def placed(x: Column) -> Column:
        size = F.greatest(F.lit(16), F.ceil(F.sqrt(F.size(x))).cast("int"))
        groups = F.transform(F.sequence(F.lit(1), F.size(x), size), lambda i: F.slice(x, i, size))
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda at, group: F.concat(at, F.array(F.element_at(at, -1) + length(group))))
        return F.flatten(F.zip_with(groups, F.slice(starts, 1, F.size(groups)), place))

    # The transform gives the matches a name, so that they are searched for once.
    return F.get(F.transform(F.array(found), lambda x: F.when(F.size(x) > 16, placed(x)).otherwise(place(x, F.lit(0)))), F.lit(0))


def _base(text: Column, kind: str) -> Column:
    found = spans(text, PATTERNS[kind])
    if kind == "ip":
        found = F.filter(found, lambda s: _octets_fit(s["match"]))
    if kind == "card":
        found = F.filter(found, lambda s: _luhn(s["match"]))
    if kind == "phone":
        found = F.filter(found, lambda s: F.length(F.regexp_replace(s["match"], "[^0-9]", "")).between(8, 15))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _votes(found: Column, kind: str, company: Column) -> Column:
    """Each labeler says 1 (personal data), -1 (not) or 0 (abstains)."""
    names = r"\b(?:" + "|".join(FIRST_NAMES) + r")\b"

    def vote(s: Column) -> Column:
        listed = F.when(F.rlike(s["match"], F.lit(names)), 1).otherwise(-1) if kind == "name" else F.lit(0)
        before = F.when(F.rlike(s["before"], F.lit(BEFORE)), 1).when(F.rlike(s["before"], F.lit(NOT_BEFORE)), -1).otherwise(0)
        return F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.size(F.split(s["match"], "[ .-]")).alias("words"),
            F.lit(int(kind == "number")).alias("form"), listed.alias("listed"), before.alias("before"), company.alias("company"),
        )

    return F.transform(found, vote)


def reliabilities(patterns: list[Row], rounds: int = 50) -> list[float]:
    """The probability that each vote pattern (with its count ``n``) stands for personal data.

    Starts from labelers that are right more often than not, and from one
    candidate in ten.
    """
    prior = {1: {1: 8.0, 0: 5.0, -1: 1.0}, 0: {1: 1.0, 0: 8.0, -1: 5.0}}
    chances = {(name, z): {v: p / 14 for v, p in prior[z].items()} for name in LABELERS for z in (0, 1)}
    share, out = 0.1, []
    for _ in range(rounds):
        out = []
        for row in patterns:
            yes, no = (math.prod(chances[name, z][row[name]] for name in LABELERS) for z in (1, 0))
            out.append(share * yes / (share * yes + (1 - share) * no))
        total = sum(r["n"] for r in patterns)
        share = (1 + sum(p * r["n"] for p, r in zip(out, patterns))) / (10 + total)
        for name in LABELERS:
            for z in (0, 1):
                sums = dict(prior[z])
                for p, row in zip(out, patterns):
                    sums[row[name]] += row["n"] * (p if z else 1 - p)
                chances[name, z] = {v: x / sum(sums.values()) for v, x in sums.items()}
    return out


def classifier(patterns: list[Row]) -> tuple[float, dict[str, dict[str, float]]]:
    """Log-odds of personal data: a constant, and for each feature one by value."""
    chances = reliabilities(patterns)
    yes, no = (1 + sum((p if z else 1 - p) * r["n"] for p, r in zip(chances, patterns)) for z in (1, 0))
    weights = {}
    for name in FEATURES:
        sums: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for p, row in zip(chances, patterns):
            sums[str(row[name])][0] += (1 - p) * row["n"]
            sums[str(row[name])][1] += p * row["n"]
        weights[name] = {v: math.log(b / (yes + len(sums)) / (a / (no + len(sums)))) for v, (a, b) in sums.items()}
    return math.log(yes / no), weights


def find(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in every text.

    Returns ``id_column``, ``base`` and ``more``: arrays of ``kind``, ``start``
    and ``end`` in code points (end exclusive), by kind in the order of
    PATTERNS and CANDIDATES, then by start.  ``base`` holds what the strict
    patterns match; ``more`` what the classifier adds, none of it overlapping
    ``base``.  A null text counts as empty and has no spans.
    """
    spark = docs.sparkSession
    whole = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), whole.alias("text"))
    rows = rows.select("id", "text", *(_base(F.col("text"), kind).alias(kind) for kind in PATTERNS))
    every = F.concat(*PATTERNS)
    company = F.when(F.size(every) > 0, 1).otherwise(0)
    votes = F.concat(*(_votes(spans(F.col("text"), pattern), kind, company) for kind, pattern in CANDIDATES.items()))
    apart = F.filter(votes, lambda s: ~F.exists(every, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    stored = materialize(spark, rows.select("id", *PATTERNS, apart.alias("candidates")), f"{new_work_dir(spark, 'personal-data')}/spans")

    # At most a few hundred different patterns, whatever the number of rows.
    words = F.least(F.col("c.words"), F.lit(5)).alias("words")
    features = [words if name == "words" else F.col(f"c.{name}") for name in FEATURES]
    patterns = stored.select(F.explode("candidates").alias("c")).groupBy(*features).agg(F.count("*").alias("n")).collect()
    constant, weights = classifier(patterns)

    def likely(s: Column) -> Column:
        odds = F.lit(constant)
        for name, by_value in weights.items():
            value = (F.least(s["words"], F.lit(5)) if name == "words" else s[name]).cast("string")
            odds = odds + reduce(lambda rest, v: F.when(value == v, by_value[v]).otherwise(rest), by_value, F.lit(0.0))
        return odds >= math.log(THRESHOLD / (1 - THRESHOLD))

    def plain(kind: Column, s: Column) -> Column:
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: plain(F.lit(kind), s))

    base = F.concat(*map(named, PATTERNS))
    more = F.transform(F.filter("candidates", likely), lambda s: plain(s["kind"], s))
    return stored.select(F.col("id").alias(id_column), base.alias("base"), more.alias("more"))


def listing(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
