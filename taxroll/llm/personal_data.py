"""Personal data in texts: addresses of mail and machines, payment cards, phone numbers and secrets.

Four plain patterns give the base spans. Other ways of writing the same data, and long runs of
letters and digits that may be passwords or access keys, are candidates, and
weak labelers vote on them: does the plain pattern fit, is the value one that is given out, do the
words before it name such data, does it stand alone? Expectation-maximisation finds how reliable
each labeler is from how they agree over the whole corpus. A classifier over the signs of a span is
then trained on the resulting probabilities, and adds the candidates that it takes for personal
data. All work over rows is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import read_documents
from taxroll.session import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORDS_BEFORE = 40
# Spans handled together, so that a text with very many takes no more time for each.
RUN = 64

# Base patterns. Possessive repeats and the marks at the start only keep long runs of text from
# being searched again and again; they find what the plain patterns find.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Other spellings: a written-out @ or dot, a sixth-generation address, a number in card groups
# whatever its check digit, a number in phone groups without the country. Secrets have no base pattern.
OTHER = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{20,200}+(?![A-Za-z0-9_+/-])",
}
# What a text must hold for a pattern to be tried.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
OTHER_NEEDS = {
    "email": r"(?i)[(\[]at[)\]]", "ip": "[0-9a-fA-F]:[0-9a-fA-F]", "card": "[0-9]{4}", "phone": "[0-9]{4}", "secret": "[0-9][A-Za-z]",
}
# Values that are given out: common top-level domains, address ranges in use, card issuers'
# prefixes, area codes, and the usual lengths and beginnings of keys.
GIVEN_OUT = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|us|ca)$",
    "ip": r"(?i)^(?:2[0-9a-f]{3}:|fe80:)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\(?[2-9][0-8][0-9]\)?[\x20.-][2-9]",
    "secret": r"^(?:(?:[0-9a-f]{8}){4,8}|AKIA.*|gh[pousr]_.*|sk-.*|xox[abp]-.*|eyJ.*)$",
}
# Words that name such data, and words that name other numbers.
NAMED = {
    "email": r"(?i)(?:mail|contact|write|reach)", "ip": r"(?i)(?:\bip\b|address|host|server)",
    "card": r"(?i)(?:card|visa|credit|debit|payment)", "phone": r"(?i)(?:phone|call|tel\b|mobile|fax|dial)",
    "secret": r"(?i)(?:token|secret|passw|pwd|api.?key|access.?key|bearer|credential)",
}
OTHER_NUMBERS = r"(?i)(?:order|invoice|isbn|version|serial|item|part|\bid\b|\bno\b|number|token|key|hash)"
VOTES = ("fits", "given_out", "named", "alone")
SPAN = "struct<start:int,rank:int,stop:int,hit:string,before:string>"


def spans(text: Column, pattern: str, needs: str, rank: int) -> Column:
    """All matches with their places in characters and the text just before them.

    Splitting at the pattern gives what lies between the matches, so lengths add up to places."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(
            F.char_length(gap).alias("gap"), F.substring(gap, -WORDS_BEFORE, WORDS_BEFORE).alias("before"), hit.alias("hit")
        ),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def span(start: Column, stop: Column, of: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), of.hit.alias("hit"), of.before.alias("before"))

    def step(done: Column, piece: Column) -> Column:
        start = done.at + piece.gap
        stop = start + F.coalesce(F.char_length(piece.hit), F.lit(0))
        out = F.when(piece.hit.isNull(), done.out).otherwise(F.concat(done.out, F.array(span(start, stop, piece))))
        return F.struct(stop.alias("at"), out.alias("out"))

    def join(runs: Column) -> Column:
        """Spans of all runs, each moved by the length of the runs before."""
        ends = F.aggregate(runs, F.array(F.lit(0)), lambda ends, run: F.concat(ends, F.array(F.element_at(ends, -1) + run.at)))
        moved = lambda run, by: F.transform(run.out, lambda s: span(s.start + by, s.stop + by, s))
        return F.flatten(F.zip_with(runs, F.slice(ends, 1, F.size(runs)), moved))

    place = lambda run: F.aggregate(run, F.struct(F.lit(0).alias("at"), none.alias("out")), step)
    found = once(once(pieces, lambda p: F.transform(in_runs(p), place)), join)
    return F.when(text.rlike(needs), found).otherwise(none)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_runs(items: Column) -> Column:
    """An array cut into arrays of ``RUN`` items; one empty array for an empty one."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(RUN)), lambda first: F.slice(items, first, RUN))


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that touch none of ``others``, which are sorted by their start."""
    touch = lambda a, b: (a.start < b.stop) & (b.start < a.stop)
    reach = lambda run: F.struct(
        F.array_min(F.transform(run, lambda s: s.start)).alias("start"), F.array_max(F.transform(run, lambda s: s.stop)).alias("stop"), run.alias("run")
    )
    met = lambda s, runs: F.exists(runs, lambda r: F.coalesce(touch(s, r), F.lit(False)) & F.exists(r.run, lambda o: touch(s, o)))
    return once(F.transform(in_runs(others), reach), lambda runs: F.filter(spans, lambda s: ~met(s, runs)))


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(hit: Column) -> Column:
    return F.call_function("luhn_check", digits(hit))


def valid(kind: str) -> Callable[[Column], Column]:
    """Whether a span that a base pattern gives counts."""
    return lambda span: base_rule(kind, span.hit)


def base_rule(kind: str, hit: Column) -> Column:
    return {
        "email": F.lit(True),
        "ip": hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.char_length(digits(hit)).between(14, 19) & passes_luhn(hit),
        "phone": F.char_length(digits(hit)).between(10, 15),
    }[kind]


def with_spans(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``base`` spans and ``other`` candidates of each row, those that touch a base span left out."""
    source = F.coalesce(F.col(text), F.lit(""))
    base = [F.filter(spans(source, BASE[k], NEEDS[k], i), valid(k)).alias(f"base_{k}") for i, k in enumerate(BASE_KINDS)]
    other = [spans(source, OTHER[k], OTHER_NEEDS[k], i) for i, k in enumerate(KINDS)]
    found = docs.select(F.col(key), *base, F.concat(*other).alias("other"))
    places = F.transform(F.concat(*[f"base_{k}" for k in BASE_KINDS]), lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.stop.alias("stop")))
    counts = [F.size(f"base_{k}").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    found = found.select(key, F.array_sort(places).alias("base"), *counts, "other")
    free = apart_from(F.col("other"), F.col("base"))
    return found.withColumn("other", F.transform(free, with_votes))


def with_votes(span: Column) -> Column:
    """A candidate with the labelers' votes (1 for, 0 against, null for no opinion) and its signs."""
    by_kind = lambda patterns, of: reduce(lambda rest, i: F.when(span["rank"] == i, of.rlike(patterns[KINDS[i]])).otherwise(rest), range(len(KINDS)), F.lit(False))
    secret = span["rank"] == KINDS.index("secret")
    fits = F.when(span["rank"] == 2, passes_luhn(span.hit)).when(secret, span.hit.rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]"))
    named = F.when(by_kind(NAMED, span.before), True).when(span.before.rlike(OTHER_NUMBERS), False)
    alone = F.when(secret, span.before.rlike(r"[=:]\s*[\"']?$")).otherwise(~span.before.rlike(r"[\p{L}0-9_=/#\"-]$"))
    votes = [fits, by_kind(GIVEN_OUT, span.hit), named, alone]
    signs = [F.concat(F.lit(f"{name} "), span["rank"].cast("string"), F.coalesce(v.cast("string"), F.lit(""))) for name, v in zip(VOTES, votes, strict=True)]
    shape = F.concat(F.lit("shape "), F.regexp_replace(span.hit, r"[\p{L}0-9]+", "a"))
    return F.struct(
        span.start.alias("start"), span["rank"].alias("rank"), span.stop.alias("stop"),
        *[v.cast("int").alias(name) for name, v in zip(VOTES, votes, strict=True)],
        F.array(*signs, F.substring(shape, 1, 30)).alias("signs"),
    )


@dataclass
class Reliability:
    """How often each labeler votes for a span that is personal data, and for one that is not."""

    share: float
    hits: list[float]
    false_alarms: list[float]

    def probability(self, votes: tuple[int | None, ...]) -> float:
        odds = log(self.share / (1 - self.share))
        for vote, hit, alarm in zip(votes, self.hits, self.false_alarms, strict=True):
            if vote is not None:
                odds += log(hit / alarm) if vote else log((1 - hit) / (1 - alarm))
        return 1 / (1 + exp(-odds))

    @classmethod
    def fit(cls, patterns: dict[tuple[int | None, ...], int], rounds: int = 50) -> Reliability:
        """Expectation-maximisation over how often each pattern of votes occurs. Labelers start as
        somewhat reliable, and a few imagined votes keep them from certainty."""
        model = cls(0.5, [0.7] * len(VOTES), [0.3] * len(VOTES))
        for _ in range(rounds):
            true = {v: n * model.probability(v) for v, n in patterns.items()}
            rates = []
            for weight, start in ((true, 0.7), ({v: n - true[v] for v, n in patterns.items()}, 0.3)):
                rates.append([
                    (sum(w for v, w in weight.items() if v[i]) + 10 * start) / (sum(w for v, w in weight.items() if v[i] is not None) + 10)
                    for i in range(len(VOTES))
                ])
            model = cls((sum(true.values()) + 1) / (sum(patterns.values()) + 2), *rates)
        return model


def train_span_weights(candidates: DataFrame) -> dict[str, float]:
    """Log-odds of each sign, from the labelers' votes on all candidates; ``""`` has the prior.

    At most 81 patterns of votes and the signs seen with at least 20 candidates reach the driver."""
    rows = candidates.groupBy(*VOTES).count().collect()
    if not rows:
        return {}
    patterns = {tuple(r[v] for v in VOTES): r["count"] for r in rows}
    model = Reliability.fit(patterns)
    chance = F.lit(0.0)
    for votes in patterns:
        same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.lit(x)) for v, x in zip(VOTES, votes, strict=True)])
        chance = F.when(same, model.probability(votes)).otherwise(chance)
    signs = candidates.withColumn("chance", chance).select(F.explode("signs").alias("sign"), "chance")
    counted = signs.groupBy("sign").agg(F.sum("chance").alias("true"), F.count("*").alias("n")).where("n >= 20").collect()
    true = sum(n * model.probability(v) for v, n in patterns.items())
    false = sum(patterns.values()) - true
    weights = {r["sign"]: log((r["true"] + 1) / (true + 2)) - log((r["n"] - r["true"] + 1) / (false + 2)) for r in counted}
    return weights | {"": log((true + 1) / (false + 1))}


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Spans of personal data in each row's whole text; null is an empty text.

    ``base`` and ``spans`` are arrays of ``start``, ``rank`` (place of the kind in ``KINDS``) and
    ``stop``, in characters, the end exclusive; ``spans`` adds what the classifier finds."""
    found = materialize(with_spans(docs, text, key), "personal-data")
    weights = train_span_weights(found.select(F.inline("other")))
    place = lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.stop.alias("stop"))
    if not weights:
        return found.withColumn("spans", F.col("base")).drop("other")
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    odds = lambda s: F.aggregate(s.signs, F.lit(weights[""]), lambda sum_, sign: sum_ + F.coalesce(weight[sign], F.lit(0.0)))
    added = F.transform(F.filter("other", lambda s: odds(s) > 0), place)
    return found.withColumn("spans", F.array_sort(F.concat("base", added))).drop("other")


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kind[s["rank"]], s.start, s.stop)), ",")


def document_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans and all spans."""
    return find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", *[f"n_{k}" for k in BASE_KINDS], F.sha2(span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
