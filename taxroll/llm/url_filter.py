"""URL filter: host and path rules first, then a weighted vocabulary of spam terms.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A term counts where no
letter or digit touches it. One strict term is enough to reject a URL; soft terms, which also occur
in harmless addresses, reject it together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.text import lower_ascii
from taxroll.sources.tables import table_path

# One of these marks a URL as unwanted.
STRICT_TERMS = (
    "porn", "porno", "pornos", "xxx", "sexcam", "sexcams", "camgirls", "hentai", "escorts", "casino", "casinos",
    "viagra", "cialis", "payday-loans", "warez", "keygen", "torrents", "spam", "malware", "phishing",
)
# So many distinct ones of these do.
SOFT_TERMS = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "bonus", "buy", "cam", "cheap", "click", "coupon", "crack",
    "dating", "deals", "discount", "download", "escort", "farm", "free", "gambling", "jackpot", "loan", "loans",
    "lottery", "nude", "pharmacy", "pills", "poker", "prize", "promo", "sex", "slots", "track", "tracker", "tracking",
    "win", "winner",
)
MIN_SOFT = 2


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null or without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """``struct<name, verdict>`` of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    return reduce(
        lambda rest, r: F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(rest),
        reversed(longest_first),
        found,
    )


class UrlVocabulary:
    """Counts of the distinct strict and soft terms in a URL."""

    def __init__(self, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS):
        self.automaton = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                self.automaton.add_word(term, (kind, term))
        self.automaton.make_automaton()

    def count(self, url: str) -> tuple[int, int]:
        padded = f" {url.lower()} "
        found = {
            hit
            for last, hit in self.automaton.iter(padded)
            if not padded[last + 1].isalnum() and not padded[last - len(hit[1])].isalnum()
        }
        strict = sum(kind == "strict" for kind, _ in found)
        return strict, len(found) - strict


def vocabulary_hits(url: Column, vocabulary: UrlVocabulary) -> Column:
    """``struct<n_strict, n_soft>`` of distinct terms; 0 for null."""

    @F.arrow_udf("struct<n_strict:int,n_soft:int>")
    def count(urls: pa.Array) -> pa.Array:
        hits = [vocabulary.count(u or "") for u in urls.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([h[k] for h in hits], pa.int32()) for k in (0, 1)], ["n_strict", "n_soft"]
        )

    return count(url)


def judge_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    rules: tuple[HostRule, ...] = HOST_RULES,
    vocabulary: UrlVocabulary | None = None,
    min_soft: int = MIN_SOFT,
) -> DataFrame:
    """Verdict on each row's URL. A null or empty URL fits no rule, has no term and is allowed."""
    parts = pages.select(
        F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
        vocabulary_hits(F.col(url), vocabulary or UrlVocabulary()).alias("hits"),
    )
    unwanted = (F.col("hits.n_strict") >= 1) | (F.col("hits.n_soft") >= min_soft)
    return parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).select(
        key, "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        "hits.n_strict", "hits.n_soft",
    )


def page_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"))
