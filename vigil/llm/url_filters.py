"""Judging page addresses by site rules and by a weighted vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table


@dataclass(frozen=True)
class SiteRule:
    """Addresses on ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

# One of these words rejects an address.
STRICT_TERMS = ("casino", "gambling", "hentai", "malware", "phishing", "pills", "porn", "spam",
                "torrent", "viagra", "warez", "xxx")
# Several different ones of these do.
SOFT_TERMS = ("ads", "adult", "bet", "bonus", "cheap", "click", "escort", "farm", "free", "loan",
              "poker", "sex", "track", "win", "x")
SOFT_LIMIT = 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty when there is no ``://`` or no address."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        on_site = (host == rule.host) | host.endswith("." + rule.host)
        fit = F.when(on_site & path.startswith(rule.path),
                     F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fit)
    return fit


def term_counter(strict: tuple[str, ...], soft: tuple[str, ...]):
    """A vectorised function from addresses to their numbers of distinct strict and soft terms.

    One pass of an Aho-Corasick automaton finds every term. A hit counts only where no
    letter or digit touches it, so ``win`` is not found in ``window``.
    """
    @F.pandas_udf("strict int, soft int")
    def count(urls: pd.Series) -> pd.DataFrame:
        terms = ahocorasick.Automaton()
        for term in soft:
            terms.add_word(term, (term, False))
        for term in strict:
            terms.add_word(term, (term, True))
        terms.make_automaton()
        found = []
        for url in urls:
            text = (url or "").lower()
            hits = set()
            for end, (term, is_strict) in terms.iter(text):
                start = end - len(term)
                if not (start >= 0 and text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
                    hits.add((term, is_strict))
            n_strict = sum(is_strict for _, is_strict in hits)
            found.append((n_strict, len(hits) - n_strict))
        return pd.DataFrame(found, columns=["strict", "soft"])
    return count


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: tuple[SiteRule, ...] = SITE_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Allow or block every page by its address.

    The longest site rule that fits decides. Where none fits, one strict term blocks, and so
    do ``soft_limit`` different soft ones. Returns one row per input row: the id, ``host``,
    ``path``, ``rule``, ``verdict``, ``strict_terms`` and ``soft_terms``. A null or malformed
    address has an empty host and path; without terms in it, it is allowed. Other columns of
    the input are not read.
    """
    url = F.col("_url")
    read = pages.select(F.col(id_column), F.col(url_column).alias("_url"))
    parts = read.select(id_column, host_of(url).alias("host"), path_of(url).alias("path"),
                        term_counter(strict, soft)(url).alias("_terms"))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    by_terms = F.when((F.col("_terms.strict") >= 1) | (F.col("_terms.soft") >= soft_limit), "block").otherwise("allow")
    return (parts.withColumn("_fit", fit)
            .select(id_column, "host", "path", F.col("_fit.rule").alias("rule"),
                    F.coalesce("_fit.verdict", by_terms).alias("verdict"),
                    F.col("_terms.strict").alias("strict_terms"), F.col("_terms.soft").alias("soft_terms")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every address of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
