"""Filtering of web addresses: rules for hosts and paths, and a weighted vocabulary.

Rules decide first. The addresses that none fits are searched for strict and soft terms with
an Aho-Corasick automaton, which finds all terms in one pass however many there are. One
strict term, or several different soft ones, blocks an address.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.llm.lines import ascii_lower

#: (rule, verdict); a rule is a host and the beginning of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Terms that block an address by themselves.
STRICT = ("adult", "casino", "escort", "gambling", "hentai", "malware", "phishing", "porn", "porno", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that block an address if several of them occur.
SOFT = ("ads", "affiliate", "bet", "bets", "bonus", "cheap", "click", "crack", "deal", "deals", "farm", "free", "hot", "jackpot",
        "keygen", "loan", "loans", "pill", "pills", "poker", "popup", "promo", "replica", "slots", "torrent", "track", "tracker", "win", "winner")
MIN_SOFT = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``: up to ``/``, ``?`` or ``#`` (A-Z lower-cased), then up to ``?`` or ``#``. Both are empty without it."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(found(1)), found(2)


def best_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null. A rule fits its host and the hosts below it."""
    chain = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at, _, rest = rule.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(f"/{rest}")
        chain = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chain)
    return chain


def count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """How many different strict and soft terms stand in url, not next to another letter or digit."""
    url = url.lower()
    found = set()
    for last, (term, strict) in automaton.iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not (last + 1 < len(url) and url[last + 1].isalnum()):
            found.add((term, strict))
    strict = sum(s for _, s in found)
    return strict, len(found) - strict


def filter_urls(pages: DataFrame, url: str = "url", rules=RULES, strict=STRICT, soft=SOFT, min_soft: int = MIN_SOFT) -> DataFrame:
    """pages with host, path, rule (null if none fits), n_strict, n_soft and verdict (allow or block) added.

    Input columns of these names are replaced. The terms are counted for every address, and a
    null one has none; they decide where no rule does. The longest rule wins.
    """
    terms = {**{t: False for t in soft}, **{t: True for t in strict}}
    made = ("host", "path", "rule", "n_strict", "n_soft", "verdict")
    names = [c for c in pages.columns if c not in made]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms.items():
            automaton.add_word(term, (term, int(is_strict)))
        automaton.make_automaton()
        for batch in batches:
            counts = [count_terms(automaton, u or "") for u in batch.column("_url").to_pylist()]
            columns = [pa.array([c[i] for c in counts], pa.int32()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "_strict", "_soft"])

    rows = pages.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)], F.col(url).alias("_url"))
    found = rows.mapInArrow(search, T.StructType([*rows.schema.fields, T.StructField("_strict", T.IntegerType()), T.StructField("_soft", T.IntegerType())]))
    host, path = host_and_path(F.col("_url"))
    out = found.withColumns({"_host": host, "_path": path}).withColumn("_rule", best_rule(F.col("_host"), F.col("_path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))
    blocked = (F.col("_strict") > 0) | (F.col("_soft") >= min_soft)
    return out.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(names)],
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.col("_strict").alias("n_strict"), F.col("_soft").alias("n_soft"),
        F.coalesce(F.col("_rule.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
    )
