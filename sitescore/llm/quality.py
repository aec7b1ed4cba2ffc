"""Quality rules for documents, with built-in functions only.

The rules form a cascade: a document is judged by one rule after another until one rejects it,
so later rules cost nothing for it. How much each rule costs and how many documents it rejects
is estimated on a sample; the rule with the most rejections for its cost comes first. The order
changes the time taken and never the verdict.

A rule's cost is the number of characters that it has to go through, for the counts it uses too.
Unlike seconds, that comes out alike in every run and on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.llm.stored import stored
from sitescore.llm.words import WHITE_SPACE

#: Words in a window that counts as repeated if the text has it twice.
REPEAT_WINDOW = 5
#: Documents on which the rules' costs and rejections are estimated.
SAMPLE_DOCS = 2000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Passes over the text that each count is worth. The dear ones need all lines or windows of words side by side.
PASSES = {"n_words": 1, "word_chars": 1, "n_symbols": 1, "n_dup_lines": 3, "n_repeat_words": 12}
DEAR = ("n_dup_lines", "n_repeat_words")

#: Each rule is true for documents to reject. ``doc`` is the text; the counts of
#: :func:`text_counts` can be used too.
RULES: dict[str, str] = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * (regexp_count(doc, '\\n') + 1)",
    "shouting": "regexp_count(doc, '!') > 0.1 * n_words",
    "capitals": "length(regexp_replace(doc, '[^\\\\p{Lu}]+', '')) > 0.3 * word_chars",
    "few_letters": "length(regexp_replace(doc, '[^\\\\p{L}]+', '')) < 0.5 * word_chars",
    "long_words": "word_chars > 20 * n_words",
}

#: Documents to reject before any other rule is asked: too short, or too much of it said twice.
BASE_RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}


def text_counts(docs: DataFrame, text: str = "text", repeat_window: int = REPEAT_WINDOW, counts: Sequence[str] = COUNTS) -> DataFrame:
    """docs with the given counts over the words and lines of each whole text (null: none), all long:

    n_words; word_chars, characters in words; n_symbols, of ``#*$%&|<>``; n_dup_lines, lines with
    a word that equal an earlier one; n_repeat_words, words in windows of repeat_window words
    that the text has at least twice. Input columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in counts]
    hashed = ", ".join(f"get(_words, i + {k})" for k in range(repeat_window))
    several = F.expr("size(array_distinct(_windows)) < size(_windows)")
    found = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        # each window adds the words that the one before it doesn't cover
        "n_repeat_words": F.coalesce(F.expr(
            f"aggregate(_again, named_struct('n', 0L, 'to', 0), (a, i) -> named_struct('n', a.n + i + {repeat_window} - greatest(a.to, i), 'to', i + {repeat_window}), a -> a.n)"), F.lit(0)),
    }
    return (
        docs.select(*names, F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_words", F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != ""))
        .withColumn("_windows", F.expr(
            f"CASE WHEN size(_words) >= {repeat_window} THEN transform(sequence(0, size(_words) - {repeat_window}), i -> xxhash64({hashed})) ELSE array() END"))
        # windows in order of hash, so that equal ones are neighbours; most texts have none and skip this
        .withColumn("_sorted", F.when(several, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_again", F.expr("sort_array(transform(filter(_sorted, (x, k) -> x.h = get(_sorted, k - 1).h OR x.h = get(_sorted, k + 1).h), x -> x.i))"))
        # one generated row, because a filter on these counts would otherwise be computed from the text again, step within step
        .select(*names, F.inline(F.array(F.struct(*[found[c].cast("long").alias(c) for c in counts]))))
    )


def passes(rule: str) -> int:
    """How often a rule goes through a text, to find the counts it uses as well."""
    words = re.findall(r"\w+", rule)
    return words.count("doc") + sum(n for c, n in PASSES.items() if c in words)


def cascade_order(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """The rules' names by documents rejected per character read, most first, over a stored sample with its counts. Of equals, the cheaper one comes first."""
    found = sample.agg(F.coalesce(F.sum(F.length("doc")), F.lit(0)).alias("chars"), *[F.count_if(F.expr(r)).alias(f"rejected_{n}") for n, r in rules.items()]).first()
    cost = {n: max(passes(r), 1) * max(found["chars"], 1) for n, r in rules.items()}
    return sorted(rules, key=lambda n: (-found[f"rejected_{n}"] / cost[n], cost[n], n))


def _sample(rows: DataFrame, sample_docs: int) -> DataFrame:
    """A stored sample of rows (doc) with its counts."""
    total = rows.count()
    sample = rows.select("doc").sample(min(1.0, sample_docs / total), seed=1) if total else rows.select("doc")
    return stored(text_counts(sample, "doc").repartition(4), "quality-sample")


def judge(docs: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """docs with the counts of :func:`text_counts`, base_failed, kept and rejected_by added; input columns of these names are replaced.

    base_failed: under 10 words, or over 20% of them in repeated windows. Such documents are
    rejected without the cascade. rejected_by names the first rule of the cascade that rejects a
    document, so it depends on the sample; kept doesn't. A rule that gives null rejects nothing.
    """
    added = ("base_failed", "kept", "rejected_by")
    names = [c for c in docs.columns if c not in added]
    plain = [f"c{i}" for i in range(len(names))]  # so that no input column has the name of a step here
    rows = docs.select(*[F.col(n).alias(c) for n, c in zip(names, plain)], F.coalesce(F.col(text), F.lit("")).alias("doc"))
    order = cascade_order(_sample(rows, sample_docs), rules)

    counted = text_counts(rows, "doc")
    base = F.expr(" OR ".join(BASE_RULES.values()))
    cascade = F.lit(None).cast("string")
    for name in reversed(order):
        cascade = F.when(F.expr(rules[name]), name).otherwise(cascade)
    return (
        counted.withColumn("base_failed", base)
        .withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(cascade))
        .withColumn("kept", F.col("rejected_by").isNull())
        .select(*[F.col(c).alias(n) for n, c in zip(names, plain) if n not in COUNTS], *COUNTS, "base_failed", "kept", "rejected_by")
    )


def good(docs: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The rows of docs that :func:`judge` keeps, with their own columns.

    As no counts are returned, the dear ones are found only for documents that the other rules
    leave. Within both halves the rules stand in the order of the cascade.
    """
    plain = [f"c{i}" for i in range(len(docs.columns))]
    left = docs.select(*[F.col(n).alias(c) for n, c in zip(docs.columns, plain)], F.coalesce(F.col(text), F.lit("")).alias("doc"))
    every = {**BASE_RULES, **rules}
    order = cascade_order(_sample(left, sample_docs), every)
    dear = [n for n in order if set(DEAR) & set(re.findall(r"\w+", every[n]))]
    for names, counts in (([n for n in order if n not in dear], [c for c in COUNTS if c not in DEAR]), (dear, DEAR)):
        if names:
            left = text_counts(left.withColumn("text", F.col("doc")), "text", counts=counts).filter(" AND ".join(f"NOT coalesce({every[n]}, false)" for n in names))
    return left.select(plain).toDF(*docs.columns)
