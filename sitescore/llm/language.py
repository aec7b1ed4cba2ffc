"""Language identification that allows for texts in several languages.

A text is seen as a mixture: each n-gram of its characters comes from one of the languages,
drawn with the text's own proportions. Expectation-maximisation estimates the proportions from
the n-grams' likelihoods in each language. Languages enter the mixture one by one, as long as the
likelihood gains more than a penalty for one more proportion.

The n-gram models are counted from labelled texts. That sample is bounded: about
``FIT_DOCS`` documents for each language, chosen by a hash of the id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.llm.stored import stored

#: Labelled documents that the model of one language is fitted on, at most (about).
FIT_DOCS = 5000
#: n-grams are counted in this many buckets.
BUCKETS = 1 << 16
#: Shortest and longest n-gram, in bytes of UTF-8. Letters outside ASCII take two or more.
LENGTHS = (2, 4)
#: Proportions are estimated until the log-likelihood is this close to its maximum.
GAP = 0.1
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def ngram_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and how often each occurs. Case is ignored; runs of other characters than letters count as one space."""
    data = np.frombuffer(f" {_NO_LETTERS.sub(' ', text).strip().lower()} ".encode(), np.uint8).astype(np.uint32)
    found, value = [], np.zeros(len(data), np.uint32)
    for n in range(1, LENGTHS[1] + 1):
        value = value[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(1)
        if n >= LENGTHS[0]:
            found.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(BUCKETS))
    counts = np.bincount(np.concatenate(found), minlength=BUCKETS)
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets].astype(np.float64)


@dataclass
class LanguageModel:
    """likelihoods[b, l] is the probability of bucket b in language l."""

    languages: list[str]
    likelihoods: np.ndarray
    logs: np.ndarray = field(init=False, repr=False)

    def __post_init__(self):
        self.logs = np.log(self.likelihoods)
        self.likelihoods = self.likelihoods.astype(np.float32)

    def mixture(self, text: str) -> tuple[list[int], np.ndarray]:
        """The languages in a text and their proportions, largest first."""
        buckets, counts = ngram_buckets(text)
        p = self.likelihoods[buckets]
        # n-grams overlap, so they carry as much evidence as a third of their number would
        counts = counts / (LENGTHS[1] - LENGTHS[0] + 1)
        penalty = 0.5 * np.log(max(counts.sum(), 2.0)) * 4
        alone = counts @ self.logs[buckets]
        chosen, share, best = [int(alone.argmax())], np.ones(1), float(alone.max())
        while len(chosen) < len(self.languages):
            now = p[:, chosen] @ share
            # how steeply the likelihood rises as another language's share leaves zero; it is concave, so no share gains more than slope * share
            slope = (counts / now).astype(np.float32) @ p - counts.sum()
            slope[chosen] = 0
            trials = []
            for add in np.flatnonzero(slope > penalty):
                least = penalty / slope[add]  # a smaller share cannot outweigh the penalty
                if len(chosen) == 1:
                    rise = p[:, add] / now - 1
                    if counts @ (rise / (1 + least * rise)) <= 0:
                        continue  # the best share is smaller
                trial = [*chosen, int(add)]
                trials.append((*self._estimate(p[:, trial], counts, np.append(share * (1 - least), least)), trial))
            if not trials:
                break
            trial_share, likelihood, trial = max(trials, key=lambda t: t[1])
            if likelihood - best <= penalty:
                break
            chosen, share, best = trial, trial_share, likelihood
        order = np.argsort(-share, kind="stable")
        return [chosen[i] for i in order], share[order]

    @staticmethod
    def _estimate(p: np.ndarray, counts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
        total = counts.sum()
        while True:
            growth = ((counts / (p @ share)) @ p) / total
            new = share * growth
            moved, share = np.abs(new - share).max(), new
            # the likelihood is at most total * (growth - 1) below its maximum
            if moved < 1e-4 and total * (growth.max() - 1) < GAP:
                break
        return share, float(counts @ np.log(p @ share))

    def predict(self, text: str | None) -> tuple[str, float, list[str]]:
        """The main language, its share of the text and all languages found; UNKNOWN without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, []
        found, share = self.mixture(text)
        return self.languages[found[0]], float(min(share[0], 1.0)), [self.languages[i] for i in found]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", fit_docs: int = FIT_DOCS) -> LanguageModel:
    """Counts each language's n-grams. Rows with a null text or language are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.pmod(F.xxhash64(doc_id), F.lit(2**20)).alias("draw")).filter("text IS NOT NULL AND lang IS NOT NULL")
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), fit_docs / F.count("*")).alias("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, x in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if any(map(str.isalpha, x)):
                    buckets, counts = ngram_buckets(x)
                    totals.setdefault(language, np.zeros(BUCKETS))[buckets] += counts
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used].astype(np.int64))], names=["lang", "bucket", "n"])

    sample = rows.join(F.broadcast(stored(share, "languages")), "lang").filter(F.col("draw") < F.col("share") * 2**20).select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # at most BUCKETS numbers for each language, however many documents there are
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    totals = np.zeros((BUCKETS, len(languages)))
    totals[table["bucket"], np.searchsorted(languages, table["lang"]) if languages else []] = table["n"]
    return LanguageModel(languages, (totals + 0.5) / (totals + 0.5).sum(axis=0) if languages else totals)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """docs with lang_pred, score (its share of the text, 0 to 1) and languages (all found, largest first) added.

    Input columns of these names are replaced. Null texts and those without a letter get ``und`` and a score of 0.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)], F.col(text).alias("_text"))
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("languages", T.ArrayType(T.StringType()))]
    out = T.StructType([*rows.schema.fields[:-1], *added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(x) for x in batch.column("_text").to_pylist()]
            made = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=out.names)

    return rows.mapInArrow(run, out).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "lang_pred", "score", "languages")
