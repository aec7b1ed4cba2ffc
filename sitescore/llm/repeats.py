"""Removal of passages that occur more than once, found by doubling the length of windows.

A passage of ``length`` words can only repeat if its parts of half the length do. So the search
starts there, and only windows around halves that repeat are extended to the full length:

1. Half-length windows are hashed. Of those inside each full window, the one with the smallest
   hash stands for it (equal full windows choose equal halves), about one position in nine.
   Halves seen once are dead.
2. Full windows whose half is alive are hashed and counted. Those seen once are dead too.
3. Words that a window still alive covers are removed.

Windows are counted with partial sums, and what travels back to a document is only the list of
its dead positions, so a passage that a third of all documents share needs no special care.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.llm.stored import stored
from sitescore.llm.words import slices, window_hashes, word_hashes
from sitescore.plans.joins import broadcast_if_small

#: Words in a window that must occur nowhere else to stay.
LENGTH = 35

_U = np.uint64
_SEEN = T.StructType([T.StructField("seen", T.LongType()), T.StructField("_row", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("of", T.IntegerType())])


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each width neighbouring keys, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        keys = np.minimum(keys[: len(keys) - step], keys[step:])
        have += step
    return keys


def chosen_halves(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the half-length windows; the starts of all full windows; for each the start of the half that stands for it."""
    half = (length + 1) // 2
    hashes = window_hashes(words, half)
    starts = np.arange(max(0, len(words) - length + 1))
    text = np.searchsorted(first, starts, "right") - 1
    starts = starts[starts + length <= first[text + 1]]
    if not len(starts):
        return hashes, starts, starts
    bits = _U(max(1, int(len(hashes)).bit_length()))
    keys = ((hashes >> bits) << bits) | np.arange(len(hashes), dtype=_U)  # of equal hashes the first
    return hashes, starts, (_smallest(keys, length - half + 1)[starts] & ((_U(1) << bits) - _U(1))).astype(np.int64)


def _windows(rows: pa.Array, first: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows of _SEEN for the windows that start at the given words; of is the number of them in the text."""
    text = np.searchsorted(first, at, "right") - 1
    of = np.bincount(text, minlength=len(first))[text] if len(at) else text
    columns = [hashes[at].view(np.int64), np.asarray(rows)[text], (at - first[text]).astype(np.int32), of.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_SEEN.names)


def _marked(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """For each word of a slice, whether its text's list has its position."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    marks = np.zeros(first[-1] + 1, bool)
    marks[lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], sizes)] = True
    return marks


def _seen_once(windows: DataFrame, purpose: str) -> DataFrame:
    """For each row, the positions of its windows that occur nowhere else, and whether those are all it has."""
    once = windows.groupBy("seen").agg(F.count("*").alias("n"), F.min("_row").alias("_row"), F.min("pos").alias("pos"), F.min("of").alias("of")).filter("n = 1")
    return stored(once.groupBy("_row").agg(F.collect_list("pos").alias("once"), (F.count("*") == F.min("of")).alias("all")), purpose)


def removed_words(docs: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """docs with the words taken out that a repeated window of length words covers.

    A window repeats if its sequence of words starts anywhere else, in the same text or another;
    all copies go. What stays is joined by single spaces. Adds n_words (before) and n_removed,
    both long; input columns of these names are replaced. Null texts have no words and become
    empty. Repeated rows are documents of their own, so each is a copy of the other.
    """
    if length < 2:
        raise ValueError("length must be 2 or more")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed", text)]
    body = F.coalesce(F.col(text), F.lit(""))
    # rows with equal ids and texts share their key, and are alike in all that follows
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)], body.alias("_text"), F.xxhash64(F.col(doc_id), body).alias("_row"))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("_text")):
                words, first = word_hashes(texts)
                hashes, _, chosen = chosen_halves(words, first, length)
                yield _windows(batch.column("_row").slice(at, len(texts)), first, hashes, np.unique(chosen))

    def alive(batch: pa.RecordBatch, at: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hashed words of a slice, and the starts of full windows whose half occurs more than once."""
        words, first = word_hashes(texts)
        _, starts, chosen = chosen_halves(words, first, length)
        return words, first, starts[~_marked(batch.column("_halves").slice(at, len(texts)), first)[chosen]]

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("_text")):
                words, first, starts = alive(batch, at, texts)
                yield _windows(batch.column("_row").slice(at, len(texts)), first, window_hashes(words, length), starts)

    half = _seen_once(rows.select("_row", "_text").mapInArrow(halves, _SEEN), "halves")
    clean = broadcast_if_small(half.filter("all").select("_row"))
    partly = half.filter("not all").select("_row", F.col("once").alias("_halves"))
    # only texts in which something may repeat are read on and moved to their lists
    suspects = rows.join(clean, "_row", "left_anti").join(partly, "_row", "left")
    full = _seen_once(suspects.select("_row", "_text", "_halves").mapInArrow(extended, _SEEN), "windows").select("_row", F.col("once").alias("_full"))

    kept = [f"c{i}" for i in range(len(names))]
    out = T.StructType([*[rows.schema[k] for k in kept], T.StructField("_kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def strip(search: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in slices(batch.column("_text")):
                    split = [t.split() for t in texts.cast(pa.large_binary()).to_pylist()]
                    lost = np.zeros(len(split), np.int64)
                    if search:
                        _, first, starts = alive(batch, at, texts)
                        starts = starts[~_marked(batch.column("_full").slice(at, len(texts)), first)[starts]]
                        edges = np.bincount(starts, minlength=first[-1] + length + 1) - np.bincount(starts + length, minlength=first[-1] + length + 1)
                        stays = np.cumsum(edges)[: first[-1]] == 0
                        lost = np.diff(np.append(0, np.cumsum(~stays))[first])
                        for i in np.flatnonzero(lost):
                            split[i] = list(compress(split[i], stays[first[i] : first[i + 1]].tolist()))
                    columns = [*[batch.column(k).slice(at, len(texts)) for k in kept], pa.array([b" ".join(w).decode() for w in split], pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(lost + [len(w) for w in split]), pa.array(lost)], names=out.names)
        return run

    whole = rows.join(clean, "_row", "left_semi").mapInArrow(strip(False), out)
    result = whole.unionAll(suspects.join(full, "_row", "left").mapInArrow(strip(True), out))
    order = [F.col("_kept").alias(text) if c == text else F.col(f"c{names.index(c)}").alias(c) for c in docs.columns if c in names or c == text]
    return result.select(*order, "n_words", "n_removed")
