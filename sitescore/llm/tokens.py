"""BPE encoding and decoding of whole texts by tree concatenation.

A long text is halved until the pieces are short. Pieces are encoded independently of each
other, and neighbours are then joined: a window around the cut is encoded again and grows
until its outermost tokens agree exactly with what both sides already have. Everything
outside the window is kept. This gives the tokens of the whole text, because

* white space separates tokens, so a word that agrees fixes all words beyond it, and
* within a run without white space, a sequence of BPE tokens is the encoding of its text if
  every two neighbours are (each pair here comes from one of three real encodings).

Texts over ``spread_chars`` are halved in the plan instead, so that their pieces are encoded
in different tasks, and only the joins of one text meet in one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Texts and runs are halved until they are at most this long.
PIECE_CHARS = 4096
#: Longer texts are encoded by several tasks.
SPREAD_CHARS = 65_536
#: Encoded words that a Python worker remembers; the memory is emptied when full.
MEMORY_WORDS = 1_000_000
#: Tokens this near a cut are never trusted: longer than any special token or contraction.
MARGIN = 32

_SPACES = b" \t\n\x0b\f\r"


def halves(text, limit: int) -> list:
    """text cut in halves, and those again, until no piece is longer than limit."""
    if len(text) <= limit:
        return [text]
    middle = len(text) // 2
    while isinstance(text, bytes) and middle < len(text) and text[middle] & 0xC0 == 0x80:
        middle += 1  # not inside a character
    return halves(text[:middle], limit) + halves(text[middle:], limit) if middle < len(text) else [text]


class Encoder:
    """Encodes like the tokenizer of a ``tokenizers`` JSON file, special tokens not added."""

    def __init__(self, spec: str, piece_chars: int = PIECE_CHARS, margin: int = MARGIN):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece_chars, self.margin = piece_chars, margin
        self.known: dict[bytes, bytes] = {}
        ids = lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids
        self.folds_case = all(ids(x) == ids(x.lower()) for x in ("A", "The", "WORD", "It'S"))
        self.marks = "".join(m for m in ".,!?;:*#$%&" if ids(f"ab1{m}{m}") == ids("ab1") + ids(m + m)).encode()
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    # --- words -----------------------------------------------------------------

    def words(self, piece: bytes) -> list[bytes]:
        """The token ids of each word of a piece, as the bytes of 32-bit integers."""
        words = piece.split()
        found = list(map(self.known.get, words))
        if None in found:
            long = self._learn({w for w, ids in zip(words, found) if ids is None})
            found = [ids if ids is not None else self.known[w] if w not in long else long[w] for w, ids in zip(words, found)]
        return found

    def _learn(self, new: set[bytes]) -> dict[bytes, bytes]:
        """Adds words to the known ones, and returns those too long to be kept."""
        known = self.known
        if len(known) > MEMORY_WORDS:
            known.clear()
        long = {w: np.array([i for i, _, _ in self.run(w.decode())], np.uint32).tobytes() for w in new if len(w) > self.piece_chars}
        parts = {w: self._parts(w) for w in new if w not in long}
        asked = [x for x in {x for two in parts.values() for x in two} if x not in known]
        for x, e in zip(asked, self.tokenizer.encode_batch([x.decode() for x in asked], add_special_tokens=False)):
            known[x] = np.array(e.ids, np.uint32).tobytes()
        for w, two in parts.items():
            known[w] = b"".join([known[x] for x in two])
        return long

    def _parts(self, word: bytes) -> tuple[bytes, ...]:
        """A word as it is looked up: in lower case and without the marks after it, if the tokenizer treats these apart.
        Many words then share their entry."""
        if not word.isascii():
            return (word,)
        core = word.rstrip(self.marks)
        if not core or not core[-1:].isalnum():
            core = word
        folded = core.lower() if self.folds_case and b"<" not in core else core
        return (folded, word[len(core) :]) if len(core) < len(word) else (folded,)

    def join(self, left: "Piece", right: "Piece") -> "Piece":
        """Two neighbouring pieces as one. Only words around the cut are encoded again."""
        if not left.text or not right.text or left.text[-1] in _SPACES or right.text[0] in _SPACES:
            return Piece(left.text + right.text, left.words + right.words)
        reach = 2
        while True:
            a, b = _last_words(left.text, reach), _first_words(right.text, reach)
            n_a, n_b = len(a.split()), len(b.split())
            window = self.words(a + b)
            agree_left = n_a == len(left.words) or window[0] == left.words[-n_a]
            agree_right = n_b == len(right.words) or window[-1] == right.words[n_b - 1]
            if agree_left and agree_right:
                return Piece(left.text + right.text, left.words[: len(left.words) - n_a] + window + right.words[n_b:])
            reach *= 2

    def tree(self, pieces: list["Piece"]) -> "Piece":
        """Joins neighbours, then the results, until one piece is left."""
        while len(pieces) > 1:
            pieces = [self.join(*pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
        return pieces[0]

    def encode(self, text: str) -> np.ndarray:
        data = text.encode()
        whole = self.tree([Piece(p, self.words(p)) for p in halves(data, self.piece_chars)])
        return np.frombuffer(b"".join(whole.words), np.uint32)

    # --- runs without white space ------------------------------------------------

    def _spans(self, text: str, at: int) -> list[tuple[int, int, int]]:
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets)]

    def run(self, text: str) -> list[tuple[int, int, int]]:
        """Tokens (id, start, end) of a long run without white space, by the same tree."""
        at, sides = 0, []
        for p in halves(text, self.piece_chars):
            sides.append((at, at + len(p), self._spans(p, at)))
            at += len(p)
        while len(sides) > 1:
            sides = [self._join_runs(text, *sides[i : i + 2]) if i + 1 < len(sides) else sides[i] for i in range(0, len(sides), 2)]
        return sides[0][2]

    def _join_runs(self, text: str, left: tuple, right: tuple) -> tuple:
        (start, cut, a), (_, end, b) = left, right
        reach = 4 * self.margin
        while True:
            lo, hi = max(start, cut - reach), min(end, cut + reach)
            window = self._spans(text[lo:hi], lo)
            first = 0 if lo == start else _agree(a, window, lo + self.margin, cut - self.margin)
            last = len(window) if hi == end else _agree(b, window, cut + self.margin, hi - self.margin, last=True)
            if first is not None and last is not None and first <= last:
                before = [] if lo == start else a[: a.index(window[first])]
                after = [] if hi == end else b[b.index(window[last]) :]
                return start, end, before + window[first:last] + after
            reach *= 2

    # --- decoding ------------------------------------------------------------------

    def decode(self, ids: np.ndarray) -> str:
        """What the tokenizer's decode(ids, skip_special_tokens=False) returns."""
        if self.tokenizer.decoder is None:  # then it joins the tokens' names by spaces
            names = self.names
            return " ".join([names[i] for i in ids.tolist()])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class Piece:
    """Part of a text, and the token ids of each of its words."""

    __slots__ = ("text", "words")

    def __init__(self, text: bytes, words: list[bytes]):
        self.text, self.words = text, words


def _agree(side: list, window: list, lo: int, hi: int, last: bool = False) -> int | None:
    """Index in window of the outermost token between lo and hi that side has too.

    Tokens that share their characters with a neighbour (parts of one character) don't count.
    """
    have = {t for t in side if lo <= t[1] and t[2] <= hi}
    order = range(len(window) - 1, 0, -1) if last else range(1, len(window))
    for i in order:
        if window[i] in have and window[i - 1][2] <= window[i][1] and (i + 1 == len(window) or window[i][2] <= window[i + 1][1]):
            return i
    return None


def _last_words(text: bytes, n: int) -> bytes:
    parts = text.rsplit(None, n)
    return text if len(parts) <= n else text[len(parts[0]) :].lstrip()


def _first_words(text: bytes, n: int) -> bytes:
    parts = text.split(None, n)
    return text if len(parts) <= n else text[: len(text) - len(parts[-1])].rstrip()


_ENCODERS: dict[tuple, Encoder] = {}


def _encoder(spec: str) -> Encoder:
    """One encoder per Python worker, so that its memory of words serves all tasks. Spark's tasks use all
    cores already; threads of the tokenizer would only get in their way."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = Encoder(spec)
    return _ENCODERS[spec]


def _columns(encoder: Encoder, ids: list[np.ndarray]) -> list[pa.Array]:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array([encoder.decode(x) for x in ids], pa.string())]


def round_trip(docs: DataFrame, spec: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), spread_chars: int = SPREAD_CHARS) -> DataFrame:
    """Every whole text encoded and decoded again.

    Returns the columns named in keep with token_ids (array<int>) and decoded (string), one row
    per input row, repeated rows and ids included. spec is the JSON text of the tokenizer. A
    null text counts as empty and has no tokens. Other columns are ignored, whatever their names.
    """
    kept = [docs.schema[k] for k in keep]
    rows = docs.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keep)], F.coalesce(F.col(text), F.lit("")).alias("text"))
    out = T.StructType([*[T.StructField(f"k{i}", f.dataType) for i, f in enumerate(kept)], T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = _columns(encoder, [encoder.encode(t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=out.names)

    cut = T.StructType([T.StructField("row", T.StructType(out.fields[: len(keep)])), T.StructField("uid", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("piece", T.BinaryType())])
    names = [f.name for f in out.fields[: len(keep)]]

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                pieces = halves(one.column("text")[0].as_py().encode(), spread_chars // 2)
                row = pa.StructArray.from_arrays([one.column(n) for n in names], names=names)
                yield pa.RecordBatch.from_arrays([row.take(pa.array([0] * len(pieces))), pa.array([one.column("uid")[0].as_py()] * len(pieces), pa.int64()), pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], names=cut.names)

    encoded = T.StructType([*cut.fields, T.StructField("ids", T.BinaryType()), T.StructField("lengths", T.ArrayType(T.IntegerType()))])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for batch in batches:
            made = []
            for piece in batch.column("piece").to_pylist():
                made.append(encoder.tree([Piece(p, encoder.words(p)) for p in halves(piece, encoder.piece_chars)]).words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([b"".join(w) for w in made], pa.binary()), pa.array([[len(x) for x in w] for w in made], pa.list_(pa.int32()))], names=encoded.names)

    def gather(table: pa.Table) -> pa.Table:
        encoder, table = _encoder(spec), table.sort_by("n")
        pieces = []
        for text_, ids, lengths in zip(*(table.column(c).to_pylist() for c in ("piece", "ids", "lengths"))):
            ends = np.cumsum([0, *lengths]).tolist()
            pieces.append(Piece(text_, [ids[a:b] for a, b in zip(ends, ends[1:])]))
        ids = np.frombuffer(b"".join(encoder.tree(pieces).words), np.uint32)
        row = table.column("row").combine_chunks().slice(0, 1)
        return pa.Table.from_arrays([*row.flatten(), *_columns(encoder, [ids])], names=out.names)

    is_long = F.length("text") > spread_chars
    long = (
        rows.filter(is_long).withColumn("uid", F.monotonically_increasing_id())
        .mapInArrow(divide, cut).repartition(F.col("uid"), F.col("n"))
        .mapInArrow(leaves, encoded).groupBy("uid").applyInArrow(gather, out)
    )
    done = rows.filter(~is_long).mapInArrow(short, out).unionAll(long)
    return done.select(*[F.col(f"k{i}").alias(k) for i, k in enumerate(keep)], "token_ids", "decoded")
