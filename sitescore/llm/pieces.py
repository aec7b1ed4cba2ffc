"""SentencePiece encoding and decoding of whole texts with a table of prefixes.

The encoding of every prefix of a text ends in one certain token. An automaton names the tokens
that end at each character; the last one is the only one that goes together with the last token
of the prefix before it, which the table already holds. Two tokens go together if merging their
characters gives just these two. From the table, the text's tokens are read backwards.

This takes time in proportion to the text, even without any white space. Text is cut first where
no token of the vocabulary can cross, as between two words, so that repeated words share their entry.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from sitescore.llm.words import slices

#: Encoded words, and tested pairs of tokens, that a Python worker remembers. Each memory is emptied when full.
MEMORY = 1_000_000
#: Words longer than this aren't remembered.
LONG_WORD = 200
#: Characters of one text that are cut into words at a time.
PART_CHARS = 1_000_000

_SPACE = "▁"


class PieceEncoder:
    """Encodes and decodes like a merge-type model with byte pieces, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.processor = p = SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        names = [p.id_to_piece(i) for i in range(size)]
        self.byte_ids = [i for i in range(size) if p.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no piece for every byte")
        merged = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        self.cost = {names[i]: -p.get_score(i) for i in merged}
        self.names = names  # characters that are no piece are added as they turn up
        self.lengths = [len(n) for n in names]
        self.ids = {names[i]: i for i in merged}
        self.output = {i: np.uint32(i).tobytes() for i in merged}
        self.surface = [b"" if p.is_control(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])
        self.surface[p.unk_id()] = " ⁇ ".encode()
        self.ends = [np.uint32(i).tobytes() if i >= 0 else b"" for i in (p.bos_id(), p.eos_id())]
        self.automaton = ahocorasick.Automaton()
        for i in merged:
            self.automaton.add_word(names[i], i)
        self.automaton.make_automaton()
        self.crossed = any(_SPACE in names[i].lstrip(_SPACE) for i in merged)
        self.word = re.compile(r"(?s:.+)" if self.crossed else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    # --- encoding ------------------------------------------------------------------

    def _merge(self, text: str) -> list[str]:
        """A few characters merged step by step, the cheapest piece first, from the left if equal."""
        parts = list(text)
        while True:
            costs = [self.cost.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(costs, default=np.inf)
            if best == np.inf:
                return parts
            at = costs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _together(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are side by side; before is -1 at the start."""
        if len(self.pairs) > MEMORY:
            self.pairs.clear()
        parts = [self.names[token]] if before < 0 else [self.names[before], self.names[token]]
        good = self.pairs[before, token] = self._merge("".join(parts)) == parts
        return good

    def _character(self, c: str) -> int:
        """A token for a character that is no piece of its own. It is put out as its bytes."""
        if c not in self.ids:
            self.ids[c] = len(self.names)
            self.names.append(c)
            self.lengths.append(1)
            self.output[self.ids[c]] = np.array([self.byte_ids[b] for b in c.encode()], np.uint32).tobytes()
        return self.ids[c]

    def prefix_table(self, word: str) -> list[int]:
        """The last token of the encoding of each prefix, from the empty one (-1) to the whole word."""
        last, lengths, pairs, found = [-1], self.lengths, self.pairs, False
        for end, token in self.automaton.iter(word):
            if end < len(last) - 1:
                continue  # this prefix has its token
            while len(last) <= end:
                last.append(self._character(word[len(last) - 1]))
            before = last[end + 1 - lengths[token]]
            good = pairs.get((before, token))
            if good or (good is None and self._together(before, token)):
                last.append(token)
        while len(last) <= len(word):
            last.append(self._character(word[len(last) - 1]))
        return last

    def _encode_word(self, word: str) -> bytes:
        table, at, out = self.prefix_table(word), len(word), []
        while at:
            out.append(self.output[table[at]])
            at -= self.lengths[table[at]]
        return b"".join(reversed(out))

    def _split(self, text: str) -> list[str]:
        """The parts of a text that no token crosses: words with the spaces before them."""
        if text[0] != _SPACE or _SPACE + _SPACE in text or self.crossed:
            return self.word.findall(text)
        return [_SPACE + w for w in text[1:].split(_SPACE)]

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a part at a time."""
        at, size = 0, PART_CHARS
        while at < len(text):
            words = self._split(text[at : at + size])
            if at + size < len(text):
                if len(words) == 1:
                    size *= 2  # a word longer than the part
                    continue
                words.pop()  # it may go on
            at, size = at + sum(map(len, words)), PART_CHARS
            yield words

    def encode(self, text: str, ends: bool = True) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers, with the model's begin and end ids if wanted."""
        known, out = self.known, []
        for words in self._words(self.processor.normalize(text)):
            found = list(map(known.get, words))
            if None in found:
                if len(known) > MEMORY:
                    known.clear()
                for i, ids in enumerate(found):
                    if ids is None:
                        w = words[i]
                        found[i] = known.get(w) or self._encode_word(w)
                        if len(w) <= LONG_WORD:
                            known[w] = found[i]
            out.append(b"".join(found))
        return b"".join([self.ends[0], *out, self.ends[1]] if ends else out)

    # --- decoding ------------------------------------------------------------------

    def decode(self, ids: bytes) -> str:
        """The text of token ids as encode gives them. Begin and end ids have none, nor has the space put before every text."""
        surface = self.surface
        data = b"".join([surface[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return data.decode(errors="replace").removeprefix(" ")


_ENCODERS: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that its memory serves all tasks."""
    if model not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model] = PieceEncoder(model)
    return _ENCODERS[model]


def round_trip(docs: DataFrame, model: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",), ends: bool = True) -> DataFrame:
    """Every whole text encoded and decoded again.

    Returns the columns named in keep with token_ids (binary: little-endian unsigned 32-bit integers) and
    decoded (string), one row per input row, repeated rows and ids included. A null text counts as
    empty: with ends it has the begin and end ids alone. Other columns are ignored, whatever their names.
    """
    rows = docs.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keep)], F.coalesce(F.col(text), F.lit("")).alias("text"))
    out = T.StructType([*rows.schema.fields[:-1], T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for at, part in slices(batch.column("text")):
                ids = [encoder.encode(t) if ends else encoder.encode(t, False) for t in part.to_pylist()]
                kept = [c.slice(at, len(part)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], names=out.names)

    return rows.mapInArrow(run, out).select(*[F.col(f"k{i}").alias(k) for i, k in enumerate(keep)], "token_ids", "decoded")
