"""Token ids packed into training rows of one length, by best-fit decreasing.

Texts are encoded, cut into pieces of at most one row, and the pieces are placed longest first,
each into the fullest row that still has room. A segment tree over free space finds that row in
as many steps as the length has bits. No token is lost or cut off; only the ends of rows are padded.

Packing happens where the texts are read, for ``POOL_TOKENS`` at a time, so nothing is shuffled and memory
is bounded. A pool holds thousands of rows, which leaves little to gain from larger ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens in a row.
ROW_TOKENS = 2048
#: Tokens packed together.
POOL_TOKENS = 4_000_000
#: Encoded words that a Python worker remembers; the memory is emptied when full.
MEMORY_WORDS = 1_000_000
#: How byte-level BPE vocabularies of this kind split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = "pack_id long, input_ids binary, lengths array<int>, starts array<int>, doc_ids array<long>, n_tokens int"


class FreeSpace:
    """Rows by free space. A tree over the sizes 0 to ``capacity`` counts the rows of each span of sizes."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, size: int, n: int) -> None:
        node = size + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, size: int, row: int) -> None:
        self.rows[size].append(row)
        self._add(size, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least free space that is at least size, and that space."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up, until a span to the right has a row
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of pieces for each row; every piece is in one."""
    free, rows = FreeSpace(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if (hit := free.take(n)) is None:
            rows.append([i])
            row, space = len(rows) - 1, capacity
        else:
            row, space = hit
            rows[row].append(i)
        if space > n:
            free.put(space - n, row)
    return rows


class ByteEncoder:
    """Encodes with a byte-level BPE vocabulary in tiktoken's rank format."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.uint32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of text. A space between two other characters always begins a token, so texts are encoded word by word, each word once."""
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text and "  " not in text and not _beside_space(text) else [text]
        if len(words) == 1:
            return np.frombuffer(self._encode(text), np.uint32)
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        known = self.known
        for w in set(words).difference(known):
            known[w] = self._encode(w)
        return np.frombuffer(b"".join([known[w] for w in words]), np.uint32)


def _beside_space(text: str) -> bool:
    """Whether a space is the last character or next to other white space."""
    return text.endswith(" ") or any(c in text and (f" {c}" in text or f"{c} " in text) for c in OTHER_SPACE)


#: White space other than the space itself.
OTHER_SPACE = [chr(c) for c in (9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_ENCODERS: dict[bytes, ByteEncoder] = {}


def pack(docs: DataFrame, ranks: bytes, text: str = "text", doc_id: str = "doc_id", row_tokens: int = ROW_TOKENS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Rows of row_tokens token ids that hold every token of every text once.

    pack_id is unique. input_ids are little-endian integers of 16 bits, or 32 if the vocabulary
    needs them. The piece i of a row is lengths[i + 1] - lengths[i] tokens long (cumulative, from 0),
    comes from the document doc_ids[i] and begins at its token starts[i]; positions start again there.
    Each document ends in the end-of-text id (one above the vocabulary), which also fills the row
    after n_tokens. A null or empty text gives the end-of-text id alone; a null id stays null. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = blake2b(ranks).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(name) or _ENCODERS.setdefault(name, ByteEncoder(shared.value))
        kind = "<u2" if encoder.end < 1 << 16 else "<u4"
        part, made = None, 0
        pieces, owners, starts, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal made
            out = []
            for row in best_fit_decreasing(np.array(list(map(len, pieces))), row_tokens):
                ids = np.concatenate([pieces[i] for i in row])
                ends = np.cumsum([0, *[len(pieces[i]) for i in row]]).tolist()
                filled = np.append(ids, np.full(row_tokens - len(ids), encoder.end, kind)).astype(kind)
                out.append(((part << 33) + made, filled.tobytes(), ends, [starts[i] for i in row], [owners[i] for i in row], len(ids)))
                made += 1
            types = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["pack_id", "input_ids", "lengths", "starts", "doc_ids", "n_tokens"])

        for batch in batches:
            if part is None and batch.num_rows:
                part = batch.column("part")[0].as_py()
            for owner, x in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoder.encode(x or ""), np.uint32(encoder.end)).astype(kind)
                for at in range(0, len(ids), row_tokens):
                    pieces.append(ids[at : at + row_tokens])
                    owners.append(owner)
                    starts.append(at)
                held += len(ids)
                if held >= pool_tokens:
                    yield packed()
                    pieces, owners, starts, held = [], [], [], 0
        if pieces:
            yield packed()

    return docs.select(F.spark_partition_id().alias("part"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, PACKED)
