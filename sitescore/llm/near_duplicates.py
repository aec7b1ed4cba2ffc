"""Near-duplicate documents by MinHash, through an inverted index of signature coordinates.

Texts are compared as sets of word shingles. Equal sets are merged first. Each remaining set gets
a signature of 64 coordinates; two sets agree in a coordinate with a probability equal to their
similarity. Documents are posted under their (coordinate, value) pairs, and only those that meet
often enough are compared:

* Prefix merging. Two signatures with ``MATCHES`` equal coordinates share one of the
  ``COORDINATES - MATCHES + 1`` pairs that are rarest in the corpus, so only those are posted. A common
  passage doesn't bring documents together unless it makes up half of them.
* Skip merging. Pairs that only one document has, and documents with too few shared pairs, are
  skipped altogether.

In a group of copies each document is first compared with the most central one, which links nearly all
of them with as many comparisons as documents. Where documents of different components still have
matching signatures, all that resemble each other are gathered, first through the longest list of each
document and then through the lists that still hold several groups, and compared block by block. A pair of
blocks gives only as many links as it takes to connect its documents, so the output grows with the
documents and not with their pairs. Every link is confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescore.llm.stored import stored
from sitescore.llm.words import slices, window_hashes, word_hashes
from sitescore.operators.components import connected_components
from sitescore.plans.joins import MAX_BROADCAST_ROWS, broadcast_if_small

SHINGLE = 5
#: Least similarity of linked documents, in percent: shared shingles of all shingles.
SIMILARITY = 75
COORDINATES = 64
#: Equal coordinates that make a candidate. A pair with a similarity of 0.75 has fewer with a probability of about 1 in 100,000.
MATCHES = 32
#: Documents in a block of a posting list.
BLOCK = 256
#: Copies of one set that aren't gathered in one task.
MANY_COPIES = 200

_U = np.uint64
_SETS = "id long, n_shingles int, d1 long, d2 long, signature array<int>"


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text of a slice. A text with fewer words than a shingle has its whole sequence as one."""
    words, first = word_hashes(texts, fold_case=True)
    hashes = window_hashes(words, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        sets.append(np.unique(hashes[a : b - size + 1]) if b - a >= size else window_hashes(words[a:b], b - a) + _U(b - a) if b > a else hashes[:0])
    return sets


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """For each non-empty set and coordinate, the smallest of the shingles' values under that coordinate's hash."""
    flat = np.concatenate(sets)
    low, high = flat.astype(np.uint32), (flat >> _U(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    draw = np.random.default_rng(75)
    out = np.empty((len(sets), coordinates), np.uint32)
    for k, (m, n) in enumerate(draw.integers(0, 2**31, (coordinates, 2), np.uint32) * np.uint32(2) + np.uint32(1)):
        mixed = low * m + high * n
        out[:, k] = np.minimum.reduceat((mixed ^ (mixed >> np.uint32(15))) * m, starts)
    return out


def _read_sets(size: int, coordinates: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text"), 2_000_000):
                sets = shingle_sets(texts, size)
                some = [i for i, s in enumerate(sets) if len(s)]
                digests = np.zeros((len(sets), 2), np.int64)
                ends, flat = np.zeros(len(sets) + 1, np.int32), np.zeros(0, np.int32)
                if some:
                    full = [sets[i] for i in some]
                    digests[some] = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in full), np.int64).reshape(-1, 2)
                    flat = _signatures(full, coordinates).view(np.int32).ravel()
                    ends[1:][some] = coordinates
                columns = [batch.column("id").slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int32()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                           pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(flat))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "d1", "d2", "signature"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text"), 2_000_000):
                sets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "shingles"])
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = stored(texts.join(broadcast_if_small(needed), "id", "left_semi").mapInArrow(_full_sets(size), "id long, shingles binary"), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stays = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                if 100 * min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    stays.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                stays.append(100 * common >= similarity * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(stays, pa.bool_()))

    return stored(
        pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").mapInArrow(compare, "a long, b long"),
        "links",
    )


def _forest(similar: np.ndarray) -> list[tuple[int, int]]:
    """For a matrix of which left documents resemble which right ones: links that connect the same
    documents with as few as possible. Left ones are numbered first."""
    n, m = similar.shape
    group, links = np.arange(n + m), []
    for i in np.flatnonzero(similar.any(axis=1)).tolist():
        others = n + np.flatnonzero(similar[i])
        apart, at = np.unique(group[others], return_index=True)
        at = at[apart != group[i]]
        links += [(i, int(o)) for o in others[at]]
        if len(at):
            group[np.isin(group, apart)] = group[i]
    return links


def _resembling(matches: int):
    """From pairs of blocks of a posting list: links between gathered groups that have documents of different components whose signatures match often enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}  # most lists of a group connect the same documents; a task says so once

        def top(x: int) -> int:
            while (up := above.setdefault(x, x)) != x:
                above[x] = x = above[up]
            return x

        for batch in batches:
            for row in range(batch.num_rows):
                (a, ca, sa), (b, cb, sb) = (
                    (np.asarray(x.field("gathered")), np.asarray(x.field("component")), np.asarray(x.field("signature").flatten()).reshape(len(x), -1))
                    for x in (batch.column("left")[row].values, batch.column("right")[row].values))
                similar = np.stack([(sb == s).sum(axis=1) >= matches for s in sa]) & (ca[:, None] != cb) & (a[:, None] != b)
                for i, j in _forest(similar):
                    x, y = top(int(a[i])), top(int(b[j - len(a)]))
                    above[max(x, y)] = min(x, y)
        # each on the smallest of its group: stars take the fewest rounds to join
        found = [(x, top(x)) for x in list(above) if top(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return run


def _alike(posted: DataFrame, unique: DataFrame, matches: int) -> DataFrame:
    """Links (a, b) between the gathered groups of posted (id, pair, component, gathered) that resemble each other across components."""
    mixed = (
        posted.groupBy("pair").agg(F.count("*").alias("docs"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("component", "gathered") for f in (F.min, F.max)])
        .filter("min_component <> max_component AND min_gathered <> max_gathered").select("pair", "docs")
    )
    blocks = stored(
        posted.join(mixed, "pair").join(unique, "id")
        .groupBy("pair", F.expr(f"pmod(xxhash64(id), ceil(docs / {BLOCK}))").alias("block")).agg(F.collect_list(F.struct("gathered", "component", "signature")).alias("docs")),
        "blocks",
    )
    left, right = blocks.select("pair", F.col("block").alias("i"), F.col("docs").alias("left")), blocks.select("pair", F.col("block").alias("j"), F.col("docs").alias("right"))
    return stored(left.join(right, "pair").filter("i <= j").select("left", "right").mapInArrow(_resembling(matches), "a long, b long"), "alike")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one."""
    sets = [*left, *right]
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    sides = np.zeros((2, len(values)), bool)
    sides[(row >= len(left)).astype(int), column] = True
    shared = np.flatnonzero(sides.all(axis=0))  # others can't be in common
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    row, column = row[place[column] >= 0], place[column][place[column] >= 0]
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), 8192):
        here = (column >= at) & (column < at + 8192)
        table = np.zeros((len(sets), min(8192, len(shared) - at)), np.float32)
        table[row[here], column[here] - at] = 1
        total += table[: len(left)] @ table[len(left) :].T
    return total


def _linked(similarity: int):
    """For two blocks of a group: links that connect the same documents as all confirmed links between the blocks do."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, blocks = table.column("id").to_numpy(), table.column("block").to_numpy()
        sets = [np.frombuffer(x, _U) for x in table.column("shingles").to_pylist()]
        i, j = (np.flatnonzero(blocks == k.as_py()) for k in key[1:])
        found = []
        if len(i) and len(j):
            common = _common([sets[x] for x in i], [sets[x] for x in j])
            sizes = np.array(list(map(len, sets)))
            similar = 100 * common >= similarity * (sizes[i][:, None] + sizes[j] - common)
            found = [(int(ids[i[x]]), int(ids[j[y - len(i)]])) for x, y in _forest(similar)]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return run


def _linked_within(groups: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Confirmed links in groups (id, gathered), every two documents of a group compared once, in pairs of blocks."""
    groups = stored(groups, "gathered")
    sizes = groups.groupBy("gathered").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sets = texts.join(broadcast_if_small(groups.select("id").distinct()), "id", "left_semi").mapInArrow(_full_sets(size), "id long, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return stored(
        groups.join(sizes, "gathered").select("id", "gathered", "blocks", block.alias("block")).join(sets, "id")
        .select("id", "gathered", "block", "shingles", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .groupBy("gathered", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .applyInArrow(_linked(similarity), "a long, b long"),
        "links",
    )


def _with_first(rows: DataFrame, equal: DataFrame) -> DataFrame:
    """rows (id, n_shingles, d1, d2) with first, the smallest id that has the same set; null for an empty set.

    A set that only one document has needs no partner. Sets with very many copies are few, so they are
    broadcast and their documents stay where they are. Only the rest is shuffled.
    """
    many = F.broadcast(equal.filter(F.col("copies") >= _many_copies(equal)).select("d1", "d2", F.col("first").alias("of_many")))
    several = equal.filter("copies > 1").select("d1", "d2", F.col("first").alias("of_several"))
    rows = rows.join(many, ["d1", "d2"], "left")
    done = F.col("of_many").isNotNull() | (F.col("n_shingles") == 0)
    # documents that are done go to any task, and meet nothing there
    apart = rows.withColumn("d1", F.when(done, F.xxhash64("id", F.lit("done"))).otherwise(F.col("d1"))).withColumn("open", ~done)
    found = apart.join(several.withColumn("open", F.lit(True)), ["d1", "d2", "open"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("id"))
    return found.select("id", "n_shingles", F.coalesce("of_many", "of_several", own).alias("first"))


def _many_copies(equal: DataFrame) -> int:
    """So many copies that at most MAX_BROADCAST_ROWS sets can have them."""
    rows = equal.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    return max(MANY_COPIES, -(-rows // MAX_BROADCAST_ROWS))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = SHINGLE, similarity: int = SIMILARITY,
                    coordinates: int = COORDINATES, matches: int = MATCHES) -> DataFrame:
    """Groups documents that are linked, directly or through others.

    Returns a row per input row: doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id of its group) and kept (true for that document). Words are compared with A-Z lower-cased.
    Texts without words (null included) are linked with nothing. Rows that share an id count as
    one document. Rows without an id take no part: component_id is null and kept is true.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = stored(texts.mapInArrow(_read_sets(size, coordinates), _SETS), "signatures")
    usable = sets.filter("n_shingles > 0 AND id IS NOT NULL")
    equal = stored(usable.groupBy("d1", "d2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "equal")
    members = stored(_with_first(sets.select("id", "n_shingles", "d1", "d2"), equal), "members")
    equal = equal.drop("copies")
    unique = stored(usable.join(equal.withColumnRenamed("first", "id"), ["d1", "d2", "id"]).select("id", "signature").dropDuplicates(["id", "signature"]), "unique")

    pairs = unique.select("id", F.posexplode("signature")).select("id", F.expr("shiftleft(cast(pos AS long), 32) | (col & 4294967295)").alias("pair"))
    common = pairs.groupBy("pair").agg(F.count("*").alias("docs")).filter("docs > 1")
    rare = F.slice(F.sort_array("shared"), 1, F.size("shared") - (matches - 1))
    weight = F.aggregate("shared", F.lit(0).cast("long"), lambda n, x: n + x["docs"])
    posted = stored(
        pairs.join(common, "pair").groupBy("id").agg(F.collect_list(F.struct("docs", "pair")).alias("shared")).filter(F.size("shared") >= matches)
        # ties between central documents are settled alike in all lists
        .select("id", (F.shiftleft(weight, 20) + F.pmod(F.xxhash64("id"), F.lit(2**20))).alias("weight"), F.explode(rare).alias("x")).select("id", "weight", "x.pair"),
        "postings",
    )
    centres = posted.groupBy("pair").agg(F.max_by("id", "weight").alias("centre"))
    near = (
        posted.join(centres, "pair").filter("id <> centre").groupBy("id", "centre").agg(F.count("*").alias("met"), F.max("weight"))
        .groupBy("id").agg(F.max_by("centre", "met").alias("centre"))
    )
    first = _confirmed(stored(near.select(F.col("id").alias("a"), F.col("centre").alias("b")), "candidates"), texts, size, similarity)
    groups = connected_components(first)

    placed = stored(posted.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "pair", F.coalesce("component", "id").alias("component")), "placed")
    lists = placed.groupBy("pair").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("docs")).filter("lo <> hi").select("pair", "docs")
    # each document in its longest list only: that gathers most of a dense group, and the other lists have little to add
    longest = placed.join(lists, "pair").groupBy("id").agg(F.max(F.struct("docs", "pair", "component")).alias("x")).select("id", "x.pair", "x.component", F.col("id").alias("gathered"))
    alike = _alike(longest, unique, matches)
    gathered = connected_components(alike).toDF("id", "gathered")
    rest = placed.join(gathered, "id", "left").select("id", "pair", "component", F.coalesce("gathered", "id").alias("gathered"))
    gathered = connected_components(alike.unionAll(_alike(rest, unique, matches)))
    gathered = gathered.unionAll(gathered.select(F.col("component").alias("node"), "component")).distinct().toDF("id", "gathered")
    second = _linked_within(gathered, texts, size, similarity)

    repeated = members.filter("first IS NOT NULL").groupBy("id").agg(F.min("first").alias("lo"), F.max("first").alias("hi")).filter("lo <> hi").select(F.explode(F.array("lo", "hi")).alias("a"), F.col("id").alias("b"))
    groups = connected_components(first.unionAll(second).unionAll(repeated))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (
        members.join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
