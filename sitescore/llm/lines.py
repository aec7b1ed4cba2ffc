"""Removal of lines that many documents share, with built-in functions only.

Lines are compared by a 128-bit hash of their normal form. The hashes are range-partitioned and
sorted by document, largest first, and position, so one pass over each range meets the
document that keeps a line before those that lose it. The result is a compressed bitmap of
lines per document; texts are only touched when it is applied.

A line that makes up more than 1/1000 of all lines would overload its range. There are fewer
than 1000 such lines, whatever the size of the corpus: they are counted with partial sums and
their keepers are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.stored import stored
from sitescore.llm.words import WHITE_SPACE

MIN_CHARS = 20
MIN_DOCS = 3
#: A line with more than one in this many of all lines is handled apart.
HOT_SHARE = 1000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and nothing else. Plain lower() does that for texts that are all ASCII, much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns doc (a null id counts as the smallest) and print, which together tell rows with different texts apart."""
    return docs.withColumns({"_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))), "_print": F.xxhash64(F.coalesce(F.col(text), F.lit("")))})


def line_bitmaps(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents that lose lines: _doc, _print and keep.

    keep maps the number of each block of 64 lines that loses some to a long whose bit i is set
    if the block's line i stays; lines of other blocks stay. A line stays in the largest
    document holding it. Lines are equal if they are so without white space at both ends and with A-Z
    lower-cased; those of under min_chars characters, or in fewer than min_docs documents, stay.
    Rows that share an id count as one document.
    """
    rows = _identified(docs.select(F.col(doc_id), F.col(text)), doc_id, text)
    key = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    lines = stored(
        rows.select("_doc", "_print", F.posexplode(F.split(F.col(text), "\n", -1)).alias("pos", "line"))
        .select("_doc", "_print", "pos", key.alias("key")).filter(F.length("key") >= min_chars)
        .withColumn("key", ascii_lower(F.col("key")))
        .select("_doc", "_print", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "lines",
    )
    hot = lines.groupBy("h1", "h2").count().filter(F.col("count") > lines.count() / HOT_SHARE).select("h1", "h2")
    hot = F.broadcast(stored(hot, "hot-lines"))
    keepers = F.broadcast(
        lines.join(hot, ["h1", "h2"]).groupBy("h1", "h2", "_doc").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("_doc").alias("keeper"))
    )
    lost_hot = lines.join(keepers, ["h1", "h2"]).filter((F.col("docs") >= min_docs) & (F.col("_doc") != F.col("keeper")))

    same = Window.partitionBy("h1", "h2")
    lost = (
        lines.join(hot, ["h1", "h2"], "left_anti")
        .repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2", F.desc("_doc"), "pos")
        .withColumn("nth", F.dense_rank().over(same.orderBy(F.desc("_doc"))))
        .withColumn("docs", F.max("nth").over(same))
        .filter((F.col("docs") >= min_docs) & (F.col("nth") > 1))
    )
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        lost.select("_doc", "_print", "pos").unionAll(lost_hot.select("_doc", "_print", "pos"))
        .groupBy("_doc", "_print", F.expr("pos div 64").cast("int").alias("block")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("_doc", "_print").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))
    )


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """docs with the lines that :func:`line_bitmaps` marks taken out of their texts.

    Adds n_lines (before) and n_dropped; an input column of either name is replaced. A text that
    loses nothing is unchanged, null included; null and empty texts have one empty line.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    plain = {n: f"c{i}" for i, n in enumerate(names)}  # so that no input column has the name of a step here
    rows, body = docs.select(*[F.col(n).alias(c) for n, c in plain.items()]), plain[text]
    bitmaps = line_bitmaps(rows, body, plain[doc_id], min_chars, min_docs)
    stays = lambda _, i: F.coalesce(F.getbit(F.try_element_at("_keep", (i / 64).cast("int")), i % 64), F.lit(1)) == 1
    return (
        _identified(rows, plain[doc_id], body)
        .join(bitmaps.withColumnRenamed("keep", "_keep"), ["_doc", "_print"], "left")
        .withColumn("_lines", F.split(F.coalesce(F.col(body), F.lit("")), "\n", -1))
        .withColumn("_kept", F.when(F.col("_keep").isNotNull(), F.filter("_lines", stays)))
        .withColumns({
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.when(F.col("_kept").isNull(), F.lit(0)).otherwise(F.size("_lines") - F.size("_kept")).cast("long"),
            body: F.when(F.col("_kept").isNull(), F.col(body)).otherwise(F.array_join("_kept", "\n")),
        })
        .select(*[F.col(c).alias(n) for n, c in plain.items()], "n_lines", "n_dropped")
    )
