"""From raw documents to token ids: the text operators as one pipeline.

Each stage reads what the one before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm import lines, mixing, near_duplicates, quality, tokens
from sitescore.llm.queries import tokenizer_file
from sitescore.llm.stored import stored
from sitescore.plans.joins import broadcast_if_small
from sitescore.sources.tables import table_path


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """docs with plain column names, and these by the old ones, so that no column of docs meets one that a stage adds."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a quality rule rejects, those without text among them. Repeated rows share their fate; all columns stay as they are."""
    return quality.good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that other documents have too out of the texts, and counts the characters of shortened ones anew.

    Null and empty texts stay, as do all other columns. Rows that share an id are one document.
    """
    rows, names = _apart(docs)
    done = lines.drop_repeated_lines(rows, text=names["text"], doc_id=names["doc_id"])
    if "n_chars" in names:
        done = done.withColumn(names["n_chars"], F.when(F.col("n_dropped") > 0, F.length(names["text"])).otherwise(F.col(names["n_chars"])).cast("long"))
    return done.select(rows.columns).toDF(*docs.columns)


def with_own_ids(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each doc_id and text, with an own_id that no other row has.

    It is the doc_id where only one row has that. Others, and rows without one, get a hash above 2^62.
    """
    repeated = stored(docs.groupBy(doc_id).count().filter(F.col(doc_id).isNull() | (F.col("count") > 1)).select(doc_id), "repeated-ids")
    if repeated.isEmpty():
        return docs.withColumn("own_id", F.col(doc_id))
    marked = docs.join(broadcast_if_small(repeated.withColumn("own_id", F.lit(0)).dropna()), doc_id, "left").select(*docs.columns, "own_id")
    single = F.col(doc_id).isNotNull() & F.col("own_id").isNull()
    hashed = F.xxhash64(doc_id, text).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    others = marked.filter(~single).withColumn("own_id", hashed).dropDuplicates([doc_id, text])
    return stored(marked.filter(single).withColumn("own_id", F.col(doc_id)).unionByName(others), "own-ids")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, with all its columns. Of repeated rows one stays; documents without words all stay, unless id and text repeat."""
    plain, names = _apart(docs)
    rows = with_own_ids(plain, names["doc_id"], names["text"])
    copies = near_duplicates.near_duplicates(rows, text=names["text"], doc_id="own_id").filter("NOT kept").select(F.col("doc_id").alias("own_id"))
    return rows.join(broadcast_if_small(stored(copies, "copies")), "own_id", "left_anti").select(plain.columns).toDF(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source by its weight. A document taken several times has as many rows. A null source is a source too. A source without any words gives nothing."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text; a null or empty one has none. Extra columns end here."""
    done = tokens.round_trip(docs, tokenizer_file("word_bpe_49k.json").decode(), keep=("doc_id", "source"))
    return done.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
