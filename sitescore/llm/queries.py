"""The text operators applied to whole tables, with the settings used in production.

Each function takes (spark, data_dir) and reads ``documents``, ``embeddings`` or ``pages``
from that folder. Texts are returned as hashes, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm import language, lines, mixing, near_duplicates, packing, pieces, quality, repeats, tokens, topk, urls
from sitescore.sources.tables import table_path


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of a public tokenizer, from a folder that defaults to TOKENIZER_DIR. It is read once, by the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 49k word BPE and decoded again."""
    done = tokens.round_trip(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 32k SentencePiece model, begin and end ids included, and decoded again."""
    done = pieces.round_trip(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return done.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product with every 50th vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.whole_steps(F.col("embedding")).alias("embedding"))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that others share."""
    done = lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each document gives to a mix of all sources."""
    done = mixing.mix(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return done.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch, by their address alone."""
    return urls.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned on two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere."""
    done = repeats.removed_words(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training rows of 2048 token ids."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
