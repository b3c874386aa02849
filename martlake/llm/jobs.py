"""Jobs over the corpus tables: each takes (spark, folder of the tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (bpe, chat, html_text, kd_shards, licenses, mixing, nearest, quality_rules, similarity_join,
                          toxicity)
from martlake.llm.common import read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, to judge an embedding by its neighbourhoods."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, each of similar lengths and alphabets, for even training shards.

    Both dimensions follow from the text alone, so copies of a text meet in one
    shard, where they can be found without a shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    dimensions = {"length": F.log2(F.octet_length(text) + 1),
                  "beyond_ascii": (F.octet_length(text) - F.char_length(text)) / (F.octet_length(text) + 1)}
    shards = kd_shards.kd_shards(read_table(spark, folder, "documents"), dimensions, shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90% or more."""
    return similarity_join.similarity_components(read_table(spark, folder, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with checksums of their tokens and of the decoded text."""
    return bpe.token_digests(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document's toxicity, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"))
    return toxicity.rate_toxicity(docs.select("doc_id", "text"), model, keep_text=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it reads like its language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality_rules.rate_quality(docs, keep_text=False).drop("lang")


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per speaker, with that speaker's words marked for training."""
    return chat.rotate_speakers(read_table(spark, folder, "conversations"))


def license_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names a licence or carries its notice, to sort out texts that can't be used freely."""
    return licenses.license_marks(read_table(spark, folder, "documents"))
