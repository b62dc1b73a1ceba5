"""Every text operator as a job that takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderdesk.llm import (divergence, infill, language, licences, line_quality, mixing, near_copies, pieces, pseudonyms, quality,
                           sharding, topk, toxicity)
from orderdesk.llm.common import fold, read

#: Sixteen equal shards in four regions of two racks.
SHARDS = sharding.ShardTree.even(4, 2, 2)
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Share of good text from which a document counts as good.
GOOD = 0.3
#: Secret that picks the pseudonyms. Without PSEUDONYM_KEY it is drawn anew, and pseudonyms of different runs don't match.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard if one were added."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         SHARDS.grown().place(F.col("doc_id")).alias("grown_shard"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document, as labels and as spans."""
    found = licences.licence_spans(read(spark, folder, "documents"))
    phrases = F.filter("finds", lambda find: find["phrase"])

    def labels(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda find: find["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda find: find["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda find: find["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda find: find["covered"])), F.lit(0.0)).alias("score"), "finds")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language mixture of every document, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return (language.predict_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(read(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """The toxicity model learned from labelled documents outside the held-out third."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).where(fold(F.col("doc_id"), 3) != 1)
    return toxicity.train(docs.select("doc_id", "text"), known)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside the held-out third."""
    docs = read(spark, folder, "documents")
    scores = toxicity.toxicity_scores(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether to keep it: not too short or repetitive, and no learned rule finds it."""
    docs = read(spark, folder, "documents")
    rules = quality.train(docs, read(spark, folder, "labels").selectExpr("doc_id", "quality = 1 as good"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality.verdict(rules)).alias("kept"), quality.rule_number(rules).alias("rule"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth vector."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for the personal values in its text."""
    return pseudonyms.pseudonymise(read(spark, folder, "documents"), PSEUDONYM_KEY)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    return pieces.encode_and_decode(read(spark, folder, "documents"), piece_model())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.words_taken(read(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and each source's characteristic words."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    return infill.round_trip(read(spark, folder, "documents"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The share of good text in each document, from line labels learned on four fifths of the labelled documents."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read(spark, folder, "labels").where(~held_out).selectExpr("doc_id", "quality = 1 as good")
    scores = line_quality.quality_scores(docs, line_quality.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
