"""From raw documents to token ids: the training-corpus pipeline.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read back before the next one. All but the last keep
the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderdesk.llm import jobs, mixing, near_copies, pieces, pseudonyms, toxicity
from orderdesk.llm.common import read
from orderdesk.session import job_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(docs, read(spark, folder, "labels")), jobs.TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def pseudonymised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in the place of personal values."""
    return pseudonyms.pseudonymise(docs, jobs.PSEUDONYM_KEY)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source its share of words."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids."""
    return pieces.encode_and_decode(docs, jobs.piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("pseudonyms", pseudonymised),
    ("mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each stage's result to the shared folder."""
    docs = read(spark, folder, "documents")
    place = job_folder(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
