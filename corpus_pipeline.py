"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before kept, and the data folder, and returns documents with the
same columns; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.language import identify_languages
from tessera.llm.mixing import mix_documents
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.repeats import cut_repeated_words
from tessera.llm.texts import saved


ALIKE_PERCENT = 80


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """Leaves out the documents that ``judged`` does not keep; rows without an id stay."""
    return docs.join(judged.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return _without(docs, identify_languages(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies, which share 80 % of their shingles or more."""
    return _without(docs, near_duplicates(docs, ALIKE_PERCENT))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of more than 50 words that occur elsewhere."""
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept").cast("string")).otherwise(F.col("text"))
    return (cut_repeated_words(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
