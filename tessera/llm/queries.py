"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.code_search import approximate_top_k
from tessera.llm.divergence import source_divergence
from tessera.llm.fingerprints import fingerprints_of_edits
from tessera.llm.language import identify_languages
from tessera.llm.main_text import main_text
from tessera.llm.mixing import plan_mix
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import document_quality
from tessera.llm.repeats import cut_repeats
from tessera.llm.search import top_k
from tessera.llm.token_counts import token_counts

TOKEN_LIMIT = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th vector: query_id, rank, vec_id, score.

    Components are scaled by 64 and rounded down, so scores are exact integers.
    Vectors with a missing, infinite or undefined component take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = _table(spark, data_dir, "embeddings").filter(finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors, "vec_id % 20 = 0", 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, its probability, and whether it was identified."""
    return identify_languages(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return plan_mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stays of each."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice."""
    docs = cut_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", (F.length("cut.kept") + F.col("cut.n_removed")).cast("long").alias("n_bytes"),
                       "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 1024."""
    counts = token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its half-replaced version, and how alike they are."""
    return fingerprints_of_edits(_table(spark, data_dir, "documents"))


def labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that every document is good and that it is toxic, learnt from the labelled ones."""
    return document_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def source_word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence(_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every 20th vector, found by binary codes."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return approximate_top_k(vectors, "vec_id % 20 = 0", 20)
