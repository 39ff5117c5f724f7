"""Training-data jobs over the tables of a data folder.

Vocabulary files are read from the folder that the environment variable
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    decontaminate,
    embeddings,
    lexical_search,
    licenses,
    multi_index,
    personal_data,
    pieces,
    prefix_tree,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from loglens.session import apply_recommended_conf, work_path
from loglens.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    apply_recommended_conf(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs, model_path or vocabulary(PIECE_MODEL), check_col="round_trip")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "round_trip", "piece_ids")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 16 shards of near-equal size."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.span_digests(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which known licences each document is or declares."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging models: a quarter of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A classifier fitted on ``docs`` with the labels that are not held out."""
    return toxicity.fit_model(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_scores(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token digests of all documents, read back from wavelet-matrix shards written for them."""
    path = work_path(spark, "token_shards")
    token_files.write_token_shards(read_table(spark, data_dir, "documents"), path, tokenizer_path or vocabulary(WORD_TOKENIZER))
    return token_files.token_digests(spark, path)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    found = decontaminate.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, weighing rare terms more."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of conversations with borrowed openings.

    Each conversation takes its first turns, up to eight, from the one whose id
    is the next lower multiple of five.
    """
    conv_id = F.col("conv_id")
    opening = F.crc32(conv_id.cast("string").cast("binary")) % 9
    return prefix_tree.prefix_tree(read_table(spark, data_dir, "conversations"), base=conv_id - conv_id % 5, head=opening)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return multi_index.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
