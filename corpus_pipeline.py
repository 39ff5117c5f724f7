"""Cleans a corpus of documents and encodes it for training.

``run`` applies the stages to the documents table of a data folder.  Each
stage's result is written below the session's checkpoint folder and read again
as the next stage's input, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, jobs, personal_data, pieces, simhash, toxicity
from loglens.session import use_small_batches, work_path
from loglens.sources.tables import read_table, written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; null texts are scored as empty ones."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints; null and empty texts form one group."""
    use_small_batches(spark)
    return simhash.keep_one_per_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table; null texts contain none."""
    use_small_batches(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null texts stay null."""
    return personal_data.redact(docs, "text", "n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document; none for null and empty texts."""
    use_small_batches(spark)
    encoded = pieces.encode_texts(docs, jobs.vocabulary(jobs.PIECE_MODEL))
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), work_path(spark, "corpus", name))
    return docs
