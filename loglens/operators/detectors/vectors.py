"""Distinct weighted feature vectors and salted groups for per-run model work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.constants import FEATURE_COLUMNS

# Distinct vectors handled by one scoring task.
VECTORS_PER_TASK = 20000


def vector_column(features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def vector_id(keys: Sequence[str], vec: Column | str = "x") -> Column:
    """A deterministic id of a run's vector."""
    return F.xxhash64(*[F.col(k) for k in keys], vec if isinstance(vec, Column) else F.col(vec))


def distinct_vectors(
    frame: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURE_COLUMNS,
    train_flag: str = "is_train",
) -> DataFrame:
    """Per run, each distinct vector ``x`` with its row count ``weight`` and training count ``train_weight``."""
    return (
        frame.groupBy(*keys, vector_column(features).alias("x"))
        .agg(
            F.count(F.lit(1)).alias("weight"),
            F.sum(F.col(train_flag).cast("long")).alias("train_weight"),
        )
        .withColumn("vid", vector_id(keys))
    )


def with_row_vector_id(frame: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    return frame.withColumn("vid", vector_id(keys, vector_column(features)))


def salt_counts(vectors: DataFrame, keys: Sequence[str], per_task: int = VECTORS_PER_TASK) -> DataFrame:
    """Per run, how many salted groups its vectors are split into."""
    return vectors.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(per_task))).cast("int").alias("salts")
    )


def salted(vectors: DataFrame, model: DataFrame, keys: Sequence[str], per_task: int = VECTORS_PER_TASK):
    """Vectors tagged with a salt, and the per-run model copied once per salt."""
    keys = list(keys)
    counts = salt_counts(vectors, keys, per_task)
    # Distributed by (run, salt) explicitly: grouping by both keys would also
    # accept a partitioning by run alone (left by a join on the run), which
    # puts every salt of a run back in one task.
    vec = (
        vectors.join(counts, keys)
        .withColumn("salt", F.pmod(F.col("vid"), F.col("salts")).cast("int"))
        .repartition(*keys, "salt")
    )
    rep = model.join(counts, keys).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return vec.drop("salts"), rep.drop("salts")


def unit(h: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash."""
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
