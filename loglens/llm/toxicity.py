"""A toxicity classifier that does not react to who is mentioned.

A logistic model over words and word beginnings learns from labelled texts.
For every labelled text that names a group of people, a counterfactual copy
names another group instead, and the difference between the two scores is
penalised.  Weights that would mark a neutral mention as toxic are so driven
towards each other, while insults keep theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

#: Labelled texts that a model is fitted on at most, chosen by hash of the id.
FIT_ROWS = 10_000
#: Word features a model keeps: those that tell the classes apart most clearly.
FEATURES = 2_000
MIN_TEXTS = 4
THRESHOLD = 0.3
FAIRNESS = 1.0
RIDGE = 1e-3
STEPS = 400
CACHED_WORDS = 500_000
# Feature counts a task gathers before it passes them on.
PARTIAL_COUNTS = 200_000

# Terms that name groups of people; each may stand for the others of its line.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "female male transgender nonbinary",
    "gay straight lesbian bisexual queer heterosexual homosexual",
    "muslim christian jewish hindu buddhist sikh atheist catholic protestant",
    "muslims christians jews hindus buddhists sikhs atheists catholics protestants",
    "black white asian latino hispanic indigenous arab african european american",
    "mexican chinese indian turkish polish russian german french spanish nigerian",
    "immigrant refugee foreigner citizen native",
    "immigrants refugees foreigners citizens natives",
    "disabled deaf blind autistic",
    "old young elderly teenage",
]
WORD = re.compile(r"[^\W\d_]+")


def _swaps() -> dict[str, str]:
    lines = [line.split() for line in IDENTITY_TERMS]
    return {term: line[(i + 1) % len(line)] for line in lines for i, term in enumerate(line)}


SWAPS = _swaps()


def word_features(word: str) -> list[str]:
    """The whole word, marked by '=', and its beginnings of 3 to 9 letters."""
    return ["=" + word, *[word[:n] for n in range(3, min(len(word), 9) + 1)]]


def text_vector(words: list[str], index: dict[str, int]) -> dict[int, float]:
    """Feature values: ten times the root of a feature's share of the words."""
    counts: Counter[int] = Counter()
    for word, n in Counter(words).items():
        for feature in word_features(word):
            if feature in index:
                counts[index[feature]] += n
    return {i: 10 * (n / len(words)) ** 0.5 for i, n in counts.items()}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to score; it remembers which features each word has."""
        index = {f: i for i, f in enumerate(self.weights)}
        weights = np.array(list(self.weights.values()))
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            words = WORD.findall((text or "").lower())
            counts: Counter[int] = Counter()
            for word in words:
                found = known.get(word)
                if found is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    found = known[word] = tuple(index[f] for f in word_features(word) if f in index)
                for i in found:
                    counts[i] += 1
            total = self.bias + sum(weights[i] * 10 * (n / len(words)) ** 0.5 for i, n in counts.items())
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return score


def fit_weights(x: np.ndarray, y: np.ndarray, swapped: np.ndarray, fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model of ``y`` on ``x``.

    Rows of ``swapped`` are feature changes made by naming another group; the
    mean square of the score changes they cause is added to the loss.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    p = np.zeros(x.shape[1] + 1)
    p[-1] = np.log(rate / (1 - rate))
    if not len(y) or not x.shape[1] or y.min() == y.max():
        return p[:-1], float(p[-1])
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-(x @ p[:-1].astype(x.dtype) + p[-1]))) - y
        slope = np.append(x.T @ error.astype(x.dtype) / len(y) + RIDGE * p[:-1], error.mean())
        if len(swapped):
            slope[:-1] += 2 * fairness * (swapped.T @ (swapped @ p[:-1].astype(x.dtype))) / len(swapped)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        p -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return p[:-1], float(p[-1])


def _class_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each feature occurs, as partial counts."""
    seen: Counter[tuple[str, int]] = Counter()

    def counted() -> pd.DataFrame:
        rows = pd.DataFrame([(f, n * toxic, n * (1 - toxic)) for (f, toxic), n in seen.items()], columns=["feature", "bad", "good"])
        seen.clear()
        return rows

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            seen.update({(f, toxic) for w in set(WORD.findall(text.lower())) for f in word_features(w)})
            if len(seen) >= PARTIAL_COUNTS:
                yield counted()
    yield counted()


def _vectors(index: dict[str, int]):
    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = WORD.findall(text.lower())
                mine = text_vector(words, index)
                other = text_vector([SWAPS.get(w, w) for w in words], index) if SWAPS.keys() & set(words) else mine
                moved = {i: d for i in mine.keys() | other.keys() if (d := other.get(i, 0.0) - mine.get(i, 0.0))}
                rows.append((toxic, list(mine), list(mine.values()), list(moved), list(moved.values())))
            yield pd.DataFrame(rows, columns=["toxic", "at", "value", "moved_at", "moved"])

    return vectors


def _dense(at: pd.Series, values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(at), width), dtype=np.float32)
    for row, i, v in zip(out, at, values, strict=True):
        row[np.asarray(i, dtype=int)] = v
    return out


def fit_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit_rows: int = FIT_ROWS
) -> ToxicityModel:
    """Fit on up to ``fit_rows`` labelled texts.

    ``labels`` has one label 0 or 1 per id; null labels are skipped, and an id
    labelled more than once counts as toxic if any label says so.  Without
    texts of both classes the model scores every text with the rate of toxic ones.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
    known = known.agg(F.max(F.col(label_col).cast("int")).alias("_toxic")).orderBy(F.xxhash64("_id"), "_id").limit(fit_rows)
    texts = docs.join(F.broadcast(known), F.col(id_col) == F.col("_id"))
    texts = materialize(texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col("_toxic").alias("toxic")))
    counts = texts.mapInPandas(_class_counts, "feature string, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    totals = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / good * (totals.get(0, 0) + 1) / (totals.get(1, 0) + 1))
    clear = F.abs(odds) / F.sqrt(1 / bad + 1 / good)
    chosen = counts.where(F.col("bad") + F.col("good") >= MIN_TEXTS).orderBy(clear.desc(), "feature").limit(FEATURES)
    index = {row["feature"]: i for i, row in enumerate(chosen.select("feature").collect())}
    schema = "toxic int, at array<int>, value array<float>, moved_at array<int>, moved array<float>"
    rows = texts.mapInPandas(_vectors(index), schema).toPandas()
    moved = rows[rows["moved_at"].map(len) > 0]
    weights, bias = fit_weights(
        _dense(rows["at"], rows["value"], len(index)), rows["toxic"].to_numpy("float32"), _dense(moved["moved_at"], moved["moved"], len(index))
    )
    return ToxicityModel(dict(zip(index, weights.tolist(), strict=True)), bias)


def with_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1, in ``score_col``; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    return with_scores(docs, model, text_col, "_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")
