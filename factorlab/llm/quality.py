"""Text quality by a generalised additive model with pairwise interactions.

The score of a text is a sum of table look-ups, one per feature and a few for pairs of features,
so each feature's effect can be read off and plotted. The tables are learned by boosting: shallow
trees take turns over the features, each fits what the others leave unexplained, and each tree is
added to its feature's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.sampling import balanced_sample, held_out

FEATURES = ("log_length", "letters", "capitals", "digits", "marks", "punctuation", "line_breaks", "repeated_words", "distinct_words", "word_length", "long_words", "marked_words")
LETTER, CAPITAL, DIGIT, MARK, PUNCTUATION, BREAK, BLANK = range(7)
CLASS_OF = np.full(256, MARK)
CLASS_OF[[*range(97, 123), *range(128, 256)]] = LETTER
CLASS_OF[65:91] = CAPITAL
CLASS_OF[48:58] = DIGIT
CLASS_OF[[ord(c) for c in ".,;:?'\"()-"]] = PUNCTUATION
CLASS_OF[[10, 13]] = BREAK
CLASS_OF[[32, 9]] = BLANK
MARKS = bytes(i for i in range(33, 127) if CLASS_OF[i] == MARK)


def text_features(text: bytes | None) -> list[float]:
    """The features of one whole UTF-8 text; all 0 if it is null or empty."""
    if not text:
        return [0.0] * len(FEATURES)
    n = np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=7) / len(text)
    words = text.split()
    w = max(1, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return [
        np.log1p(len(text)), n[LETTER], n[CAPITAL] / max(1e-9, n[LETTER] + n[CAPITAL]), n[DIGIT], n[MARK], n[PUNCTUATION], n[BREAK],
        sum(map(eq, words, words[1:])) / w, len(set(words)) / w, sizes.sum() / w, (sizes > 20).sum() / w, sum(x[-1] in MARKS for x in words) / w,
    ]


@dataclass
class AdditiveModel:
    """Look-up tables over binned features; the score is the logistic of their sum."""

    edges: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + sum(t[b[:, i]] for i, t in enumerate(self.single)) + sum(t[b[:, i], b[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cut(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow regression tree over ordered bins: the value of each bin."""
    g, w = gradient.sum(), weight.sum()
    out = np.full(len(gradient), g / (w + 1.0))
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g**2 / (left_w + 1.0) + (g - left_g) ** 2 / (w - left_w + 1.0) - g * g / (w + 1.0)
        at = int(np.argmax(gain)) + 1
        if gain[at - 1] > 1e-6:
            out[:at], out[at:] = _cut(gradient[:at], weight[:at], depth - 1), _cut(gradient[at:], weight[at:], depth - 1)
    return out


def _cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each of two features: its table and how much it explains."""
    def corners(t):
        c = np.pad(t.cumsum(0).cumsum(1), ((1, 0), (1, 0)))[1:-1, 1:-1]
        rows, columns, all_ = t.cumsum(0).sum(1)[:-1, None], t.cumsum(1).sum(0)[None, :-1], t.sum()
        return np.stack([c, rows - c, columns - c, all_ - rows - columns + c])

    if min(gradient.shape) < 2:
        return np.zeros_like(gradient), 0.0
    g, w = corners(gradient), corners(weight)
    gain = (g**2 / (w + 1.0)).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    value = g[:, i, j] / (w[:, i, j] + 1.0)
    table = np.empty_like(gradient)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value
    return table, float(gain[i, j])


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 32, n_pairs: int = 5) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1).

    First all single features take turns, then the ``n_pairs`` pairs that explain most of the rest.
    With no rows, or only one label, the model is a constant near that label's share.
    """
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, i], quantiles)) if len(x) else np.zeros(0) for i in range(x.shape[1])])
    share = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.single = [np.zeros(len(e) + 1) for e in model.edges]
    if len(set(y.tolist())) < 2:
        return model
    b, total = model.bins(x), np.full(len(y), model.base)

    def rest():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            g, w = (np.bincount(b[:, i], v, len(table)) for v in rest())
            step = rate * _cut(g, w, depth=2)
            table += step
            total += step[b[:, i]]

    def grid(i, j):
        shape = len(model.single[i]), len(model.single[j])
        return [np.bincount(b[:, i] * shape[1] + b[:, j], v, shape[0] * shape[1]).reshape(shape) for v in rest()]

    best = sorted(combinations(range(len(b[0])), 2), key=lambda p: -_cross(*grid(*p))[1])[:n_pairs]
    model.pairs = {p: np.zeros((len(model.single[p[0]]), len(model.single[p[1]]))) for p in best}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * _cross(*grid(i, j))[0]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def _features_of(column: pa.Array) -> np.ndarray:
    return np.array([text_features(t) for t in column.cast(pa.binary()).to_pylist()], dtype=float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn quality from ``labels`` (doc_id, quality), leaving out the held-out fifth of the ids.

    At most about ``max_rows`` labelled texts are used, chosen by their ids' hash. Only their
    features reach the driver. Rows with a null or other label than 0 or 1 are not used.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    chosen = balanced_sample(usable.withColumn("all", F.lit(1)), "all", max_rows).select("doc_id", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features_of(batch.column(0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch.column(1)], [*FEATURES, "quality"])

    # The sample is bounded above, so it is small enough to broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(run, ", ".join(f"{f} double" for f in FEATURES) + ", quality int").toPandas()
    rows = rows.sort_values(list(rows.columns))
    return fit_additive(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).

    One row per row of ``docs``. Null and empty texts are scored like a text with all features 0.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_features_of(pa.array(text, pa.string()))))

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(_features_of(batch.column(at))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
