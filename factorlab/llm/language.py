"""Language of a text in two steps: first its family, then the language within the family.

Families differ in most of their letter sequences, so that step is easy and cheap. Languages of
one family are separated by support vector machines that each know just two of them, and so can
weigh the few sequences in which those two differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.sampling import balanced_sample, held_out

UNDETERMINED = "und"
BUCKETS = 8192
LETTER = re.compile(rb"[A-Za-z]")

# Families of common languages, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk", "tt"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def has_letter(text: bytes) -> bool:
    return bool(LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def grams(text: bytes) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in a text, as a vector of length one."""
    b = np.frombuffer(b" " + text.lower() + b"  ", np.uint8).astype(np.uint32)
    hashed = (b[:-2] * 0x9E3779B1 ^ b[1:-1] * 0x85EBCA77 ^ b[2:] * 0xC2B2AE3D) >> 19
    counts = np.sqrt(np.bincount(hashed, minlength=BUCKETS).astype(np.float32))
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, y: np.ndarray, passes: int = 20, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine for labels -1 and 1, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w, alpha, size = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(axis=1)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            new = min(cost, max(0.0, alpha[i] - (y[i] * (w @ x[i]) - 1) / size[i]))
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w.astype(np.float32)


@dataclass
class OneVersusOne:
    """Classes told apart pair by pair; the class that wins most firmly over all others is taken."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> OneVersusOne:
        classes = sorted(set(labels.tolist()))
        weights = {}
        for i, j in combinations(range(len(classes)), 2):
            rows = np.isin(labels, [classes[i], classes[j]])
            weights[i, j] = fit_svm(x[rows], np.where(labels[rows] == classes[i], 1.0, -1.0))
        return cls(classes, weights)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class of one vector, and how sure its closest contest was, from 0.5 to 1 as a rule."""
        wins = np.ones((len(self.classes),) * 2)
        for (i, j), w in self.weights.items():
            wins[i, j] = 1 / (1 + np.exp(-4 * float(np.clip(w[:-1] @ x + w[-1], -20, 20))))
            wins[j, i] = 1 - wins[i, j]
        best = int(np.argmax(np.log(wins + 1e-12).sum(axis=1)))
        return self.classes[best], float(wins[best].min())


@dataclass
class LanguageModel:
    """A classifier of families, and for each family one of its languages."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and confidence; undetermined with 0 if the text is null or has no letter."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        x = grams(text)
        family, sure = self.families.predict(x)
        language, surer = self.languages[family].predict(x)
        return language, sure * surer


def fit_languages(docs: DataFrame, max_rows: int = 1600) -> LanguageModel:
    """Learn from the texts of ``docs`` with a language, leaving out the held-out fifth of the ids.

    About ``max_rows`` texts are used, as many of each language as possible, chosen by their ids'
    hash; only their hashed counts reach the driver. Texts without a letter are not used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(grams(t).tobytes(), c) for t, c in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()) if has_letter(t)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["grams", "lang"])

    rows = balanced_sample(known, "lang", max_rows).select("text", "lang").mapInArrow(run, "grams binary, lang string").toPandas()
    rows = rows.sort_values(["lang", "grams"])
    x = np.frombuffer(b"".join(rows["grams"]), np.float32).reshape(-1, BUCKETS)
    languages = rows["lang"].to_numpy(dtype=object)
    families = np.array([FAMILY_OF.get(c, c) for c in languages], dtype=object)
    within = {f: OneVersusOne.fit(x[families == f], languages[families == f]) for f in set(families.tolist())}
    return LanguageModel(OneVersusOne.fit(x, families), within)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` from 0 to 1 for each row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) for t in pa.array(text, pa.string()).cast(pa.binary()).to_pylist()]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.45, short: int = 200) -> DataFrame:
    """The rows of ``docs`` whose language could be told, with all their columns.

    Texts without a letter go, and those that look like no learned language: they score under
    ``min_score``. Real texts that were held out score more, random letters less. A text under
    ``short`` bytes gives too little evidence for that and stays. If no language could be learned, no
    row is dropped.
    """
    if not model.languages:
        return docs
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            found = [(*model.predict(t), len(t or b"")) for t in texts]
            yield batch.filter(pa.array([name != UNDETERMINED and (score >= min_score or size < short) for name, score, size in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from their own language column."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, fit_languages(docs))
