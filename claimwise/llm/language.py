"""Language identification with string kernels: Nyström landmarks and kernel ridge regression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.text_arrays import mixed, slices

#: Lengths of the n-grams that the blended spectrum joins.
LENGTHS = (1, 2, 3, 4)
#: N-grams are told apart by so many bits of their hash.
BITS = 15
PER_LANGUAGE, LANDMARKS = 200, 128
RIDGE, SHARPNESS = 1e-2, 8.0
#: Texts and characters that one task turns into arrays at once.
BATCH_ROWS, BATCH_CHARS = 128, 500_000
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def presence(texts: Sequence[str]) -> np.ndarray:
    """One row per text: 1 for each n-gram (by its hash) that occurs in it, however often, else 0.

    The product of two rows is the presence kernel of their texts.  Letter
    case does not count; white space, digits and punctuation are all blanks.
    """
    texts = [t.lower() for t in texts]
    seen = np.zeros((len(texts), 1 << BITS), np.uint8)
    code = np.frombuffer("  ".join(texts).encode("utf-32-le", "replace"), np.uint32)
    code = np.where((code <= 64) | (code == 0xA0), np.uint32(32), code)
    length = np.array([len(t) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int64) << BITS, length)
    flat, gram = seen.reshape(-1), np.zeros(len(code), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        last = code[n - 1:]
        gram = (gram[:len(last)] ^ last) * np.uint32(0x9E3779B1)
        gram ^= gram >> np.uint32(15)
        if n in LENGTHS:
            flat[owner[:len(gram)] + (gram >> np.uint32(32 - BITS))] = 1
    return seen


@dataclass
class LanguageModel:
    """Languages and the weight of each n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` with score 0 if it is null or has no letter."""
        found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t is not None and LETTER.search(t)]
        chosen = [texts[i] for i in known]
        ones = np.ones((len(self.weights), 1), np.float32)
        weights = np.hstack([self.weights, ones])
        for part in slices(chosen, BATCH_CHARS):
            for start in range(part.start, part.stop, BATCH_ROWS):
                rows = slice(start, min(start + BATCH_ROWS, part.stop))
                value = presence(chosen[rows]).astype(np.float32) @ weights
                value = value[:, :-1] / np.sqrt(value[:, -1:])
                value = np.exp(SHARPNESS * (value - value.max(1, keepdims=True)))
                value /= value.sum(1, keepdims=True)
                for i, best, p in zip(known[rows], value.argmax(1), value.max(1)):
                    found[i], score[i] = self.languages[best], min(1.0, float(p))
        return found, score


def fit(texts: Sequence[str], langs: Sequence[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    Every text is described by its kernel values to evenly chosen landmark
    texts, whitened by the landmarks' own kernel matrix.  The prediction
    K(text, landmarks) · W is a product of the text's n-gram row with the
    landmarks' rows and W; the latter two are multiplied once, here.
    """
    names = sorted(set(langs))
    rows = presence(texts)
    unit = lambda part: part / np.sqrt(part.sum(1, keepdims=True, dtype=np.float32))
    marks = unit(rows[np.unique(np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int))])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    white = vectors[:, good] / np.sqrt(values[good])
    kernel = np.vstack([unit(rows[i:i + BATCH_ROWS]) @ marks.T for i in range(0, len(rows), BATCH_ROWS)])
    features = kernel.astype(np.float64) @ white
    target = np.where(np.array(langs)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    share = (target > 0).mean(0)
    weight = (1 / share)[[names.index(x) for x in langs]][:, None]
    left = features.T @ (features * weight) + RIDGE * len(rows) * np.eye(features.shape[1])
    solved = np.linalg.solve(left, features.T @ (target * weight))
    return LanguageModel(names, (marks.T @ (white @ solved)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """A model from ``labelled`` (doc_id, text, lang): at most ``per_language`` texts of each language.

    The sample is the rows with the smallest hash of their id, so that it is
    the same on every run.  Rows without language or without a letter don't
    count.  Without any labelled text every prediction is ``und``.
    """
    usable = labelled.filter("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    sample = usable.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("n", "lang").toPandas()
    sample = sample[[bool(LETTER.search(t)) for t in sample["text"]]]
    if sample.empty:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, 1), np.float32))
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score of every whole text; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        langs, score = shared.value.predict([t if isinstance(t, str) else None for t in text])
        return pd.DataFrame({"lang_pred": langs, "score": score})

    # As a deterministic function it would run twice for a caller who filters by its result.
    found = docs.withColumn("__found", predicted.asNondeterministic()("text"))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
