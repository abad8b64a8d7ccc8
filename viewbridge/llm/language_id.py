"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its character n-grams, which are
hashed into a fixed number of buckets; a linear layer and a softmax turn the
average into one probability per language. Both are trained by stochastic
gradient descent in numpy on a bounded sample. A calibration part of the
sample sets the softmax's temperature and the score below which a prediction
should be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.sampling import held_out, labelled_sample
from viewbridge.sources.lake import read_table

NGRAMS = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16
#: Documents of each language that the model is fitted to.
SAMPLE_PER_LANGUAGE = 600
EPOCHS, RATE = 8, 2.0
#: Accepted predictions of the calibration part are right at least this often.
ACCEPTED_PRECISION = 0.99
#: Characters whose n-grams are looked up in one step.
STEP_CHARS = 1 << 18
UNDETERMINED = "und"


def ngram_buckets(codes: np.ndarray) -> np.ndarray:
    """Row i: the bucket of each n-gram that starts at character i, for all sizes; the end is padded with 0."""
    codes = np.concatenate([codes, np.zeros(max(NGRAMS), codes.dtype)]).astype(np.uint64)
    length, hashes, found = len(codes) - max(NGRAMS), codes[:len(codes) - max(NGRAMS)], []
    for extra in range(1, max(NGRAMS)):
        hashes = hashes * np.uint64(0x100000001B3) + codes[extra:extra + length] + np.uint64(extra)
        if extra + 1 in NGRAMS:
            found.append((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
    return np.stack(found, 1).astype(np.int64)


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # bucket -> what its embedding adds to each language's score
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        codes, total = characters(text), np.zeros(len(self.languages))
        for at in range(0, len(codes), STEP_CHARS):
            # n-grams may reach over the step's end
            buckets = ngram_buckets(codes[at:at + STEP_CHARS + max(NGRAMS)])[:STEP_CHARS]
            total += self.table.take(buckets.ravel(), 0).sum(0, dtype=np.float64)
        return total / (len(NGRAMS) * max(1, len(codes))) + self.bias

    def probabilities(self, text: str) -> np.ndarray:
        scaled = self.logits(text) / self.temperature
        odds = np.exp(scaled - scaled.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability and whether to accept it; ``und``, 0 and false for texts without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0, False
        odds = self.probabilities(text)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool(odds[best] >= self.accept_from)


def fit_language_model(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on three quarters of the texts and calibrate on the rest."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(names))), np.zeros(len(names))
    wanted = np.array([names.index(language) for language in languages], int)
    order = rng.permutation(len(texts))
    training, calibration = order[len(order) // 4:], order[:len(order) // 4]
    shares = {}
    for i in training:
        buckets, counts = np.unique(ngram_buckets(characters(texts[i])), return_counts=True)
        shares[i] = buckets, counts / max(1, counts.sum())
    for epoch in range(EPOCHS):
        for i in rng.permutation(training):
            buckets, share = shares[i]
            mean = share @ embeddings[buckets]
            scores = mean @ weights + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[wanted[i]] -= 1
            rate = RATE * (1 - epoch / EPOCHS)
            embeddings[buckets] -= rate * np.outer(share, weights @ error)
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
    model = LanguageModel(names, (embeddings @ weights).astype(np.float32), bias)
    if len(calibration):
        calibrate(model, [texts[i] for i in calibration], wanted[calibration])
    return model


def calibrate(model: LanguageModel, texts: list[str], wanted: np.ndarray) -> None:
    """Set the temperature with the best likelihood, and the lowest score from which predictions are precise."""
    logits = np.array([model.logits(text) for text in texts])

    def odds(temperature: float) -> np.ndarray:
        powers = np.exp((logits - logits.max(1, keepdims=True)) / temperature)
        return powers / powers.sum(1, keepdims=True)

    rows = np.arange(len(texts))
    model.temperature = min(np.geomspace(0.05, 5, 40), key=lambda t: -np.log(odds(t)[rows, wanted] + 1e-12).sum())
    found = odds(model.temperature)
    score, right = found.max(1), found.argmax(1) == wanted
    order = np.argsort(-score)
    precise = np.flatnonzero(np.cumsum(right[order]) >= ACCEPTED_PRECISION * np.arange(1, len(order) + 1))
    model.accept_from = float(score[order][precise[-1]]) if len(precise) else 1.0


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit to up to ``per_language`` documents of each language in ``lang``, never to held-out ones."""
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    rows = sample.orderBy("doc_id", "text").collect()
    return fit_language_model([row["text"] for row in rows], [row["label"] for row in rows])


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of lang_pred, score and accepted for a text column."""
    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = zip(*map(model.predict, texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(found, (pa.string(), pa.float64(), pa.bool_()))],
            ["lang_pred", "score", "accepted"])

    return predict(text)


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with a calibrated score and whether to accept it."""
    docs = read_table(spark, root, "documents")
    model = train_language_model(docs)
    return (docs.select("doc_id", held_out().alias("held_out"), predicted_language("text", model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
