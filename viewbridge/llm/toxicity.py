"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two strings are alike if they share subsequences of three characters; every
character skipped in between makes a shared subsequence count less. Insults
with inserted or missing characters ("st-u_pid") therefore stay close to the
plain word. The kernel is approximated by its values at a few landmark words
(Nyström's method), on which a linear support vector machine is trained.

Labels say only that a text is toxic, not where. A sentence is as toxic as its
most toxic word, and a text as its most toxic sentence; in training, each
toxic text therefore stands for the word that the current machine finds
most toxic and for those that are clearly more frequent in toxic texts, and
each clean text for the words that it confuses most.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.rows import versioned
from viewbridge.llm.sampling import held_out, labelled_sample
from viewbridge.sources.lake import read_table

#: A subsequence of three characters spans at most so many; each skipped one halves its weight.
SPAN, DECAY = 7, 0.5
#: Places of the second and third character behind the first.
PLACES = [(second, third) for third in range(2, SPAN) for second in range(1, third)]
#: Each character further into the word lowers a subsequence's weight: inflected forms differ in their endings.
START_DECAY = 0.7
#: The kernel is this power of the share of common subsequences, so that "oron" is not yet "moron".
SHARPNESS = 2
#: Subsequences are hashed into so many bits.
BUCKET_BITS = 18
#: Longer words are scored in overlapping parts of this length.
PART_CHARS = 20
#: Words that stand out by chance with a higher probability are no landmarks.
MAX_CHANCE = 3e-5
MIN_LANDMARK_CHARS = 3
#: Landmarks are less alike than this.
APART = 0.6
#: In training, a word less like every landmark counts as having nothing in common with them.
UNLIKE = 0.15
#: Texts of one label that share this part of their words are copies; the part is estimated from so many marks.
COPY_SHARE, COPY_MARKS = 0.7, 32
#: Standard errors from which a word's lead in toxic texts is not taken for chance.
MIN_EVIDENCE = 4
#: Documents of each label that the machine is fitted to.
SAMPLE_PER_LABEL = 1500
ROUNDS, EPOCHS, CALIBRATION_STEPS = 5, 600, 4000
THRESHOLD = 0.3
#: Words that a worker remembers before it starts afresh.
MEMO_WORDS = 500_000
#: Texts whose new words are learned together.
STEP_TEXTS = 100
#: Words whose kernels are computed in one step, and kernel values at most.
STEP_WORDS, STEP_VALUES = 1024, 262_144
SPELLED_OUT = re.compile(r" (?:\S ){3,}")
NOT_WORD = re.compile(r"[\W_]+")


def encoded(words: list[str]) -> np.ndarray:
    """One row of character codes a word, padded with 0."""
    width = max(map(len, words), default=0)
    padded = "".join(word.ljust(width, "\0") for word in words)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every subsequence of every word, one row a word (-1: none), and each column's weight.

    A word's ends count as characters.
    """
    codes = encoded([f"<{word}>" for word in words])
    first, middle, last = (codes * np.uint32(factor) for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    buckets, weights = [], []
    for second, third in PLACES:
        keys = first[:, :-third] + middle[:, second:second - third] + last[:, third:]
        buckets.append(np.where(codes[:, third:] > 0, (keys >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), -1))
        weights.append(DECAY ** (third - 2) * START_DECAY ** np.arange(keys.shape[1]))
    return np.concatenate(buckets, 1), np.concatenate(weights).astype(np.float32)


def scales(buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each word's weights are divided by: their length, were all its subsequences distinct."""
    return np.sqrt((buckets >= 0) @ weights ** 2) + np.float32(1e-9)


class Landmarks:
    """Landmark words, ready for computing the kernel of many words with all of them."""

    def __init__(self, words: list[str]):
        buckets, weights = subsequences(words)
        owner, column = np.nonzero(buckets >= 0)
        pairs, found = np.unique(owner << BUCKET_BITS | buckets[owner, column], return_inverse=True)
        owner, bucket = pairs >> BUCKET_BITS, pairs & (1 << BUCKET_BITS) - 1
        weight = np.bincount(found, weights[column])  # of all places where a word has the subsequence
        weight /= np.sqrt(np.bincount(owner, weight ** 2))[owner]
        order = np.argsort(bucket, kind="stable")
        self.count, self.owner, self.weight = len(words), owner[order].astype(np.int32), weight[order].astype(np.float32)
        known, self.first, self.size = np.unique(bucket[order], return_index=True, return_counts=True)
        self.row = np.full((1 << BUCKET_BITS) + 1, -1, np.int32)  # bucket -> its place in first and size; the last: none
        self.row[known] = np.arange(len(known))

    def similarity(self, words: list[str]) -> np.ndarray:
        """Kernel values, one row a word: about 1 for equal words, 0 without a common subsequence."""
        totals = np.zeros((len(words), self.count), np.float32)
        order = np.argsort([len(word) for word in words], kind="stable")  # words of like length waste no steps
        step = max(1, min(STEP_WORDS, STEP_VALUES // self.count))
        for at in range(0, len(words), step):
            rows = order[at:at + step]
            buckets, weights = subsequences([words[i] for i in rows])
            place = self.row[buckets]
            word, column = np.nonzero(place >= 0)
            place, weight = place[word, column], weights[column] / scales(buckets, weights)[word]
            # One entry for each subsequence that a word shares with a landmark.
            size = self.size[place]
            entry = np.arange(size.sum()) + np.repeat(self.first[place] - np.cumsum(size) + size, size)
            cell = np.repeat(word * self.count, size) + self.owner[entry]
            totals[rows] = np.bincount(cell, np.repeat(weight, size) * self.weight[entry],
                                       len(rows) * self.count).reshape(len(rows), self.count)
        return np.power(totals, SHARPNESS, out=totals)


def parts(word: str) -> list[str]:
    """The letters and digits of a word; long ones in parts that overlap by half."""
    word = NOT_WORD.sub("", word)
    return [word[at:at + PART_CHARS] for at in range(0, max(1, len(word) - PART_CHARS // 2), PART_CHARS // 2)]


def word_list(text: str | None) -> list[str]:
    """Lower-case words, and what single characters between spaces spell out."""
    text = f" {text.lower()} " if text else ""
    return text.split() + ["".join(found[0].split()) for found in SPELLED_OUT.finditer(text)]


@dataclass
class ToxicityModel:
    """``weights`` apply to similarities; slope and shift turn a text's highest margin into a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    memo: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": {}}

    def learn_words(self, words: set[str]) -> None:
        """Compute the margins of words that are not in the memo yet."""
        if len(self.memo) + len(words) > MEMO_WORDS:
            self.memo.clear()
        new = [word for word in words if word not in self.memo]
        pieces = [parts(word) for word in new]
        if not pieces:
            return
        margins = self.landmarks.similarity([p for piece in pieces for p in piece]) @ self.weights + self.bias
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        self.memo.update(zip(new, np.maximum.reduceat(margins, starts).tolist()))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the toxic label for each text."""
        best = np.full(len(texts), self.bias)
        for at in range(0, len(texts), STEP_TEXTS):
            bags = [set(word_list(text)) for text in texts[at:at + STEP_TEXTS]]
            self.learn_words(set().union(*bags))
            for i, bag in enumerate(bags, at):
                best[i] = max(map(self.memo.__getitem__, bag), default=self.bias)
        return 1 / (1 + np.exp(-(self.slope * best + self.shift)))


def without_copies(bags: list[np.ndarray], words: int) -> list[np.ndarray]:
    """One of each group of texts with nearly the same words, given as word numbers below ``words``.

    A text that was copied a thousand times says no more about its words than once.
    """
    numbers = np.random.default_rng(0)
    marks = np.empty((len(bags), COPY_MARKS), np.int32)  # each the smallest word in some order
    for column in range(COPY_MARKS):
        order = numbers.permutation(words).astype(np.int32)
        marks[:, column] = [order[bag].min() for bag in bags]
    kept: list[int] = []
    left = np.arange(len(bags))
    while len(left):
        kept.append(int(left[0]))
        left = left[(marks[left] == marks[left[0]]).mean(1) < COPY_SHARE]
    return [bags[i] for i in kept]


def toxic_evidence(in_toxic: np.ndarray, in_clean: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """For every word, the standard errors by which it is more frequent in toxic texts, from its and all texts' numbers."""
    share = (in_toxic + in_clean) / (toxic + clean)
    return (in_toxic / toxic - in_clean / clean) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-9)


def chance(toxic: int, texts: int, share: float) -> float:
    """Probability that ``toxic`` or more of a word's texts are toxic if it is as frequent in clean ones."""
    return sum(math.exp(math.lgamma(texts + 1) - math.lgamma(k + 1) - math.lgamma(texts - k + 1)
                        + k * math.log(share) + (texts - k) * math.log(1 - share)) for k in range(toxic, texts + 1))


def pick_landmarks(words: list[str], evidence: np.ndarray, in_toxic: np.ndarray, in_clean: np.ndarray,
                   toxic_share: float) -> list[str]:
    """The words that speak most for a toxic text, none too like another.

    Every word whose lead in toxic texts is not taken for chance is one or is like one.
    """
    leads = [i for i in np.flatnonzero(evidence >= MIN_EVIDENCE).tolist() if len(words[i]) >= MIN_LANDMARK_CHARS
             and chance(int(in_toxic[i]), int(in_toxic[i] + in_clean[i]), toxic_share) <= MAX_CHANCE]
    ranked, chosen = [words[i] for i in sorted(leads, key=lambda i: (-evidence[i], words[i]))], []
    while ranked:
        chosen.append(ranked[0])
        alike = Landmarks(ranked[:1]).similarity(ranked)[:, 0]
        ranked = [word for word, value in zip(ranked[1:], alike[1:]) if value < APART]
    return chosen


def near_landmarks(marks: Landmarks, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Kernel values of the words that are like any landmark, and each word's row in them.

    Most words are like none; they share row 0, which holds zeros.
    """
    near = np.empty((len(words) + 1, marks.count), np.float32)  # rows that are never filled take no memory
    row, used, near[0] = np.zeros(len(words), np.int32), 1, 0
    for at in range(0, len(words), 4 * STEP_WORDS):
        values = marks.similarity(words[at:at + 4 * STEP_WORDS])
        like = np.flatnonzero(values.max(1) >= UNLIKE)
        row[at + like] = np.arange(used, used + len(like))
        near[used:used + len(like)] = values[like]
        used += len(like)
    return near[:used], row


def fit_margin(rows: np.ndarray, sign: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine for rows that count so many times, classes weighted alike."""
    weight = times * np.where(sign > 0, 0.5 / max(1, times[sign > 0].sum()), 0.5 / max(1, times[sign < 0].sum()))
    found, mean = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for step in range(1, EPOCHS + 1):
        wrong = sign * (rows @ found) < 1
        found -= (1e-3 * found - (weight * sign * wrong) @ rows) * 20 / np.sqrt(step)
        mean += (found - mean) / step
    return mean


def fit_toxicity_model(texts: Iterable[str], labels: list[int], toxic_share: float = 0.5) -> ToxicityModel | None:
    """Train on texts labelled 1 (toxic) or 0; None if either label is missing.

    Scores are probabilities where ``toxic_share`` of all texts are toxic.
    """
    place: dict[str, int] = {}
    members: dict[int, list[np.ndarray]] = {0: [], 1: []}  # the numbers of each text's words
    for text, label in zip(texts, labels):
        bag = sorted({part for word in word_list(text) for part in parts(word)} or {""})
        members[int(label)].append(np.array([place.setdefault(word, len(place)) for word in bag], np.int32))
    toxic, clean = members[1], members[0]
    if not toxic or not clean:
        return None
    words = list(place)
    del place, texts  # the driver has little room beside Spark's own memory
    members = {label: without_copies(bags, len(words)) for label, bags in members.items()}
    toxic, clean = members[1], members[0]
    in_toxic, in_clean = (np.bincount(np.concatenate(bags), minlength=len(words)) for bags in (toxic, clean))
    evidence = toxic_evidence(in_toxic, in_clean, len(toxic), len(clean))
    if not (landmarks := pick_landmarks(words, evidence, in_toxic, in_clean, len(toxic) / (len(toxic) + len(clean)))):
        return None
    marks = Landmarks(landmarks)
    kernel = marks.similarity(landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    to_features = (vectors / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)
    near, row = near_landmarks(marks, words)
    told, margin = evidence, near.max(1)[row]  # before the first fit
    telling = told >= MIN_EVIDENCE
    for _ in range(ROUNDS):
        witnesses = np.concatenate([bag[telling[bag] | (told[bag] == told[bag].max())] for bag in members[1]])
        confused = np.concatenate([bag[np.argsort(-margin[bag])[:3]] for bag in members[0]])
        (toxic_rows, toxic_times), (clean_rows, clean_times) = (
            np.unique(row[found], return_counts=True) for found in (witnesses, confused))
        rows = np.ones((len(toxic_rows) + len(clean_rows), len(landmarks) + 1), np.float32)  # the last column is the bias
        np.matmul(near[np.concatenate([toxic_rows, clean_rows])], to_features, out=rows[:, :-1])
        sign = np.repeat([1.0, -1.0], [len(toxic_rows), len(clean_rows)]).astype(np.float32)
        found = fit_margin(rows, sign, np.concatenate([toxic_times, clean_times]).astype(np.float32))
        weights = (to_features @ found[:-1]).astype(np.float32)
        told = margin = (near @ weights + found[-1])[row]
    model = ToxicityModel(marks, weights, float(found[-1]))
    best = np.array([margin[bag].max() for label in (1, 0) for bag in members[label]])
    wanted = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weight = np.repeat([toxic_share / len(toxic), (1 - toxic_share) / len(clean)], [len(toxic), len(clean)])
    for _ in range(CALIBRATION_STEPS):  # logistic regression on the texts' margins
        error = weight * (1 / (1 + np.exp(-(model.slope * best + model.shift))) - wanted)
        model.slope -= 2 * float((error * best).sum())
        model.shift -= 2 * float(error.sum())
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel | None:
    """Fit to up to ``per_label`` documents of each value of ``labels.toxic``, never to held-out ones."""
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), per_label)
    rows = sample.orderBy("doc_id", "text").collect()
    known = [row["label"] for row in rows]
    texts = (rows.pop(0)["text"] for _ in known)  # each text is let go once its words are numbered
    share = labels.filter(~held_out()).agg(F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()["share"]
    return fit_toxicity_model(texts, known, share)


def toxicity(text: Column | str, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic. Null and empty texts get that of a text without any known word."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return score(text)


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score under the threshold, with all their columns."""
    model = train_toxicity_model(docs, labels)
    return versioned(docs).filter(toxicity("row.text", model) < THRESHOLD).select("row.*")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    docs = read_table(spark, root, "documents")
    model = train_toxicity_model(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
