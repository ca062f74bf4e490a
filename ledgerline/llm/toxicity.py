"""Toxicity of documents by gradient-boosted trees over dense features of their words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..sources.tables import table
from .words import ALPHANUMERIC, Words, slices

#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted ustedes vosotros".split()
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457", "oieast")
NEAR = 4


def _byte_set(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


CAPITALS, LETTERS = _byte_set(bytes(range(65, 91))), _byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
CALLS, OTHER_MARKS, MASKS, DIGITS = _byte_set(b"!?"), _byte_set(b".,;:\"'()-"), _byte_set(b"*@#$%&"), _byte_set(b"0123456789")
PLAIN = np.arange(256, dtype=np.uint8)
for _a, _b in DISGUISES.items():
    PLAIN[_a] = _b


@dataclass
class Lexicon:
    """Words that mark toxic texts, as sorted hashes with weights, and those of the second person."""

    hashes: np.ndarray
    weights: np.ndarray
    persons: np.ndarray

    @classmethod
    def learn(cls, texts: list[str], toxic: np.ndarray, most: int = 300, least: int = 4) -> Lexicon:
        """The ``most`` words that are most typical of toxic texts, by log-odds, if at least ``least`` have them."""
        counts = [Counter(), Counter()]
        for i in range(0, len(texts), 500):
            words = Words(pa.array(texts[i:i + 500]), ALPHANUMERIC, lower=True)
            hashes, text = words.hashes(), words.text
            pairs = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1)
            for label in (0, 1):
                own = toxic[i:i + 500][pairs[0].astype(np.int64)] == label
                values, n = np.unique(pairs[1][own], return_counts=True)
                counts[label].update(dict(zip(values.tolist(), n.tolist())))
        size = [max(1, int((toxic == label).sum())) for label in (0, 1)]
        odds = {h: math.log((n + 0.5) / size[1]) - math.log((counts[0][h] + 0.5) / size[0]) for h, n in counts[1].items() if n >= least}
        best = sorted(sorted(odds, key=lambda h: (-odds[h] * math.sqrt(counts[1][h]), h))[:most])
        best = [h for h in best if odds[h] > 1.5]
        persons = Words(pa.array(SECOND_PERSON), ALPHANUMERIC).hashes()
        return cls(np.array(best, np.uint64), np.array([odds[h] for h in best]), np.sort(persons))

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.weights[at], 0.0)


FEATURES = ["strong_share", "mild_share", "weight_share", "strong_count", "near_second_person", "second_person_share", "capital_share",
            "call_marks", "other_marks", "masked_share", "digit_word_share", "disguised", "log_words"]


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """A row of ``FEATURES`` for each text. All are rates but for a count and the length; an empty text has zeros."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    n, text, hashes, total = len(texts), words.text, words.hashes(), np.maximum(words.counts(), 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, n)

    def bytes_in(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[words.raw])])[words.offsets])

    weight = lexicon.weigh(hashes)
    digits = np.concatenate([[0], np.cumsum(DIGITS[words.data])])
    mixed = digits[words.end] - digits[words.start]
    mixed = (mixed > 0) & (mixed < words.end - words.start)
    disguised = np.zeros(len(hashes))
    if mixed.any():
        disguised = np.where(mixed & (weight == 0), lexicon.weigh(words.hashes(spelling=PLAIN)), 0.0)
    weight = weight + disguised
    strong = weight > 3
    person = np.isin(hashes, lexicon.persons)
    reach = np.concatenate([[0], np.cumsum(person)])
    place = np.arange(len(hashes))
    low, high = np.maximum(place - NEAR, words.first[text]), np.minimum(place + NEAR + 1, words.first[text + 1])
    addressed = (weight > 0) & (reach[high] > reach[low])
    size = np.maximum(np.diff(words.offsets), 1)
    return np.column_stack([
        per_text(strong) / total, per_text((weight > 0) & ~strong) / total, per_text(weight) / total, np.minimum(per_text(strong), 50),
        per_text(addressed) / total, per_text(person) / total, bytes_in(CAPITALS) / np.maximum(bytes_in(LETTERS), 1), bytes_in(CALLS) / total,
        bytes_in(OTHER_MARKS) / total, bytes_in(MASKS) / size, per_text(mixed) / total, per_text(disguised > 0) / total, np.log1p(words.counts())])


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays: split feature and threshold of each inner node, value of each leaf."""

    split: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 64, least: float = 3.0) -> BoostedTrees:
        """Fit to log loss with Newton steps; splits are chosen from histograms of ``bins`` quantiles."""
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
        binned = np.column_stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)])  # x <= cuts[b] for bin b
        share = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
        base = float(np.log(share / (1 - share)))
        inner, total = 2 ** depth - 1, np.full(len(rows), base)
        split, threshold, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, curve, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), int)
            for level in range(depth):
                first, width = 2 ** level - 1, 2 ** level
                best = np.zeros(width)
                for f in range(rows.shape[1]):
                    key = (node - first) * bins + binned[:, f]
                    g, h = (np.bincount(key, v, width * bins).reshape(width, bins).cumsum(1) for v in (slope, curve))
                    left, right = g[:, :-1] ** 2 / (h[:, :-1] + 1), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)
                    gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain[(h[:, :-1] < least / 4) | (h[:, -1:] - h[:, :-1] < least / 4)] = 0
                    gain[:, len(cuts[f]):] = 0
                    at = gain.argmax(1)
                    for k in np.flatnonzero(gain[np.arange(width), at] > best + 1e-9):
                        best[k], split[tree, first + k], threshold[tree, first + k] = gain[k, at[k]], f, cuts[f][at[k]]
                node = cls._down(rows, node, split[tree], threshold[tree])
            g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
            leaf[tree] = rate * g / (h + 1)
            total += leaf[tree][node - inner]
        return cls(split, threshold, leaf, base)

    @staticmethod
    def _down(rows: np.ndarray, node: np.ndarray, split: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (rows[np.arange(len(rows)), split[node]] > threshold[node])

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for split, threshold, leaf in zip(self.split, self.threshold, self.leaf):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < len(split):
                node = self._down(rows, node, split, threshold)
            total += leaf[node - len(split)]
        return total


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve nearest to the labels, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for i in np.argsort(values, kind="stable"):
        blocks.append([values[i], labels[i], 1])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [(blocks[-1][0] * blocks[-1][2] + last[0] * last[2]) / (blocks[-1][2] + last[2]), blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return np.array([b[0] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1; without labels to learn from every score is ``default``."""

    lexicon: Lexicon | None = None
    trees: BoostedTrees | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None
    default: float = 0.0

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
        """Lexicon and trees learn from three quarters of the texts, calibration from the rest."""
        if len(set(toxic.tolist())) < 2:
            return cls(default=float(toxic.mean()) if len(toxic) else 0.0)
        held = np.arange(len(texts)) % 4 == 3
        if min(toxic[held].sum(), (~held & (toxic > 0)).sum()) < 1:
            held = np.zeros(len(texts), bool)
        lexicon = Lexicon.learn([t for t, h in zip(texts, held) if not h], toxic[~held])
        rows = np.concatenate([features(pa.array(texts[i:i + 200], pa.string()), lexicon) for i in range(0, len(texts), 200)])
        trees = BoostedTrees.fit(rows[~held], toxic[~held])
        check = held if held.any() else ~held
        return cls(lexicon, trees, isotonic(trees.margin(rows[check]), toxic[check]))

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.trees is None:
            return np.full(len(texts), self.default)
        return np.clip(np.interp(self.trees.margin(features(texts, self.lexicon)), *self.curve), 0, 1)


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model fitted to at most ``most`` labelled documents, chosen by a hash of the id.

    Labels are ranked first, so only the chosen texts are read out to the driver.
    Missing labels and ids are left out; a null text counts as empty.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("chosen"), F.col(label_col).cast("int").alias("toxic"))
              .distinct().orderBy(F.xxhash64("chosen"), "chosen", "toxic").limit(most))
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
              .join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select(F.xxhash64("id").alias("turn"), "id", "toxic", "text").toPandas())
    sample = sample.sort_values(["turn", "id", "toxic", "text"])
    return ToxicityModel.fit(list(sample.text), sample.toxic.to_numpy(int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with each text's score from 0 to 1 in column ``name``, which is replaced if it is there."""
    rows = docs.drop(name)
    at, kinds = rows.columns.index(text_col), StructType([*rows.schema.fields, StructField(name, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(at)), pa.float64())], [*batch.schema.names, name])

    return rows.mapInArrow(run, kinds)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of the corpus: learns from labels of documents whose crc32 isn't 1 modulo 3, so others can test it."""
    return train_toxicity(docs, labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document and whether it reaches ``threshold``; ``held_out`` marks those not learned from."""
    docs = table(spark, sf_dir, "documents")
    found = score_toxicity(docs.select("doc_id", "text"), learn_from_labels(docs, table(spark, sf_dir, "labels")), name="score")
    return found.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
