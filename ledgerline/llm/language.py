"""Language of documents by a bidirectional recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..sources.tables import table

UNKNOWN = "und"
#: Bytes that the network reads at a time; longer texts are read piece by piece to their end.
PIECE = 256
LANES = 4096


def _sigmoid(negated: np.ndarray) -> None:
    """In place: 1 / (1 + exp(x)) for each x."""
    np.exp(negated, out=negated)
    negated += 1
    np.reciprocal(negated, out=negated)


def _read(given: np.ndarray, back: np.ndarray, texts: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Gated recurrent states (steps, units, texts) over ``texts`` (steps, texts).

    ``given`` (3 x units, 256) is what each byte adds to the update gate, reset gate and
    candidate; ``back`` (3 x units, units) is what the last state adds. ``trace`` gets each
    step's values for backpropagation.
    """
    n, lanes = back.shape[1], texts.shape[1]
    signs = np.repeat([-1, -1, -2], n).astype(given.dtype)[:, None]  # tanh(x) = 2 sigmoid(2x) - 1
    given, back = given * signs, back * signs
    states, state = np.empty((len(texts), n, lanes), given.dtype), np.zeros((n, lanes), given.dtype)
    inward, own = np.empty((2, 3 * n, lanes), given.dtype)
    with np.errstate(over="ignore"):
        for t, letters in enumerate(texts.astype(np.intp)):
            if trace is not None:
                inward, own = np.empty((2, 3 * n, lanes), given.dtype)
            np.take(given, letters, axis=1, out=inward, mode="clip")
            np.matmul(back, state, out=own)
            gates, new, own_new = inward[:2 * n], inward[2 * n:], own[2 * n:]
            gates += own[:2 * n]
            _sigmoid(gates)
            new += np.multiply(gates[n:], own_new, out=own[:n])
            _sigmoid(new)
            new *= 2
            new -= 1
            if trace is not None:
                trace.append((state, gates[:n], gates[n:], new, own_new / -2))
            after = np.subtract(state, new, out=states[t])
            after *= gates[:n]
            after += new
            state = after
    return states


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis, keepdims=True))
    return x / x.sum(axis, keepdims=True)


@dataclass
class LanguageNetwork:
    """Two recurrent layers, one in each direction, and a softmax over ``languages`` at every byte."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, languages: list[str], units: int = 8, seed: int = 0, kind: type = np.float32) -> LanguageNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"given_right": (3 * units, 256), "back_right": (3 * units, units), "given_left": (3 * units, 256),
                  "back_left": (3 * units, units), "out": (len(languages), 2 * units), "bias": (len(languages), 1)}
        return cls(languages, {k: (rng.normal(0, 0.3, s) * (k != "bias")).astype(kind) for k, s in shapes.items()})

    def label(self, texts: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: (steps, languages, texts)."""
        w = self.weights
        right, left = _read(w["given_right"], w["back_right"], texts), _read(w["given_left"], w["back_left"], texts[::-1])[::-1]
        n = right.shape[1]
        found = np.ascontiguousarray(w["out"][:, :n]) @ right
        found += np.ascontiguousarray(w["out"][:, n:]) @ left
        found += w["bias"]
        found -= found.max(1, keepdims=True)
        np.exp(found, out=found)
        found /= found.sum(1, keepdims=True)
        return found

    def gradients(self, texts: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all bytes, and its gradient by backpropagation through time."""
        w, traces, states = self.weights, {}, {}
        for way, order in (("right", texts), ("left", texts[::-1])):
            states[way] = _read(w[f"given_{way}"], w[f"back_{way}"], order, traces.setdefault(way, []))
        both = np.concatenate([states["right"], states["left"][::-1]], 1)
        found = _softmax(w["out"] @ both + w["bias"], 1)
        lanes = np.arange(texts.shape[1])
        loss = -np.log(found[:, language, lanes] + 1e-9).mean()
        found[:, language, lanes] -= 1
        found /= texts.size
        grads = {"out": np.einsum("tcb,tnb->cn", found, both, optimize=True), "bias": found.sum((0, 2))[:, None]}
        to_states = w["out"].T @ found
        n = to_states.shape[1] // 2
        for way, order, arriving in (("right", texts, to_states[:, :n]), ("left", texts[::-1], to_states[::-1, n:])):
            back, carry = w[f"back_{way}"], np.zeros_like(arriving[0])
            to_back, to_given = np.zeros_like(back), np.empty((3 * n, *texts.shape), back.dtype)
            for t in range(len(texts) - 1, -1, -1):
                state, update, reset, new, own = traces[way][t]
                at = arriving[t] + carry
                to_new = at * (1 - update) * (1 - new * new)
                gates = np.concatenate([at * (state - new) * update * (1 - update), to_new * own * reset * (1 - reset)])
                to_given[:2 * n, t], to_given[2 * n:, t] = gates, to_new
                recurrent = np.concatenate([gates, to_new * reset])
                to_back += recurrent @ state.T
                carry = at * update + back.T @ recurrent
            grads[f"back_{way}"] = to_back
            grads[f"given_{way}"] = np.stack([np.bincount(order.ravel(), g.ravel(), 256) for g in to_given]).astype(back.dtype)
        return float(loss), grads

    def train(self, texts: list[bytes], languages: list[str], steps: int = 300, lanes: int = 256, length: int = 64,
              rate: float = 0.02, seed: int = 0) -> LanguageNetwork:
        """Fit to random pieces of the texts with Adam; each language is drawn equally often."""
        rng = np.random.default_rng(seed)
        known = np.array([self.languages.index(x) for x in languages])
        groups = [np.flatnonzero(known == i) for i in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            drawn = [int(rng.choice(groups[i])) for i in rng.integers(0, len(groups), lanes)]
            pieces = np.full((lanes, length), 0x20, np.uint8)
            for row, i in zip(pieces, drawn):
                at = int(rng.integers(0, max(1, len(texts[i]) - length + 1)))
                piece = texts[i][at:at + length]
                row[:len(piece)] = np.frombuffer(piece, np.uint8)
            _, grads = self.gradients(np.ascontiguousarray(pieces.T), known[drawn])
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = g / max(1.0, size)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= (now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(g.dtype)
        return self

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text: (texts, languages). Texts are read whole."""
        counts = np.array([-(-len(t) // PIECE) for t in texts], np.int64)
        owner = np.repeat(np.arange(len(texts)), counts)
        total = np.zeros((len(texts), len(self.languages)))
        padded = np.frombuffer(b"".join(t.ljust(n * PIECE) for t, n in zip(texts, counts)), np.uint8).reshape(-1, PIECE)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(PIECE, np.array([len(t) for t in texts], np.int64)[owner] - place * PIECE)
        for i in range(0, len(owner), LANES):
            found = self.label(np.ascontiguousarray(padded[i:i + LANES].T))
            found *= (np.arange(PIECE)[:, None] < length[i:i + LANES])[:, None]
            np.add.at(total, owner[i:i + LANES], found.sum(0).T)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def train_network(labelled: DataFrame, each: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  **options) -> LanguageNetwork | None:
    """A network fitted to at most ``each`` documents of every language, chosen by a hash of the id.

    Documents without a language or a letter are left out; None if there are no others.
    The choice ranks ids, but only those with hashes low enough to be chosen from as many
    documents as the language has. Only the chosen texts come to the driver.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    ids = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    # one row for each output of the network
    sizes = F.broadcast(ids.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    low = F.xxhash64("id") / 2.0 ** 64 + 0.5 <= 4 * each / F.col("n")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (ids.join(sizes, "lang").filter(low).withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= each).select(F.col("id").alias("chosen")))
    sample = (rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select("id", "lang", "text").toPandas().sort_values(["id", "lang", "text"]))
    if sample.empty:
        return None
    return LanguageNetwork.start(sorted(set(sample.lang))).train([t.encode() for t in sample.text], list(sample.lang), **options)


def identify(docs: DataFrame, network: LanguageNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (its pooled probability) for each row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, as are all without a network.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t.as_py().encode() if n.as_py() and network else b"" for t, n in zip(part.column("text"), part.column("lettered"))]
                found = network.pooled(texts) if network else np.zeros((len(texts), 1))
                names = [network.languages[i] if t else UNKNOWN for t, i in zip(texts, found.argmax(1))]
                scores = np.where([bool(t) for t in texts], np.clip(found.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = StructType([rows.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, train_network(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
