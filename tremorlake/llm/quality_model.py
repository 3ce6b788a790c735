"""A quality classifier for texts: a factorisation machine over words and structure.

Inputs are hashed words, weighted by the logarithm of their count and scaled to length
one, and structure: shares of letters, digits, symbols and capitals, repetition, the
lengths of words and lines, and the size of the text, each cut into bins. Besides a weight
for every input, the machine has one for every pair, as the product of two short vectors
(Rendle, 2010). All pairs together cost no more than the inputs themselves, since
``sum over pairs of <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.tokenizer import Remembered

WORD_INPUTS, BINS, FACTORS = 1 << 12, 12, 8
#: Labelled documents that the machine learns from at most.
MAX_EXAMPLES = 10_000
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)

_word_input = Remembered(lambda w: zlib.crc32(w) % WORD_INPUTS)


def structure(raw: bytes, words: list[bytes]) -> np.ndarray:
    """Statistics of a text's form."""
    n, w = max(1, len(raw)), max(1, len(words))
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = (bytes_seen[s].sum() for s in (_UPPER, _LOWER, _DIGIT))
    beyond = bytes_seen[128:].sum()
    blank = bytes_seen[9:14].sum() + bytes_seen[32]
    again = sum(a == b for a, b in zip(words, words[1:]))
    return np.array([
        upper / max(1, upper + lower), digits / n, beyond / n, (n - upper - lower - digits - beyond - blank) / n,
        bytes_seen[124] / w, bytes_seen[33] / w, (bytes_seen[46] + bytes_seen[44]) / w, len(raw) / w,
        len(set(words)) / w, again / w, np.log1p(len(words)), np.log1p(bytes_seen[10]), bytes_seen[10] / w,
    ])


def inputs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A whole text's word inputs, their values, and its structure."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    counts = np.bincount(np.fromiter(map(_word_input.__getitem__, words), np.int64, len(words)), minlength=WORD_INPUTS)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at])
    return at, values / max(1e-9, np.sqrt((values**2).sum())), structure(raw, words)


@dataclass
class FactorisationMachine:
    """Weights of single inputs and vectors for their pairs; structure is binned at ``edges``."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def binned(self, stats: np.ndarray) -> np.ndarray:
        """The input that each statistic turns on."""
        bins = np.array([np.searchsorted(e, s, side="right") for e, s in zip(self.edges, stats)])
        return WORD_INPUTS + np.arange(len(stats)) * BINS + bins

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        at, x, stats = inputs(text)
        on = self.binned(stats)
        at, x = np.concatenate([at, on]), np.concatenate([x, np.full(len(on), STRUCTURE_VALUE)])
        vx = self.vectors[at] * x[:, None]
        logit = self.bias + self.weights[at] @ x + ((vx.sum(0) ** 2).sum() - (vx**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


#: What an input of structure counts beside words, whose squares sum to one.
STRUCTURE_VALUE = 0.5


def learn(examples: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, least_steps: int = 1000, batch: int = 128,
          rate: float = 0.05, decay: float = 1e-5, seed: int = 5) -> FactorisationMachine:
    """Fit the machine to ``inputs`` of texts with labels 0 and 1 by AdaGrad on the logistic loss.

    Few examples are gone through more often, until there were ``least_steps`` steps.
    """
    random = np.random.default_rng(seed)
    stats = np.array([e[2] for e in examples])
    edges = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    size = WORD_INPUTS + BINS * stats.shape[1]
    m = FactorisationMachine(edges, 0.0, np.zeros(size), random.normal(0, 0.02, (size, FACTORS)))
    rows = []
    for at, x, s in examples:
        on = m.binned(s)
        rows.append((np.concatenate([at, on]), np.concatenate([x, np.full(len(on), STRUCTURE_VALUE)])))
    seen_w, seen_v = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3)
    for _ in range(max(epochs, -(-least_steps * batch // len(rows)))):
        order = random.permutation(len(rows))
        for first in range(0, len(order), batch):
            some = order[first : first + batch]
            at = np.concatenate([rows[i][0] for i in some])
            x = np.concatenate([rows[i][1] for i in some])
            n = np.array([len(rows[i][0]) for i in some])
            begin = np.r_[0, np.cumsum(n)[:-1]]
            vx = m.vectors[at] * x[:, None]
            total = np.add.reduceat(vx, begin)
            logit = m.bias + np.add.reduceat(m.weights[at] * x, begin)
            logit += ((total**2).sum(1) - np.add.reduceat((vx**2).sum(1), begin)) / 2
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[some]
            m.bias -= rate * error.mean()
            each = np.repeat(error / len(some), n) * x
            change = np.bincount(at, each, size) + decay * m.weights
            seen_w += change**2
            m.weights -= rate * change / np.sqrt(seen_w)
            pull = each[:, None] * (np.repeat(total, n, axis=0) - vx)
            change = np.stack([np.bincount(at, pull[:, f], size) for f in range(FACTORS)], axis=1) + decay * m.vectors
            seen_v += change**2
            m.vectors -= rate * change / np.sqrt(seen_v)
    return m


def untaught() -> FactorisationMachine:
    """The machine before it has learned anything."""
    n = len(structure(b"", []))
    size = WORD_INPUTS + BINS * n
    return FactorisationMachine(np.zeros((n, BINS - 1)), 0.0, np.zeros(size), np.zeros((size, FACTORS)))


def fit(docs: DataFrame, labels: DataFrame, label_col: str, learnable: Column, id_col: str = "doc_id", text_col: str = "text",
        max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """Learn from the labelled documents that ``learnable`` admits, at most ``max_examples`` of them.

    Which ones is decided by a hash of the id, so it is the same every time. Texts are
    turned into inputs by the executors; only these come to the driver. Without any, every
    text is later scored 0.5.
    """
    some = (
        labels.where(learnable & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = [inputs(t) for t in b.column(2).to_pylist()]
            columns = [pa.array([m[k].tolist() for m in made], pa.list_(t)) for k, t in enumerate((pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *columns], ["id", "label", "at", "x", "stats"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(some), "id").select("id", "label", "text")
    kind = rows.schema["id"].dataType.simpleString()
    table = rows.mapInArrow(run, f"id {kind}, label int, at array<int>, x array<double>, stats array<double>").toArrow().sort_by("id")
    if not table.num_rows:
        return untaught()
    examples = [(np.array(a), np.array(x), np.array(s)) for a, x, s in zip(*(table[c].to_pylist() for c in ("at", "x", "stats")))]
    return learn(examples, table["label"].to_numpy().astype(float))


def scored(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``score``) of every document; NULL texts are scored as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([shared.value.score(t) for t in b.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([b.column(0), scores], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
