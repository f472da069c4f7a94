"""Document quality by attention over passages (multiple-instance learning).

A text is cut into passages of about ``PASSAGE`` bytes.  Each is encoded by
what it is made of: the shares of letters, digits, single signs and white
space, the length of its words and how often a word repeats the one before.
Only documents have labels.  A gated attention learns from them which passages
decide, and the score comes from the attention-weighted passage vector.

The model is fitted on a sample of labelled rows, at most ``sample`` of them;
scoring reads whole texts.  Defined results: a null or empty text is one empty
passage and gets a score too; rows without a label, or whose label is null,
aren't learned from, and without any labelled
row every score is 0.5; repeated rows repeat their score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomseq.llm.words import word_hashes

PASSAGE = 400
HIDDEN, GATES = 24, 12

#: The kind of each byte: 0 space, 1 line end, 2 digit, 3 capital, 4 small letter, 5 other characters' bytes, 6 control, then single signs.
KIND = np.full(256, 6)
KIND[128:] = 5
KIND[[32, 9]], KIND[[10, 13]] = 0, 1
KIND[48:58], KIND[65:91], KIND[97:123] = 2, 3, 4
SIGNS = [b for b in range(33, 127) if KIND[b] == 6]
KIND[SIGNS] = np.arange(7, 7 + len(SIGNS))
KINDS = 7 + len(SIGNS)
FEATURES = KINDS + 3


def passages(text: str | None) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each passage of ``text``."""
    data = (text or "").encode()
    if not data:
        return np.zeros((1, FEATURES), np.float32)
    n = max(1, round(len(data) / PASSAGE))
    at = np.arange(len(data), dtype=np.int64) * n // len(data)
    kinds = np.bincount(at * KINDS + KIND[np.frombuffer(data, np.uint8)], minlength=n * KINDS).reshape(n, KINDS)
    words = word_hashes(data)
    place = np.arange(len(words), dtype=np.int64) * n // max(1, len(words))
    count = np.bincount(place, minlength=n)
    again = np.bincount(place[1:], words[1:] == words[:-1], minlength=n) if len(words) > 1 else np.zeros(n)
    size = kinds.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(kinds / size), np.log1p(size[:, :1] / np.maximum(count, 1)[:, None]),
                      (again / np.maximum(count, 1))[:, None], np.full((n, 1), 1 / n)]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray, steps: int = 250, rate: float = 0.02) -> AttentionModel:
        """Learn from each document's passages and its label (0 or 1), with Adam on all rows at once."""
        if not bags:
            bags, labels = [np.zeros((1, FEATURES))] * 2, np.array([0.0, 1.0])
        x = np.vstack(bags)
        rng = np.random.default_rng(0)
        shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN,), (1,)]
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-3, [rng.normal(0, 0.3 / np.sqrt(s[0]), s) if len(s) > 1 else np.zeros(s) for s in shapes])
        model.weights[4] = rng.normal(0, 0.3, GATES)
        model.weights[5] = rng.normal(0, 0.3, HIDDEN)
        x, starts = (x - model.mean) / model.scale, np.cumsum([0, *map(len, bags[:-1])])
        moment = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
        for step in range(1, steps + 1):
            for w, m, g in zip(model.weights, moment, model._gradients(x, starts, labels)):
                g = g + 1e-4 * w
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
        return model

    def _forward(self, x: np.ndarray, starts: np.ndarray):
        w_in, b_in, w_tanh, w_gate, w_att, w_out, b_out = self.weights
        doc = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        code = np.tanh(x @ w_in + b_in)
        turn, gate = np.tanh(code @ w_tanh), _sigmoid(code @ w_gate)
        pull = (turn * gate) @ w_att
        pull = np.exp(pull - np.maximum.reduceat(pull, starts)[doc])
        pull /= np.add.reduceat(pull, starts)[doc]
        whole = np.add.reduceat(pull[:, None] * code, starts)
        return doc, code, turn, gate, pull, whole, _sigmoid(whole @ w_out + b_out)

    def _gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, w_tanh, w_gate, w_att, w_out, _ = self.weights
        doc, code, turn, gate, pull, whole, score = self._forward(x, starts)
        error = (score - labels) / len(labels)
        back = (error[:, None] * w_out)[doc]
        gain = (code * back).sum(axis=1)
        d_pull = pull * (gain - np.add.reduceat(pull * gain, starts)[doc])
        d_turn = d_pull[:, None] * w_att * gate * (1 - turn ** 2)
        d_gate = d_pull[:, None] * w_att * turn * gate * (1 - gate)
        d_code = (pull[:, None] * back + d_turn @ w_tanh.T + d_gate @ w_gate.T) * (1 - code ** 2)
        return [x.T @ d_code, d_code.sum(axis=0), code.T @ d_turn, code.T @ d_gate, (turn * gate).T @ d_pull,
                whole.T @ error, error.sum(keepdims=True)]

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each document."""
        if not bags:
            return np.zeros(0)
        x = (np.vstack(bags) - self.mean) / self.scale
        return self._forward(x, np.cumsum([0, *map(len, bags[:-1])]))[-1]


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", sample: int = 5000,
                id_column: str = "doc_id", text_column: str = "text") -> AttentionModel:
    """Fit a model on at most ``sample`` labelled documents, taken in the order of a hash of their ids."""
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_label")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample))

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([passages(t.as_py()).tobytes() for t in texts], pa.binary())

    rows = (docs.join(F.broadcast(chosen), F.col(id_column) == F.col("_id"))
            .select("_id", "_label", F.arrow_udf(encode, "binary")(text_column).alias("bag")).collect())
    rows.sort(key=lambda r: (r["_id"], r["_label"], r["bag"]))
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in rows]
    return AttentionModel.fit(bags, np.array([r["_label"] for r in rows], float))


def quality_score(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> Column:
    """The score of every text of ``docs``, from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        found = [sent.value.scores([passages(t.as_py()) for t in texts[i:i + 256]]) for i in range(0, len(texts), 256)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return F.arrow_udf(score, "double")(text_column)
