"""Language identification: a small bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives every
position a probability for each language. A document's probabilities are the means over all
its positions. The network is trained in numpy by backpropagation through time, on windows
drawn from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.texts import pieces, schema_with

WIDTH = 48  # bytes of a window
SAMPLE = 4000  # labelled documents that a network is trained on, about
DRAWN = 6  # windows drawn from each of them
UNKNOWN = "und"
LETTER = r"\p{L}"


def windows(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into windows: their bytes by position, their text's number, and how many
    bytes at their end are new. The last window of a text reaches back over the one before
    it; a text shorter than a window is padded with spaces in front."""
    sizes = np.diff(offsets)
    each = -(-sizes // width)
    owner = np.repeat(np.arange(len(sizes)), each)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    ends = np.minimum((number + 1) * width, sizes[owner])
    at = (ends - width) + np.arange(width)[:, None]
    found = data[np.maximum(at, 0) + offsets[:-1][owner]] if len(owner) else np.zeros((width, 0), np.uint8)
    found = np.where(at < 0, np.uint8(0x20), found)
    return found, owner, ends - number * width


class ByteGru:
    """The network. ``inputs[d]`` holds, for each byte, what it adds to the update gate, the reset
    gate and the candidate state of direction d; ``states`` what the last state adds."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 3):
        draw = np.random.default_rng(seed).normal
        self.languages, self.hidden = languages, hidden
        self.parts = {"inputs": draw(0, 0.3, (2, 256, 3 * hidden)), "states": draw(0, hidden ** -0.5, (2, hidden, 3 * hidden)),
                      "out": draw(0, 0.3, (2, hidden, len(languages))), "bias": np.zeros(len(languages))}
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def _read(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state of each direction at each position: (width, 2, windows, hidden)."""
        h, (inputs, states) = self.hidden, (self.parts["inputs"], self.parts["states"])
        state, found = np.zeros((2, x.shape[1], h), np.float32), np.empty((len(x), 2, x.shape[1], h), np.float32)
        fed = np.empty((2, x.shape[1], 3 * h), np.float32)
        for t in range(len(x)):
            np.take(inputs[0], x[t], axis=0, out=fed[0], mode="clip")
            np.take(inputs[1], x[-1 - t], axis=0, out=fed[1], mode="clip")
            past = state @ states
            gates = np.tanh(0.5 * (fed[:, :, :2 * h] + past[:, :, :2 * h])) * 0.5 + 0.5
            update, reset = gates[:, :, :h], gates[:, :, h:]
            new = np.tanh(fed[:, :, 2 * h:] + reset * past[:, :, 2 * h:])
            if trace is not None:
                trace.append((state, past, gates, new))
            state = new + update * (state - new)
            found[t, 0], found[-1 - t, 1] = state
        return found

    def positions(self, x: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The states, and the probability of each language, at each position of each window."""
        found = self._read(x, trace)
        raw = found[:, 0] @ self.parts["out"][0] + found[:, 1] @ self.parts["out"][1] + self.parts["bias"]
        raw = np.exp(raw - raw.max(-1, keepdims=True))
        return found, raw / raw.sum(-1, keepdims=True)

    def gradients(self, x: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, back through time."""
        h, trace = self.hidden, []
        found, error = self.positions(x, trace)
        error[:, np.arange(x.shape[1]), truth] -= 1
        error /= x.size
        grads = {k: np.zeros_like(v) for k, v in self.parts.items()}
        grads["bias"] = error.sum((0, 1))
        grads["out"] = np.stack([np.einsum("tbh,tbl->hl", found[:, d], error) for d in (0, 1)])
        back, fed = np.zeros((2, x.shape[1], h), np.float32), np.empty((len(x), 2, x.shape[1], 3 * h), np.float32)
        for t in range(len(x) - 1, -1, -1):
            state, past, gates, new = trace[t]
            update, reset = gates[:, :, :h], gates[:, :, h:]
            back = back + np.stack([error[t] @ self.parts["out"][0].T, error[-1 - t] @ self.parts["out"][1].T])
            candidate = back * (1 - update) * (1 - new ** 2)
            both = np.concatenate([back * (state - new), candidate * past[:, :, 2 * h:]], 2) * gates * (1 - gates)
            fed[t] = np.concatenate([both, candidate], 2)
            through = np.concatenate([both, candidate * reset], 2)
            grads["states"] += state.transpose(0, 2, 1) @ through
            back = back * update + through @ self.parts["states"].transpose(0, 2, 1)
        for d, order in ((0, x), (1, x[::-1])):
            np.add.at(grads["inputs"][d], order.ravel(), fed[:, d].reshape(-1, 3 * h))
        return grads

    def fit(self, x: np.ndarray, truth: np.ndarray, steps: int = 260, batch: int = 384, rate: float = 0.02, seed: int = 4) -> ByteGru:
        """Train by Adam on windows (width, n), drawn so that each language counts alike."""
        draw = np.random.default_rng(seed)
        weight = 1 / np.bincount(truth, minlength=len(self.languages))[truth]
        first, second = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = draw.choice(len(truth), batch, p=weight / weight.sum())
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(x[:, some], truth[some]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.parts[k] -= (pace * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def documents(self, data: np.ndarray, offsets: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """The probability of each language for each whole text; zeros for an empty one."""
        sizes = np.diff(offsets)
        total = np.zeros((len(sizes), len(self.languages)))
        x, owner, fresh = windows(data, offsets)
        for k in range(0, len(owner), at_once):
            part = slice(k, k + at_once)
            chances = self.positions(x[:, part])[1]
            if (fresh[part] < WIDTH).any():
                chances = chances * (np.arange(WIDTH)[:, None] >= WIDTH - fresh[part])[:, :, None]
            chances = chances.sum(0)
            for j in range(total.shape[1]):
                total[:, j] += np.bincount(owner[part], chances[:, j], len(sizes))
        return total / np.maximum(sizes, 1)[:, None]


def train(docs: DataFrame, sample: int = SAMPLE) -> ByteGru | None:
    """Train a network on ``docs`` (``doc_id``, ``text``, ``lang``). About ``sample`` documents with a
    language and a letter are used, chosen by a hash of their id, and a few windows from
    all over each are gathered on the driver. None if there is no such document."""
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    share = min(1.0, sample / max(1, docs.select("lang").where("lang IS NOT NULL").count()))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                x, owner, _ = windows(data, offsets)
                count = np.bincount(owner, minlength=rows.num_rows)
                first = np.cumsum(count) - count
                took = np.unique(first[:, None] + (count[:, None] * np.linspace(0, 0.999, DRAWN)).astype(int))
                took = took[took < len(owner)]
                yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(owner[took])), pa.array(
                    [c.tobytes() for c in np.ascontiguousarray(x[:, took].T)], pa.binary())], ["lang", "bytes"])

    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    drawn = chosen.select("text", "lang").mapInArrow(draw, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"])
    if drawn.empty:
        return None
    languages = sorted(drawn["lang"].unique())
    x = np.frombuffer(b"".join(drawn["bytes"]), np.uint8).reshape(-1, WIDTH).T
    return ByteGru(languages).fit(x, drawn["lang"].map(languages.index).to_numpy())


def identify_language(docs: DataFrame, network: ByteGru | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its mean probability, 0 to 1) to every row of ``docs``, from its
    whole text. A null text, or one without a letter, is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                chances = net.documents(data, offsets) if net else np.zeros((rows.num_rows, 1))
                names = np.array(net.languages if net else [UNKNOWN], object)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(names[chances.argmax(1)], pa.string()),
                     pa.array(np.clip(chances.max(1), 0, 1).astype(np.float64))], [*kept, "lang_pred", "score"])

    found = docs.select(*kept)
    found = found.mapInArrow(read, schema_with(found, lang_pred="string", score="double"))
    letter = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letter, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(letter, F.col("score")).otherwise(0.0)})
