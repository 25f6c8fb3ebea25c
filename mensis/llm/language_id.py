"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes from both sides and gives every position a
probability per language; the mean over a document's positions is its
answer. It is trained in numpy by backpropagation through time on short
stretches of a bounded sample of documents. Whole texts are labelled, in
windows of ``WINDOW_BYTES`` that are stacked so that one step advances
thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.llm.samples import hashed_sample
from mensis.sources.tables import table

HIDDEN = 8
WINDOW_BYTES = 64
STACKED_WINDOWS = 4096
# Documents used for training, those with the lowest hashes, and the stretches taken evenly from each.
TRAINING_DOCUMENTS = 3_000
STRETCHES = 4
STRETCH_BYTES = 32
STEPS = 250
BATCH = 256
RATE = 0.01
SEED = 3
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedReader:
    """One direction of the network: weights of the update gate, the reset gate and the candidate, in this order."""

    def __init__(self, random: np.random.Generator, hidden: int = HIDDEN):
        self.of_byte = random.normal(0, 0.3, (3, 256, hidden)).astype(np.float32)
        self.of_state = random.normal(0, 0.3, (3, hidden, hidden)).astype(np.float32)

    def read(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (step, window, unit) after each of the ``steps`` (step, window); ``trace`` gets what learning needs."""
        states = np.empty((*steps.shape, self.of_state.shape[2]), np.float32)
        state = np.zeros_like(states[0])
        for t, seen in enumerate(steps):
            x, u = np.take(self.of_byte, seen, axis=1, mode="clip"), state @ self.of_state
            update, reset = sigmoid(x[:2] + u[:2])
            candidate = np.tanh(x[2] + reset * u[2])
            if trace is not None:
                trace.append((seen, state, update, reset, candidate, u[2]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def learn(self, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``of_byte`` and ``of_state`` from the errors of the states after each step."""
        d_byte, d_state = np.zeros_like(self.of_byte), np.zeros_like(self.of_state)
        later = np.zeros_like(errors[0])
        for (seen, state, update, reset, candidate, inner), error in zip(reversed(trace), errors[::-1]):
            error = error + later
            d_candidate = error * (1 - update) * (1 - candidate**2)
            d_update = error * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * inner * reset * (1 - reset)
            d_u = np.stack([d_update, d_reset, d_candidate * reset])
            for gate, change in enumerate((d_update, d_reset, d_candidate)):
                np.add.at(d_byte[gate], seen, change)
            d_state += state.T @ d_u
            later = error * update + (d_u @ self.of_state.transpose(0, 2, 1)).sum(axis=0)
        return [d_byte, d_state]


class LanguageNetwork:
    """Two readers and a softmax over ``languages`` at every position."""

    def __init__(self, languages: list[str], seed: int = SEED):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = GatedReader(random), GatedReader(random)
        self.out = random.normal(0, 0.3, (2, HIDDEN, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _softmax(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Probabilities (step, window, language); scores are held to a range that a plain exponential can take."""
        scores = np.exp(np.clip(ahead @ self.out[0] + behind @ self.out[1] + self.bias, -60, 60))
        return scores / (scores @ np.ones((len(self.languages), 1), np.float32))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (position, window, language) for rows of bytes."""
        steps = np.ascontiguousarray(windows.T)
        return self._softmax(self.forward.read(steps), self.backward.read(steps[::-1])[::-1])

    def gradients(self, windows: np.ndarray, answers: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Gradients of the mean cross-entropy over all positions, in the order of ``weights``, and its value."""
        steps, traces = np.ascontiguousarray(windows.T), ([], [])
        ahead = self.forward.read(steps, traces[0])
        behind = self.backward.read(steps[::-1], traces[1])[::-1]
        errors = self._softmax(ahead, behind)
        every = np.arange(len(answers))
        loss = -float(np.log(errors[:, every, answers] + 1e-12).mean())
        errors[:, every, answers] -= 1
        errors /= windows.size
        return [
            *self.forward.learn(traces[0], errors @ self.out[0].T),
            *self.backward.learn(traces[1], (errors @ self.out[1].T)[::-1]),
            np.stack([np.tensordot(states, errors, axes=((0, 1), (0, 1))) for states in (ahead, behind)]),
            errors.sum(axis=(0, 1)),
        ], loss

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.forward.of_byte, self.forward.of_state, self.backward.of_byte, self.backward.of_state, self.out, self.bias
        ]

    def train(self, windows: np.ndarray, answers: np.ndarray, steps: int = STEPS, seed: int = SEED) -> None:
        """Adam over random batches."""
        random = np.random.default_rng(seed)
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            batch = random.integers(0, len(windows), BATCH)
            for weight, mean, square, gradient in zip(
                self.weights, means, squares, self.gradients(windows[batch], answers[batch])[0]
            ):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (document, language) over all bytes of each text; zero bytes count for nothing."""
        counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
        padded = b"".join(text.ljust(n * WINDOW_BYTES, b"\0") for text, n in zip(texts, counts))
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
        sums = np.zeros((len(windows), len(self.languages)))
        for i in range(0, len(windows), STACKED_WINDOWS):
            some = windows[i:i + STACKED_WINDOWS]
            sums[i:i + len(some)] = np.einsum("twk,wt->wk", self.label(some), (some > 0).astype(np.float32))
        owner = np.repeat(np.arange(len(texts)), counts)
        totals = np.stack([np.bincount(owner, column, len(texts)) for column in sums.T], axis=1)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id as text, that the network does not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_languages(docs: DataFrame) -> LanguageNetwork | None:
    """A network trained on documents with a ``lang`` outside the held-out fifth, None if there are none."""
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    sample = hashed_sample(labelled.select("doc_id", "lang", "text"), TRAINING_DOCUMENTS)
    size = F.length("text")
    starts = F.array(*(F.floor(size * k / STRETCHES).cast("int") + 1 for k in range(STRETCHES)))
    stretches = sample.select("lang", F.explode(F.transform(starts, lambda i: F.substring("text", i, F.lit(STRETCH_BYTES)))).alias("bytes"))
    rows = sorted(stretches.collect())
    if not rows:
        return None
    languages = sorted({row["lang"] for row in rows})
    windows = b"".join(row["bytes"].encode()[:STRETCH_BYTES].ljust(STRETCH_BYTES, b" ") for row in rows)
    network = LanguageNetwork(languages)
    network.train(
        np.frombuffer(windows, np.uint8).reshape(-1, STRETCH_BYTES), np.array([languages.index(row["lang"]) for row in rows])
    )
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its mean probability over the whole text.

    One row out per row in. A text that is null or has no letter is
    ``UNKNOWN`` with score 0, and so is every text without a network.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            texts = batch.column("text").to_pylist()
            known = [i for i, text in enumerate(texts) if network and text and any(map(str.isalpha, text))]
            if known:
                shares = network.documents([texts[i].encode() for i in known])
                scores[known] = shares.max(axis=1)
                for i, best in zip(known, shares.argmax(axis=1)):
                    names[i] = network.languages[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, lang_pred string, score double"
    )


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, tables_dir, "documents")
    return identify_languages(docs, fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
