"""Language identification with a byte convolutional network.

The network reads UTF-8 bytes.  Filters of several widths slide over a window
of bytes, each keeps its strongest response in the window (max pooling), and a
softmax layer turns the responses into language probabilities.  It is trained
with numpy.  A text of any length is cut into windows of fixed length, which run
through the network in batches; the windows' log-probabilities, weighted by
their bytes, add up to the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import raw_texts, slices

#: Labelled texts that the network is trained on, at most, of each language.
TRAINING_TEXTS = 1500
#: Bytes in a window.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Stands for the text of a document without letters.
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Byte embeddings, one convolution holding the filters of all widths, and a softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, where it was, and the embedded bytes."""
        width = max(WIDTHS)
        padded = np.pad(windows, ((0, 0), (0, width - 1)))
        embedded = self.embedding[padded].reshape(len(windows), -1)
        view = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
        responses = (view.reshape(-1, width * EMBEDDING) @ self.filters).reshape(*windows.shape, -1)
        return responses, view, padded

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        responses, _, _ = self.pooled(windows)
        hidden = np.maximum(responses.max(1) + self.bias, 0)
        return _log_softmax(hidden @ self.output + self.output_bias)

    def predict(self, texts: list[bytes], batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The index of each whole text's likeliest language, and its probability."""
        windows, owner, size = _windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(0, len(windows), batch):
            part = self.log_probabilities(windows[k : k + batch]) * size[k : k + batch, None]
            np.add.at(total, owner[k : k + batch], part)
        total /= np.maximum([len(t) for t in texts], 1)[:, None]
        chance = np.exp(_log_softmax(total))
        return chance.argmax(1), chance.max(1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows that cover every text (the last filled up with zeros), their texts and sizes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), count)
    filled = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, count))
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), owner, np.minimum(WINDOW, sizes[owner] - inner * WINDOW)


def train_network(texts: list[bytes], languages: list[str], epochs: int = 6, batch: int = 64,
                  rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Train on one window of each text with Adam.  The same texts in the same order give the same network."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    width, total = max(WIDTHS), FILTERS * len(WIDTHS)
    live = np.concatenate([np.repeat(np.arange(width) < w, EMBEDDING)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1)
    net = ByteNetwork(
        names,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.3, (width * EMBEDDING, total)) * live).astype(np.float32),
        np.zeros(total, np.float32),
        rng.normal(0, 0.2, (total, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    windows = np.frombuffer(b"".join(t[:WINDOW].ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)
    labels = np.searchsorted(names, languages)
    params = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            step += 1
            rows = order[k : k + batch]
            for p, g, m, v in zip(params, _gradients(net, windows[rows], labels[rows], live), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray, live: np.ndarray) -> list[np.ndarray]:
    responses, view, padded = net.pooled(windows)
    where = responses.argmax(1)
    hidden = np.take_along_axis(responses, where[:, None], 1)[:, 0] + net.bias
    active = np.maximum(hidden, 0)
    error = np.exp(_log_softmax(active @ net.output + net.output_bias))
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.output.T) * (hidden > 0)
    rows = np.arange(len(windows))[:, None]
    seen = view[rows, where]  # what each filter saw where it responded most
    filters = np.einsum("bf,bfi->if", back, seen) * live
    embedding = np.zeros_like(net.embedding)
    per_byte = np.einsum("bf,if->bfi", back, net.filters).reshape(*where.shape, -1, EMBEDDING)
    for j in range(per_byte.shape[2]):
        np.add.at(embedding, padded[rows, where + j], per_byte[:, :, j])
    return [embedding, filters, back.sum(0), active.T @ error, error.sum(0)]


def training_windows(docs: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[list[bytes], list[str]]:
    """One stretch of each of about ``limit`` texts a language, texts and stretches chosen by a hash of the id."""
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, limit / n)])
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    chosen = labelled.where(chance < share[F.col("lang")]).select(
        "doc_id", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("part"))
    rows = sorted((r.doc_id, r.lang, r.part) for r in chosen.collect())
    return [r[2].encode() for r in rows], [r[1] for r in rows]


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every whole text.

    A null text, or one without any letter, is ``und`` with score 0; so is every
    text if there was nothing to learn from (``network`` None).  Repeated rows
    are predicted each.  Other columns of ``docs`` are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lettered = part.column("lettered").to_numpy(zero_copy_only=False)
            names, scores = np.full(len(lettered), UNDETERMINED, object), np.zeros(len(lettered))
            if network is not None and lettered.any():
                texts = [t if ok else b"" for t, ok in zip(raw_texts(part.column("text")), lettered)]
                best, chance = network.predict(texts)
                names[lettered] = np.array(network.languages, object)[best[lettered]]
                scores[lettered] = chance[lettered]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
