"""Score text quality with a small convolutional network over bytes, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import column, fresh_name
from rowsmith.sources.tables import read_table

WIDTH, FILTERS, CHUNK = 4, 16, 256
#: The network is fitted to so many labelled texts, of at most so many bytes each.
MAX_LABELLED, MAX_TRAINING_BYTES = 4_000, 20_000
KEEP_FROM = 0.7


def chunks_of(text: str | None) -> np.ndarray:
    """The whole text as rows of bytes; each row overlaps the next by a filter's width less one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(n * CHUNK + WIDTH - 1, np.uint8)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


@dataclass
class ByteNetwork:
    """Filters over bytes, the maximum of each in every chunk, and one probability per text.

    A filter is a table with a weight for each byte at each of its places, so applying it adds
    looked-up rows. The output combines the chunks' maxima by their mean and their maximum.
    """

    tables: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    out: np.ndarray  # weights of the means, weights of the maxima, constant

    @classmethod
    def fresh(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   np.concatenate([rng.normal(0, 0.3, 2 * FILTERS), [0]]).astype(np.float32))

    def respond(self, rows: np.ndarray) -> np.ndarray:
        """Every filter at every place: chunks x CHUNK x FILTERS."""
        total = self.tables[0][rows[:, :CHUNK]]
        for j in range(1, WIDTH):
            total += self.tables[j][rows[:, j:j + CHUNK]]
        return total

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        peaks = [self.respond(rows[i:i + 32]).max(axis=1) for i in range(0, len(rows), 32)]
        return np.maximum(np.concatenate(peaks) + self.bias, 0)

    def combine(self, pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff([*starts, len(pooled)])[:, None]
        features = np.concatenate([np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts),
                                   np.ones((len(starts), 1), np.float32)], axis=1)
        return features, 1 / (1 + np.exp(-np.clip(features @ self.out, -30, 30)))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        parts = []
        for text in texts:  # a text at a time, so that memory follows the longest
            parts.append(self.combine(self.pooled(chunks_of(text)), np.array([0]))[1])
        return np.concatenate(parts) if parts else np.zeros(0)

    def fit(self, texts: Sequence[str | None], labels: Sequence[int], epochs: int = 12, rate: float = 0.01,
            seed: int = 7) -> ByteNetwork:
        """Adam on the log loss, 32 texts at a time; the same rows give the same network.

        Without any text there is no reason to reject one: the network then scores every text 1.
        """
        rng, y_all = np.random.default_rng(seed), np.asarray(labels, np.float32)
        if not len(texts):
            self.out = np.append(np.zeros(2 * FILTERS, np.float32), np.float32(30))
        chunked = [chunks_of(t) for t in texts]
        weights = [self.tables, self.bias, self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        epochs = max(epochs, min(60, 20_000 // max(1, len(texts))))  # few texts need more passes
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for batch in (order[i:i + 32] for i in range(0, len(order), 32)):
                rows = np.concatenate([chunked[i] for i in batch])
                sizes = np.array([len(chunked[i]) for i in batch])
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                response = self.respond(rows)
                at = response.argmax(axis=1)  # chunks x FILTERS
                pooled = np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0] + self.bias, 0)
                features, chance = self.combine(pooled, starts)
                error = (chance - y_all[batch]) / len(batch)
                owner = np.repeat(np.arange(len(batch)), sizes)
                slope = (error / sizes)[owner, None] * self.out[:FILTERS]
                top = pooled == features[owner, FILTERS:2 * FILTERS]
                slope = (slope + top * error[owner, None] * self.out[FILTERS:2 * FILTERS]) * (pooled > 0)
                tables, filters = np.zeros_like(self.tables), np.arange(FILTERS)[None]
                for j in range(WIDTH):
                    np.add.at(tables[j], (np.take_along_axis(rows, at + j, 1), filters), slope)
                gradients = [tables, slope.sum(axis=0), features.T @ error + 1e-3 * self.out]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          max_labelled: int = MAX_LABELLED, max_bytes: int = MAX_TRAINING_BYTES) -> ByteNetwork:
    """Fit a network to labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 or 0; other rows are ignored). At most
    ``max_labelled`` of its rows are used, in order of their ids' hashes, and none with a text
    over ``max_bytes``, so that what the driver holds is bounded. Without any labelled text all
    texts score 1.
    """
    chosen = (labels.where(column(labels, label).isin(0, 1))
              .select(column(labels, doc_id).alias("id"), column(labels, label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))
    rows = (docs.select(column(docs, doc_id).alias("id"), column(docs, text).alias("text"))
            .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
            .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "text").limit(max_labelled).collect())
    return ByteNetwork.fresh().fit([r["text"] for r in rows], [r["label"] for r in rows])


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """The probability that a text is good; null counts as empty. Every byte is looked at."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.score(texts.tolist()).astype(float))
    return score(text.cast("string"))


def with_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, named with underscores in front where ``docs`` has a ``score``.

    Every row stays, repeated ones too; equal texts have equal scores.
    """
    return docs.withColumn(fresh_name(docs, "score"), quality_score(network, column(docs, text)))


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def train_on_tables(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> ByteNetwork:
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    return train(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a network trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, train_on_tables(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
