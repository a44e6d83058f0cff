"""Concatenate tokenized documents and cut the stream into fixed windows."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rowsmith.llm.common import column, saved
from rowsmith.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
#: Longer documents are held in several rows of so many ids.
BLOCK = 64 * WINDOW
#: Each Python worker remembers the ids of so many words.
REMEMBERED = 1_000_000
MARKS = ".,;:!?*$%&#|"


class WordEncoder:
    """Encodes texts word by word for tokenizers that drop white space.

    Such a tokenizer never joins characters across a blank, so a text's ids are its words'
    ids in order; each word is encoded once per worker. Marks that follow a word are looked up
    apart from it, and plain English words in lower case, as the tokenizer itself splits and
    lowers them.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, words: list[str]) -> None:
        """Encode ``words``, some hundred at a time."""
        for begin in range(0, len(words), 500):
            some = words[begin:begin + 500]
            coded = self.tokenizer.encode("\n".join(some), add_special_tokens=False)
            nexts = np.fromiter(accumulate(len(w) + 1 for w in some), np.int64, len(some))
            at = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded.ids))
            ends = (np.searchsorted(at, nexts) * 4).tolist()
            ids = np.array(coded.ids, dtype="<u4").tobytes()
            self.known.update(zip(some, map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def add(self, words: list[str]) -> None:
        stems = [word.rstrip(MARKS) for word in words]
        stems = [stem if stem.isalnum() else word for stem, word in zip(stems, words)]
        marks = [word[len(stem):] for stem, word in zip(stems, words)]
        stems = [stem.lower() if stem.isascii() and stem.isalnum() else stem for stem in stems]
        self.learn(list({*stems, *marks}.difference(self.known)))
        ids = self.known.__getitem__
        self.known.update(zip(words, map(add, map(ids, stems), map(ids, marks))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned little-endian 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        self.add([w for w in set().union(*split) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's ids, and how many ids precede them in the same partition.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``part``, ``before``, ``start`` (ids
    of the document in earlier rows), ``n``, ``doc_tokens`` and ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, T.LongType()) for n in (
        "part", "before", "start", "n", "doc_tokens")] + [T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, words = TaskContext.get().partitionId(), 0, encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows = []
                for k, ids in enumerate(words.encode([t or "" for t in some.column("text").to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, BLOCK):
                        n = min(BLOCK, total - start)
                        rows.append((k, part, before, start, n, total, ids[4 * start:4 * (start + n)]))
                        before += n
                order, *columns = zip(*rows)
                own = some.column("doc_id").take(pa.array(order))
                numbers = [pa.array(c, pa.int64()) for c in columns[:-1]]
                yield pa.RecordBatch.from_arrays([own, *numbers, pa.array(columns[-1], pa.binary())], schema.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lay all documents end to end and cut the stream every ``window`` ids.

    The first pass tokenizes and writes every document's ids with the number of ids before them
    in their partition; sums of the partitions' totals then give each partition's place in the
    stream, and the second pass cuts. Documents cross window ends, so only the last sequence can
    be short. Null and empty texts consist of ``end_id`` alone; an empty table gives no rows;
    repeated rows are packed as often as they occur; other columns are ignored.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids`` (unsigned little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``. The tokenizer must drop
    white space, split marks off words and ignore letter case.
    """
    spark = docs.sparkSession
    plain = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    coded = saved(tokenized(plain, tokenizer_json, end_id), "token-ids")
    # one row for each task of the first pass
    totals = sorted((r["part"], r["n"]) for r in coded.groupBy("part").agg(F.sum("n").alias("n")).collect())
    bases = list(zip([p for p, _ in totals], accumulate((n for _, n in totals), initial=0)))
    placed = (coded.join(F.broadcast(spark.createDataFrame(bases, "part long, base long")), "part")
              .withColumn("at", F.col("base") + F.col("before")))
    first, last = F.expr(f"at div {window}"), F.expr(f"(at + n - 1) div {window}")
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("n"), (F.col("sequence_id") + 1) * window)
    skip = (begin - F.col("at")).cast("int")
    return cut.select(
        "doc_id", (F.col("start") + skip).alias("start"), (end - begin).alias("length"),
        F.substring("ids", skip * 4 + 1, ((end - begin) * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 ids, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (pack(docs, read_vocabulary())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
