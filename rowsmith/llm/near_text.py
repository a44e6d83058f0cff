"""Join near-equal texts by the Jaccard similarity of their word n-grams, with banded MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import column, components, join_lookup, saved
from rowsmith.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 20, 6, 0.999
#: A trie node of more texts, or more bytes of n-grams, is compared in blocks, each pair of blocks by itself.
BLOCK, BLOCK_BYTES = 500, 32 << 20
#: So many n-grams are counted at a time when the texts of a node are compared.
WIDTH = 4096


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix of signatures at which pairs of ``similarity`` meet in some tree often enough."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingles(words: np.ndarray, n: int = WORDS) -> np.ndarray:
    """The distinct runs of ``n`` word hashes, each as one number; a shorter text is one run."""
    if not len(words):
        return np.zeros(0, np.uint32)
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = (total ^ words[i:len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique((total >> np.uint64(32)).astype(np.uint32))


def signature(items: np.ndarray, size: int = TREES * DEPTH) -> np.ndarray:
    """The least value of the items under each of ``size`` hash functions."""
    factors, shifts = hash_functions(size)
    mixed = (items ^ (items >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(12)
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(mixed), 512):  # small enough for a processor's cache
        np.minimum(least, (factors * mixed[start:start + 512] + shifts).min(axis=1), out=least)
    return least


@cache
def hash_functions(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2 ** 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors[:, None], rng.integers(0, 2 ** 32, size, dtype=np.uint32)[:, None]


def signed(docs: DataFrame, words: int, length: int) -> DataFrame:
    """For each row its ``id``, its set of n-grams, the set's digest and its place in every tree."""
    split = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), r"\s+"), lambda w: w != "")
    hashes = docs.select("id", F.transform(split, lambda w: F.xxhash64(w)).alias("words"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            flat, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            contents, sets, nodes = [], [], []
            for begin, end in zip(ends[:-1], ends[1:]):
                items = shingles(flat[begin:end], words)
                packed = items.tobytes()
                contents.append(int.from_bytes(blake2b(packed, digest_size=8).digest(), "little", signed=True) if packed else None)
                sets.append(packed)
                labels = signature(items).reshape(TREES, DEPTH)[:, :length] if packed else np.zeros((0, 1), np.uint32)
                nodes.append([int.from_bytes(blake2b(bytes([t]) + row.tobytes(), digest_size=8).digest(), "little", signed=True)
                              for t, row in enumerate(labels)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(contents, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(nodes, pa.list_(pa.int64()))], ["id", "content", "items", "nodes"])

    return hashes.mapInArrow(sign, f"id {dict(docs.dtypes)['id']}, content long, items binary, nodes array<long>")


def shared_items(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many items each of the sets numbered ``first`` shares with each of ``second``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen[at] > 1
    number, owner = (np.cumsum(seen > 1) - 1)[at[common]], owner[common]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    shared = np.zeros((len(first), len(second)))
    for start in range(0, int((seen > 1).sum()), WIDTH):
        low, high = np.searchsorted(number, [start, start + WIDTH])
        holds = np.zeros((len(sets), int(number[high - 1]) - start + 1), np.float32)
        holds[owner[low:high], number[low:high] - start] = 1
        shared += holds[first] @ holds[second].T
    return shared


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``node``, ``low`` and ``high``, which come one after another."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table.column(k).to_numpy() for k in ("node", "low", "high")])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest


def links_in_cell(cell: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the copies that it links to, and the first row that links lead to.

    Pairs that also meet in an earlier tree are left to that one.
    """
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in cell.column("items")]
    own, copies = cell.column("own").to_numpy(), cell.column("copies").to_numpy()
    low, high, tree = (cell.column(k)[0].as_py() for k in ("low", "high", "tree"))
    first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
    linked, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    if not len(first) or not len(second) or len(sets) < 2:
        return linked, root
    sizes = np.array([len(s) for s in sets])
    shared = shared_items(sets, first, second)
    links = shared / (sizes[first][:, None] + sizes[second] - shared) >= similarity
    nodes = np.array(cell.column("nodes").to_pylist())
    for place in nodes[:, :tree].T:
        links &= place[first][:, None] != place[second]
    if low == high:
        np.fill_diagonal(links, False)
    else:
        linked[second] = copies[first] @ links
    linked[first] = links @ copies[second]
    while True:
        nearer = root.copy()
        nearer[first] = np.minimum(nearer[first], np.where(links, root[second], len(sets)).min(axis=1))
        nearer[second] = np.minimum(nearer[second], np.where(links, root[first][:, None], len(sets)).min(axis=0))
        nearer = nearer[nearer]
        if (nearer == root).all():
            return linked, root
        root = nearer


def verified(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Compare all texts that share a trie node on their whole sets.

    Returns, for each text and node with links, ``content``, ``root`` (a text that links lead
    to) and ``linked`` (the documents it links to). Pairs never leave the task that compares them.
    """
    at = texts.select("content", "size", F.posexplode("nodes").alias("tree", "node"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_BYTES)).cast("int")
    shared = saved(at.groupBy("node").agg(F.count(F.lit(1)).alias("n"), blocks.alias("blocks"))
                   .where("n > 1").select("node", "blocks"), "nodes")
    dealt = (join_lookup(at.drop("size"), shared, "node", F.col("content"), "inner")
             .withColumn("own", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("content", "tree", "node", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    sets = rows.where("content is not null").select("content", "items").dropDuplicates(["content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            linked, root = links_in_cell(cell, similarity)
            some, content = np.flatnonzero(linked), cell.column("content").to_numpy()
            if len(some):
                yield pa.RecordBatch.from_arrays([pa.array(content[some]), pa.array(content[root[some]]),
                                                  pa.array(linked[some])], ["content", "root", "linked"])

    return (dealt.join(texts.select("content", "copies", "nodes"), "content").join(sets, "content")
            .repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "content")
            .mapInArrow(compare, "content long, root long, linked long"))


def near_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
               words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two texts link where the Jaccard similarity of their sets of ``words``-word runs is at least
    ``similarity``. MinHash signatures are cut into bands, as long as the expected recall allows;
    texts that are equal in a band meet, and all that meet are verified on their whole sets. Texts
    with equal sets are joined at once. A class is what links connect; ``class_id`` is its
    smallest id. ``n_links`` counts the documents with an equal set or with a verified link.

    Null, empty and blank texts link with nothing. Repeated rows are copies of each other. Other
    columns are ignored.
    """
    plain = docs.select(column(docs, doc_id).alias("id"), column(docs, text).cast("string").alias("text"))
    rows = saved(signed(plain, words, prefix_length(similarity)), "signatures")
    # copies have the same sets and nodes, so any row stands for all
    texts = saved(rows.where("content is not null").groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"), F.first("nodes").alias("nodes"),
        F.first(F.length("items")).alias("size")), "texts")
    links = saved(verified(rows, texts, similarity), "text-links")
    joined = components(links.select(F.col("content").alias("a"), F.col("root").alias("b")))
    facts = saved(texts.select("content", "copies", "least")
                  .join(links.groupBy("content").agg(F.sum("linked").alias("linked")), "content", "left")
                  .join(joined.withColumnRenamed("node", "content"), "content", "left")
                  .withColumn("component", F.coalesce("component", "content")), "text-classes")
    least = facts.groupBy("component").agg(F.min("least").alias("class_id"))
    known = (join_lookup(facts, least, "component", F.col("content"))
             .select("content", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (join_lookup(rows.select("id", "content"), known, "content", F.col("id"))
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each class of near texts; rows without an id stay."""
    kept = near_texts(docs).where("doc_id = class_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id is null")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies: five-word runs, similarity 0.8 or more."""
    return near_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
