"""Align the tokens that two tokenizers make of the same text, and count which ids go together."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm.common import column, saved
from rowsmith.sources.tables import read_table

#: How the byte-level vocabulary parts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Characters that are tokenized and aligned together; a longer text is taken alone.
TOGETHER = 1_000_000
#: Fewer pairs of ids than this are so frequent that every task gets their counts.
COMMON = 100_000


def byte_symbols() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Aligned:
    """Tokens of some texts laid end to end; ``a_text`` and ``b_text`` say whose a token is."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    #: Every overlapping pair of tokens once, by place.
    link_a: np.ndarray
    link_b: np.ndarray


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group two tilings of the same bytes into the smallest stretches that both end with a token.

    Tokens of both sides are the nodes of a graph. Each points to the token that reaches farthest
    to the right among those it overlaps, itself included; where both sides end together, that is
    the one of ``b``. Replacing every pointer by its target's pointer doubles the distance until
    all tokens of a group point to the group's last one.

    ``a_ends`` and ``b_ends`` are the tokens' end offsets. Returns the group number of each token
    of ``a`` and ``b``, and the overlapping pairs.
    """
    n, m = len(a_ends), len(b_ends)
    b_at_end = np.searchsorted(b_ends, a_ends)
    a_at_end = np.searchsorted(a_ends, b_ends)
    together = a_ends[a_at_end] == b_ends if n else np.zeros(0, bool)
    own = np.arange(m) + n
    pointer = np.concatenate([b_at_end + n, np.where(together, own, a_at_end)])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    number = np.cumsum(together) - 1
    group = number[pointer - n]
    # two overlapping tokens share one stretch between neighbouring ends: list the stretches by their ends
    only_b = np.flatnonzero(~together)
    return (group[:n], group[n:], np.concatenate([np.arange(n), a_at_end[only_b]]), np.concatenate([b_at_end, only_b]))


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a piece tokenizer (B) whose pieces mark blanks by U+2581."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        symbols = byte_symbols()
        description = json.loads(byte_level_json)
        added = {token["content"] for token in description["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in description["model"]["vocab"].items()
                 if token not in added}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = [len(token) for token in ranks]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_length = np.array([len(piece) for piece in self.b_bytes], np.int64)
        written = lambda size, mark: np.array([f"{i}{mark}" for i in range(size)], object)
        self.a_written = np.concatenate([written(len(self.a_length), ","), written(len(self.a_length), "|")])
        self.b_written = np.concatenate([written(len(self.b_length), ","), written(len(self.b_length), ";")])

    def align(self, texts: list[str]) -> Aligned:
        """Texts that are empty, or that the pieces do not spell out, have no tokens."""
        a_found, b_found = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spelt = bool(text) and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
            a_found.append(self.a.encode_ordinary(" " + text) if spelt else [])
            b_found.append(b if spelt else [])

        def laid(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
            sizes = list(map(len, found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, sum(sizes))
            return ids, np.repeat(np.arange(len(found)), sizes)

        (a_ids, a_text), (b_ids, b_text) = laid(a_found), laid(b_found)
        groups = group_tokens(np.cumsum(self.a_length[a_ids]), np.cumsum(self.b_length[b_ids]))
        return Aligned(a_ids, b_ids, a_text, b_text, *groups)

    def written_groups(self, found: Aligned, texts: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of A, then those of B."""
        a_last = np.append(found.a_group[1:] != found.a_group[:-1], True)[:len(found.a_ids)]
        b_last = np.append(found.b_group[1:] != found.b_group[:-1], True)[:len(found.b_ids)]
        # a token stands after those before it on its own side, and after the other side's earlier groups
        b_before = np.append(0, np.flatnonzero(b_last) + 1)[found.a_group]
        a_through = (np.flatnonzero(a_last) + 1)[found.b_group]
        row = np.empty(len(found.a_ids) + len(found.b_ids), object)
        row[np.arange(len(found.a_ids)) + b_before] = self.a_written[found.a_ids + a_last * len(self.a_length)]
        row[np.arange(len(found.b_ids)) + a_through] = self.b_written[found.b_ids + b_last * len(self.b_length)]
        ends = np.cumsum(np.bincount(found.a_text, minlength=texts) + np.bincount(found.b_text, minlength=texts))
        words = row.tolist()
        return ["".join(words[begin:end])[:-1] for begin, end in zip([0, *ends.tolist()], ends.tolist())]


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level_json: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level_json, piece_model)


def portions(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``TOGETHER`` characters."""
    begin = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield slice(begin, k)
            begin, size = k, 0
        size += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def aligned_texts(docs: DataFrame, byte_level_json: str, piece_model: bytes, digests: bool = False) -> DataFrame:
    """Each document's tokens of both kinds in groups, and how often each pair of ids is linked.

    ``docs`` has ``doc_id`` and ``text``. Returns ``row`` (a number of its own for each input
    row), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (written as
    ``a1,a2|b1;...``, or only that text's SHA-256, '' without tokens) and ``links``: pairs of ids
    as ``a * <size of B> + b``, with their number of links in the document.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["doc_id"],
                           *[T.StructField(name, T.LongType()) for name in COUNTS], T.StructField("groups", T.StringType()),
                           T.StructField("links", T.ArrayType(T.StructType([
                               T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())])))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = tokenizer_pair(*shared.value), TaskContext.get().partitionId() << 40
        width = len(both.b_length)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for part in portions(texts):
                some = texts[part]
                n = len(some)
                found = both.align(some)
                groups = both.written_groups(found, n)
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                last = np.append(found.a_group[1:] != found.a_group[:-1], True)[:len(found.a_ids)]
                of_link = found.a_text[found.link_a]
                size = len(both.a_length) * width
                keys, times = np.unique(of_link * size + found.a_ids[found.link_a] * width + found.b_ids[found.link_b],
                                        return_counts=True)
                counts = [np.bincount(of, minlength=n) for of in (found.a_text, found.b_text, found.a_text[last], of_link)]
                offsets = np.searchsorted(keys, np.arange(n + 1) * size).astype(np.int32)
                links = pa.StructArray.from_arrays([pa.array(keys % size), pa.array(times)], ["pair", "times"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(part.start, n), *map(pa.array, counts),
                    pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), links)], schema.names)
                row += n

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(align, schema)


def pair_counts(links: DataFrame, width: int) -> DataFrame:
    """Corpus-wide links of each pair of ids, and whether no other pair of its B id has more.

    ``documents`` is the number of documents with the pair. The highest counts are one row for
    each id of B at most, ``width`` rows, so they are broadcast.
    """
    counts = saved(links.groupBy("pair").agg(F.sum("times").alias("count"), F.count(F.lit(1)).alias("documents")), "id-pairs")
    b = F.col("pair") % width
    highest = counts.groupBy(b.alias("_b")).agg(F.max("count").alias("_highest"))
    return counts.join(F.broadcast(highest), b == F.col("_b")).select(
        "pair", "count", "documents", (F.col("count") == F.col("_highest")).alias("best"))


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, digests: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every text, and weigh the links by the whole corpus.

    Returns a row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups`` (see ``aligned_texts``), ``n_best`` (links of a pair of ids that its B id has most
    often) and ``count_sum`` (the corpus-wide counts of its links' pairs, summed over links).

    The counts of frequent pairs, fewer than ``COMMON``, are broadcast; no other pair is in more
    than that share of all rows, so the rest are joined without hot keys. Null and empty texts,
    and texts that the pieces do not spell out (as with U+2581 itself), have no tokens and zeros.
    Repeated rows each count and give a row; an empty table gives none; other columns are ignored.
    """
    plain = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    aligned = saved(aligned_texts(plain, byte_level_json, piece_model, digests), "aligned")
    links = aligned.select("row", F.inline("links"))
    width = len(tokenizer_pair(byte_level_json, piece_model).b_length)
    counts = saved(pair_counts(links, width), "id-pair-counts")
    rows = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * COMMON > rows
    common = F.broadcast(counts.where(frequent))
    rare = links.join(common, "pair", "left_anti").join(counts.where(~frequent), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    weights = (links.join(common, "pair").groupBy("row").agg(*sums)
               .unionByName(rare.groupBy("row").agg(*sums)).groupBy("row")
               .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.drop("links").join(weights, "row", "left")
            .select("doc_id", *COUNTS, "groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]))


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The two tokenizer files in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return a.read(), b.read()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (align_tokens(docs, *read_tokenizers(), digests=True)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                    F.col("groups").alias("groups_sha256")))
