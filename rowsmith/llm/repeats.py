"""Remove every byte covered by a long string that also starts elsewhere in the corpus.

Each window of ``length`` bytes has an anchor: the first of its shorter runs whose hash is
smallest. The anchor depends on the window's bytes alone, so equal windows have equal anchors,
and neighbouring windows mostly share theirs. Windows are therefore compared in stretches with a
common anchor; only where stretches with equal anchors differ are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import column, discard, join_lookup, saved
from rowsmith.sources.tables import read_table

LENGTH, RUN = 200, 64
#: Windows whose anchors lie equally far from their starts, but for so many bytes, are first compared together.
BLOCK = 16
#: Longer texts are read in parts that overlap by a window.
PART = 1 << 22
SHORT = 1 << 15
#: Hashes are compared by these bits when anchors are chosen; the others can hold a place in a part.
HIGH = np.uint64(2 ** 64 - 2 ** 23)
#: Clips of text that are hashed together.
TOGETHER = 1_000

_RNG = np.random.default_rng(5)
_BYTES = _RNG.integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


def powers_of(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base``; those for short texts are worked out once."""
    if n < SHORT:
        return short_powers(base)[:n + 1]
    series = np.full(n + 1, base, np.uint64)
    series[0] = 1
    return np.cumprod(series, out=series)


@lru_cache(maxsize=2)
def short_powers(base: int) -> np.ndarray:
    return powers_of(base, SHORT)


class Hashes:
    """Hashes of any stretches of ``data``, from sums of its bytes' numbers times powers of a base."""

    def __init__(self, data: bytes):
        n = len(data)
        powers, self.inverse = powers_of(_BASE, n), powers_of(_INVERSE, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its first smallest one."""
    n = len(values) - width + 1
    # places fit the low bits, so the smallest number is the first of the smallest values
    keyed = (values & HIGH) | np.arange(len(values), dtype=np.uint64)
    blocks = np.full(-(-len(keyed) // width) * width, np.uint64(2 ** 64 - 1))
    blocks[:len(keyed)] = keyed
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(2 ** 23 - 1)).astype(np.int64)


def stretches(data: bytes, length: int, run: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows by anchor: the part's place, first and last window, hashes of anchor and of all bytes."""
    for begin in range(0, max(0, len(data) - length + 1), PART):
        part = data[begin:begin + PART + length - 1]
        hashes, places = Hashes(part), np.arange(len(part) - run + 1)
        anchors = first_smallest(hashes.of(places, places + run), length - run + 1)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        at = anchors[first]
        yield begin, first, last, hashes.of(at, at + run), hashes.of(first, last + length)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(begin, TOGETHER)


def joined(clips: list[bytes]) -> tuple[Hashes, np.ndarray, np.ndarray]:
    """Hashes over all clips laid end to end, where each begins, and its size."""
    sizes = np.array(list(map(len, clips)), np.int64)
    return Hashes(b"".join(clips)), np.cumsum(sizes) - sizes, sizes


def common_cores(clips: list[bytes], length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of stretches' windows, by their distance from the anchor, and what a block's windows share.

    Each clip holds the windows of one stretch. Returns each block's clip, its first window, the one
    after its last, and the hash of the bytes that all windows of such a block have in common,
    whether or not the stretch holds them all. Equal windows have equal anchors at equal
    distances, so a window can only recur if its block's core does.
    """
    hashes, offset, sizes = joined(clips)
    places = offset[:, None] + np.arange(length - run + 1)
    anchor = (hashes.of(places, places + run) & HIGH).argmin(axis=1)[:, None]
    back = np.arange(0, length - run + 1, BLOCK)  # the least distance of each block's windows
    least, most = anchor - np.minimum(back + BLOCK - 1, length - run), anchor - back
    begin, end = np.maximum(least, 0), np.minimum(most + 1, (sizes - length + 1)[:, None])
    some = np.nonzero(begin < end)
    at = offset[some[0]]
    return some[0], begin[some], end[some], hashes.of(at + most[some], at + least[some] + length)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   run: int = RUN) -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the
    same document or another. Strings are judged on the whole input and overlaps count. Texts are
    UTF-8 bytes; matches never cross documents. Null and empty texts have no bytes; repeated rows
    are repeats of each other; other columns are ignored. Strings are compared by 64-bit hashes.
    """
    plain = docs.select(column(docs, doc_id).alias("doc_id"),
                        F.coalesce(column(docs, text).cast("string"), F.lit("")).cast("binary").alias("data"))
    rows = plain.withColumn("key", F.xxhash64("doc_id", "data"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch.column("key").to_pylist(), batch.column("data").to_pylist()):
                for begin, first, last, anchor, whole in stretches(data, length, run):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), key)), pa.array(first + begin), pa.array(last + begin),
                         pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))], ["key", "first", "last", "anchor", "whole"])

    found = saved(rows.select("key", "data").mapInArrow(scan, "key long, first long, last long, anchor long, whole long"), "stretches")
    alike = saved(found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last")).alias("one")),
                  "stretch-groups")
    # equal hashes of all bytes count only with equal hashes of the anchors
    both = F.struct("anchor", "whole").alias("both")
    covered = saved(join_lookup(found.select("key", "first", "last", both), alike.where("n > 1").select(both, F.lit(True).alias("again")),
                                "both", F.struct("key", "first"), "inner")
                    .select("key", "first", (F.col("last") + length).alias("end")), "covered")

    # stretches that share an anchor but differ: one of each kind is looked at more closely
    several = alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    unsure = saved(alike.join(several, "anchor", "left_semi").groupBy(F.col("one.key").alias("key"))
                   .agg(F.collect_list(F.struct(F.col("one.first").alias("first"), F.col("one.last").alias("last"),
                                                (F.col("n") == 1).alias("open"))).alias("parts")), "unsure")
    discard(found, alike)

    def clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data, parts in zip(*(batch.column(c).to_pylist() for c in ("key", "data", "parts"))):
                first, last, open_ = ([part[name] for part in parts] for name in ("first", "last", "open"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(parts), pa.int64()), pa.array(first, pa.int64()), pa.array(open_, pa.bool_()),
                     pa.array([data[a:b + length] for a, b in zip(first, last)], pa.binary())], ["key", "first", "open", "bytes"])

    clips = saved(rows.select("key", "data").dropDuplicates(["key"]).join(unsure, "key")
                  .mapInArrow(clip, "key long, first long, open boolean, bytes binary"), "clips")

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in small_batches(batches):
            clip, begin, end, core = common_cores(some.column("bytes").to_pylist(), length, run)
            clip = pa.array(clip)
            yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), some.column("key").take(clip),
                                              some.column("first").take(clip), pa.array(begin), pa.array(end)],
                                             ["core", "key", "first", "begin", "end"])

    blocks = saved(clips.select("key", "first", "bytes").mapInArrow(cores, "core long, key long, first long, begin long, end long"), "cores")
    shared = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core", F.lit(True).alias("again"))
    open_blocks = (join_lookup(blocks, shared, "core", F.struct("key", "first", "begin"), "inner").groupBy("key", "first")
                   .agg(F.collect_list(F.struct("begin", "end")).alias("blocks")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in small_batches(batches):
            hashes, offset, _ = joined(some.column("bytes").to_pylist())
            places = [np.concatenate([np.arange(block["begin"], block["end"]) for block in blocks])
                      for blocks in some.column("blocks").to_pylist()]
            clip, place = np.repeat(np.arange(len(places)), list(map(len, places))), np.concatenate(places)
            at, clip = offset[clip] + place, pa.array(clip)
            first = some.column("first").take(clip).to_numpy() + place
            yield pa.RecordBatch.from_arrays([pa.array(hashes.of(at, at + length).view(np.int64)), some.column("key").take(clip),
                                              pa.array(first), some.column("open").take(clip)], ["window", "key", "first", "open"])

    single = saved(clips.join(open_blocks, ["key", "first"])
                   .mapInArrow(windows, "window long, key long, first long, open boolean"), "windows")
    discard(unsure, clips, blocks)
    twice = single.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window", F.lit(True).alias("again"))
    more = (join_lookup(single.where("open"), twice, "window", F.struct("key", "first"), "inner")
            .select("key", "first", (F.col("first") + length).alias("end")))
    spans = saved(covered.unionByName(more).groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans")), "spans")
    discard(covered, single)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for data, spans in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist()):
                parts, at, removed, runs = [], 0, 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in spans or []):
                    if first > at or not runs:
                        parts.append(data[at:first])
                        runs += 1
                    removed += max(0, end - max(at, first))
                    at = max(at, end)
                kept.append(b"".join([*parts, data[at:]]))
                counts.append((len(data), removed, runs))
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *numbers],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = dict(plain.dtypes)["doc_id"]
    return (rows.join(spans, "key", "left").select("doc_id", "data", "spans")
            .mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
