"""Find stretches of text that repeat themselves, as generated text does when it is stuck.

A run is a longest stretch of words in which the words ``period`` apart are identical. Inside a
run, every period starts a Lyndon word (one that sorts before all its own endings) under the
order of words or under its reverse. Grouping positions by their longest Lyndon word, the first
phase of a suffix sorter, gives these words for a whole text; two equal ones side by side are then
extended to both sides as far as the words agree.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm.common import column

SHORTEST = 6
TIMES = 4
#: Words that are searched together; a longer text is taken alone.
TOGETHER = 200_000


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each position.

    Positions start in groups by symbol, and groups are finished from the highest to the lowest.
    The positions of a finished group share a word w. The nearest unfinished position to the left
    has a word that ends where w, or a row of equal ws, begins: it takes them in, and moves with
    all that do likewise to a new group just above its old one, more ws higher.
    """
    n = len(symbols)
    order = {symbol: g for g, symbol in enumerate(sorted(set(symbols)))}
    group = [order[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in order]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # nearest unfinished position at or before i - 1 is found from left[i]; 0 stands for none
    left = list(range(n + 1))
    current = len(members) - 1
    while current >= 0:
        here = [i for i in members[current] if group[i] == current]
        for i in here:
            left[i + 1] = i
        taken: Counter[int] = Counter()
        for i in here:
            at = i
            while left[at] != at:
                left[at] = left[left[at]]
                at = left[at]
            if at:
                taken[at - 1] += 1
        moving = defaultdict(list)
        for i, times in taken.items():
            moving[times, group[i]].append(i)
        for times, old in sorted(moving, reverse=True):
            new = len(members)
            members.append(moving[times, old])
            length.append(length[old] + times * length[current])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for i in members[new]:
                group[i] = new
        current = below[current]
    return [length[g] for g in group]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many symbols two sequences have in common from their start."""
    most, begin, size = min(len(a), len(b)), 0, 32
    while begin < most:
        end = min(begin + size, most)
        differ = a[begin:end] != b[begin:end]
        if differ.any():
            return begin + int(differ.argmax())
        begin, size = end, size * 4
    return most


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` symbols and ``times`` periods: (start, length, period), sorted.

    ``times`` must be at least 3, so that a run holds two whole Lyndon words one after the other.
    """
    found = set()
    for ordered in (symbols, -symbols):
        word = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        begin = np.flatnonzero(np.arange(len(word)) + 2 * word <= len(word))
        period = word[begin]
        twice = ((word[begin + period] == period) & (symbols[begin] == symbols[begin + period])
                 & (symbols[begin + period - 1] == symbols[begin + 2 * period - 1]))
        searched: dict[int, int] = {}
        for i, p in zip(begin[twice].tolist(), period[twice].tolist()):
            if i + 2 * p <= searched.get(p, 0):
                continue  # inside the last run of this period
            end = i + p + agreement(symbols[i:], symbols[i + p:])
            start = i - agreement(symbols[:i][::-1], symbols[:i + p][::-1])
            searched[p] = end
            if end - start >= max(shortest, times * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_stretches(symbols: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Stretches (begin, end) outside of which no text can have a run of three periods or more.

    In a run of six words and four periods, any four words in a row occur again within the run. So
    words that no repeated four cover are put aside, and what is left is split there and searched
    again, until nothing more is put aside. Fours are counted by hash: an accidental match only
    leaves a stretch longer. ``text`` is the number of the text that each word belongs to.
    """
    place, stretch, seed = np.arange(len(symbols)), text, 0
    while len(place) >= shortest:
        word = symbols[place].astype(np.uint64)
        mixed = stretch.astype(np.uint64)[:-3] + np.uint64(seed)
        for k in range(4):
            mixed = (mixed ^ word[k:len(word) - 3 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        whole = stretch[3:] == stretch[:-3]
        bucket = (mixed >> np.uint64(20)).astype(np.int64) % (8 * len(word))
        often = whole & (np.bincount(bucket[whole], minlength=8 * len(word))[bucket] > 1)
        covered = np.zeros(len(word), bool)
        for k in range(4):
            covered[k:len(word) - 3 + k] |= often
        kept, of = place[covered], stretch[covered]
        if len(kept) == 0:
            return []
        cut = np.append(True, (np.diff(kept) > 1) | (np.diff(of) != 0))
        number = np.cumsum(cut) - 1
        long = np.bincount(number)[number] >= shortest
        if len(place) == np.count_nonzero(long):
            begins = np.flatnonzero(cut)
            return list(zip(kept[begins].tolist(), (kept[np.append(begins[1:], len(kept)) - 1] + 1).tolist()))
        place, stretch, seed = kept[long], number[long], seed + 1
    return []


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Each text's runs of words, by place in the text."""
    number = {word: i for i, word in enumerate(dict.fromkeys(word for words in texts for word in words), 1)}
    sizes = [len(words) for words in texts]
    symbols = np.fromiter((number[word] for words in texts for word in words), np.int64, sum(sizes))
    text = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum([0, *sizes])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for begin, end in repeating_stretches(symbols, text):
        own = int(text[begin])
        shift = begin - int(begins[own])
        found[own] += [(start + shift, length, period) for start, length, period in find_runs(symbols[begin:end])]
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, of each run only its first period."""
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        words = list(compress(words, (np.cumsum(drop)[:-1] == 0).tolist()))
    return b" ".join(words)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's runs of at least six words and four periods, and the text without the repeats.

    Words are parted by ASCII white space. Returns ``doc_id``, ``runs`` (``start`` in words,
    ``length`` and ``period``, by start and period) and ``collapsed``: the words that no run
    repeats, joined by blanks. Null and empty texts have no runs and collapse to ''. Each row is
    taken for itself, repeated or not; an empty table gives no rows; other columns are ignored.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    plain = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").alias("text"))
    schema = T.StructType([plain.schema["doc_id"], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_of_bytes, begin = batch.column("text").cast(pa.binary()), 0
            while begin < batch.num_rows:
                texts, size = [], 0
                while begin + len(texts) < batch.num_rows and size < TOGETHER:
                    texts.append((column_of_bytes[begin + len(texts)].as_py() or b"").split())
                    size += len(texts[-1])
                runs = runs_of_texts(texts)
                flat = np.array([r for of_text in runs for r in of_text], np.int64).reshape(-1, 3)
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                rows = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
                collapsed = pa.array(list(map(without_repeats, texts, runs)), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, len(texts)),
                                                  pa.ListArray.from_arrays(pa.array(offsets), rows), collapsed], schema.names)
                begin += len(texts)

    return plain.mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its longest run, and checksums of all its runs and of its collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    length = -F.col("_longest.less")
    return (collapse_runs(docs).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
                    length.alias("length"), F.col("_longest.period").alias("period"),
                    F.expr("(-_longest.less * 1000) div _longest.period").alias("exponent_milli"),
                    F.sha2(F.concat(lines, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
