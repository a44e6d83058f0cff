"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A sketch hashes each paragraph's digest into one cell of each of three tables. A cell holds how
many digests fell into it and their exclusive or, so sketches subtract cell by cell; what the
texts share cancels, and peeling the rest recovers the digests in which they differ. Only
built-in functions are used, and each text's cells stay in one partition throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.llm.common import saved
from rowsmith.sources.tables import read_table

TABLES = 3
#: Cells in each table of a fingerprint. Comparisons take as many as the texts have parts, if that is
#: more; a failed one is repeated with ``GROWTH`` times as many.
CELLS, GROWTH = 12, 4
#: Times that every table is searched for cells with a single digest.
SWEEPS = 4
#: Parts end at line ends and after sentences, whatever follows. Some scripts put no space between sentences.
PART_END = r"\n+|(?<=[.!?\u2026\u061F\u06D4\u0964][\"'\u201D\u2019\u00BB)\]]?)\s+|(?<=[\u3002\uFF01\uFF1F])"
#: A longer sentence is cut too, but not within so many characters from its start ...
UNCUT = 120
#: ... and only before words whose hash is the least among so many words on either side.
NEIGHBOURS = 5
#: A word; of runs without spaces, each character, but for the last 32.
WORD = r"\s*(?:\S(?=\S{32})|\S+)|\s+"


def with_check(top: Column) -> Column:
    """48 bits of a hash, with 16 bits that are derived from them."""
    top = top.bitwiseAND(F.lit(-65536))
    return top.bitwiseOR(F.xxhash64(top).bitwiseAND(F.lit(65535)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def cut_long(sentence: Column) -> Column:
    """The parts of a long sentence, cut before words that the words around them choose.

    So equal stretches are cut alike wherever they stand, and one that repeats is cut in each repeat.
    """
    def cut(words: Column, hashes: Column) -> Column:
        def marked(word: Column, i: Column) -> Column:
            first = F.greatest(i - NEIGHBOURS, F.lit(0))
            least = F.array_min(F.slice(hashes, first + 1, i + NEIGHBOURS + 1 - first))
            return F.when(F.get(hashes, i) == least, F.concat(F.lit("\n"), word)).otherwise(word)
        return F.split(F.array_join(F.transform(words, marked), ""), "\n")

    words = F.regexp_extract_all(F.substring(sentence, F.lit(UNCUT + 1), F.length(sentence)), F.lit(WORD), F.lit(0))
    rest = bound(words, lambda w: bound(F.transform(w, lambda x: F.xxhash64(F.trim(x))), lambda h: cut(w, h)))
    return bound(rest, lambda r: F.concat(F.array(F.concat(F.substring(sentence, 1, UNCUT), r[0])), F.slice(r, F.lit(2), F.size(r))))


def parts(text: Column) -> Column:
    """The distinct sentences and lines of a text, long ones in pieces; none for a null or empty text."""
    whole = F.array_distinct(F.split(F.coalesce(text, F.lit("")), PART_END))
    pieces = F.flatten(F.transform(whole, lambda s: F.when(F.length(s) > UNCUT, cut_long(s)).otherwise(F.array(s))))
    return F.filter(F.array_distinct(pieces), lambda p: p != "")


def digests(text: Column) -> Column:
    """The digests of a text's distinct parts."""
    return F.array_distinct(F.transform(parts(text), lambda p: with_check(F.xxhash64(p))))


def cell_of(digest: Column, table: Column | int, cells: Column) -> Column:
    table = F.lit(table) if isinstance(table, int) else table
    return (table * cells + F.pmod(F.xxhash64(digest, table), cells)).cast("int")


def sketch(sets: DataFrame, keys: list[str], cells: Column) -> DataFrame:
    """The cells (``cell``, ``n``, ``sum``) of each row's ``digests``; empty cells are left out.

    ``keys`` name the rows and hold what ``cells``, the size of each table, is made of. Partitioned by the first key, the sketches need no shuffle.
    """
    each = sets.select(*keys, F.explode("digests").alias("digest"))
    return (each.select(*keys, "digest", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))).alias("table"))
            .groupBy(*keys, cell_of(F.col("digest"), F.col("table"), cells).alias("cell"))
            .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("digest").alias("sum")))


def peel(difference: DataFrame, keys: list[str], cells: Column) -> DataFrame:
    """Recover the digests from subtracted sketches (``cell``, ``n``, ``sum``), and count them.

    ``keys`` hold what ``cells`` is made of. Returns a row of ``keys`` for each cell that could not
    be emptied, and one with ``cell`` -1 and the number of recovered digests, ``n``, if there are any.
    """
    state = difference.where("n <> 0 or sum <> 0").select(*keys, "cell", "n", "sum")
    for table in [*range(TABLES)] * SWEEPS:
        # a digest has one cell in this table, so it is taken out of the others once
        single = ((F.col("cell") >= 0) & (F.abs("n") == 1) & (with_check(F.col("sum")) == F.col("sum"))
                  & (cell_of(F.col("sum"), table, cells) == F.col("cell")))
        row = lambda cell, n, digest: F.struct(cell.cast("int").alias("cell"), n.cast("long").alias("n"), digest.alias("sum"))
        others = [row(cell_of(F.col("sum"), t, cells), -F.col("n"), F.col("sum")) for t in range(TABLES) if t != table]
        taken = F.array(row(F.lit(-1), F.lit(1), F.lit(0).cast("long")), *others)
        same = F.array(row(F.col("cell"), F.col("n"), F.col("sum")))
        state = (state.select(*keys, F.explode(F.when(single, taken).otherwise(same)).alias("row")).select(*keys, "row.*")
                 .groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("sum").alias("sum"))
                 .where("n <> 0 or sum <> 0"))
    return state.select(*keys, "cell", "n")


def differences(texts: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """How many paragraphs differ between columns of digests.

    ``texts`` has a unique ``key`` and the columns that ``pairs`` name. Returns ``key``, ``pair``
    (its place in the list) and ``differing``. Each round sketches the texts that are not yet
    settled with larger tables than the last.
    """
    settled, open_, growth, cells = [], None, 1, F.col("cells")
    sides = sorted({side for pair in pairs for side in pair})
    most = F.greatest(F.lit(CELLS), *[F.size(a) + F.size(b) for a, b in pairs])
    while True:
        todo = texts.select("key", (most * growth).alias("cells"), *sides)
        todo = todo.withColumn("wanted", F.lit([*range(len(pairs))])) if open_ is None else todo.join(open_, "key")
        sets = (todo.repartition("key")
                .select("key", "cells", "wanted", F.explode(F.array(*[
                    F.struct(F.lit(i).alias("side"), F.col(side).alias("digests")) for i, side in enumerate(sides)])).alias("set"))
                .select("key", "cells", "wanted", "set.*"))
        signs = F.filter(F.array(*[
            F.struct(F.lit(p).alias("pair"), F.lit(i).alias("of"), F.lit(sign).alias("sign"))
            for p, pair in enumerate(pairs) for i, side in enumerate(sides)
            for sign in ([1] if side == pair[0] else [-1] if side == pair[1] else [])]),
            lambda s: (s["of"] == F.col("side")) & F.array_contains("wanted", s["pair"]))
        subtracted = (sketch(sets, ["key", "cells", "wanted", "side"], cells)
                      .select("key", "cells", "cell", "n", "sum", F.explode(signs).alias("as"))
                      .groupBy("key", "cells", F.col("as.pair").alias("pair"), "cell")
                      .agg(F.sum(F.col("n") * F.col("as.sign")).alias("n"), F.bit_xor("sum").alias("sum")))
        found = saved(peel(subtracted, ["key", "cells", "pair"], cells).groupBy("key", "pair")
                      .agg(F.coalesce(F.max(F.when(F.col("cell") < 0, F.col("n"))), F.lit(0)).alias("differing"),
                           F.count_if(F.col("cell") >= 0).alias("stuck")), "peeled")
        settled.append(found.where("stuck = 0").select("key", "pair", "differing"))
        failed = found.where("stuck > 0")
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        open_, growth = failed.groupBy("key").agg(F.collect_set("pair").alias("wanted")), growth * GROWTH


def fingerprints(texts: DataFrame, sides: list[str]) -> DataFrame:
    """A string for each column of digests: its sketch's cells, each as its number, count and sum."""
    sets = texts.repartition("key").select("key", F.explode(F.array(*[
        F.struct(F.lit(i).alias("side"), F.col(side).alias("digests")) for i, side in enumerate(sides)])).alias("set"))
    code = F.concat(F.lpad(F.hex("cell"), 2, "0"), F.hex("n"), F.lit(":"), F.lpad(F.hex("sum"), 16, "0"))
    each = (sketch(sets.select("key", "set.*"), ["key", "side"], F.lit(CELLS)).groupBy("key", "side")
            .agg(F.array_join(F.sort_array(F.collect_list(code)), " ").alias("code")))
    return each.groupBy("key").agg(*[F.max(F.when(F.col("side") == i, F.col("code"))).alias(side) for i, side in enumerate(sides)])


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Shared paragraphs over all paragraphs of two texts, from their numbers; 1 for two empty texts."""
    differing = F.coalesce(differing, F.lit(0))
    return F.coalesce((a + b - differing) / F.nullif(a + b + differing, F.lit(0)), F.lit(1.0))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``own``) with the next id's ``text`` and ``own``, the first after the last.

    Ids are cut into ranges at some of the ids themselves, so the row after a range's last is
    known from its id alone and is sent to both ranges: one shuffle, and no range holds more
    than its share. Null ids come first; rows with equal ids are ordered by their texts' hashes.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    at = [i / parts for i in range(parts)]
    low, middle = docs.select(place.alias("place")).agg(F.min("place"), F.percentile_approx("place", at, 10_000)).first()
    starts = sorted({low, *(middle or [])} - {None}) or [0]
    coarse = F.size(F.filter(F.lit(starts[::64]), lambda s: s <= place))
    part = (coarse - 1) * 64 + F.size(F.filter(F.slice(F.lit(starts), (coarse - 1) * 64 + 1, F.lit(64)), lambda s: s <= place)) - 1
    first = F.get(F.lit(starts), F.col("part")) == place
    stay = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    visit = F.struct(F.pmod(F.col("part") - 1, F.lit(len(starts))).alias("part"), F.lit(True).alias("guest"))
    sent = (docs.withColumn("part", part).withColumn("to", F.explode(F.when(first, F.array(stay, visit)).otherwise(F.array(stay))))
            .select("doc_id", "text", "own", "to.*"))
    order = Window.partitionBy("part").orderBy("guest", place, F.xxhash64("text"))
    return (sent.withColumns({"next_text": F.lead("text").over(order), "next": F.lead("own").over(order), "row": F.row_number().over(order)})
            .where("not guest").withColumn("key", F.shiftleft(F.col("part").cast("long"), 32) + F.col("row")))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint each of ``docs`` (``doc_id``, ``text``) and a version whose second half is replaced.

    The last half of the code points, rounded down, gives way to as many (or all) from the start
    of the next document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the text's likeness to the edited text, ``near_edited``, and to the
    next document, ``near_next``. Null texts count as empty; rows stay as many as they are.
    """
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
    rows = saved(
        with_next_text(docs.withColumn("own", digests(F.col("text")))).withColumn("edited_text", edited)
        .select("key", "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
                F.xxhash64(text).alias("whole"), F.xxhash64("edited_text").alias("edited_whole"),
                "own", digests(F.col("edited_text")).alias("edited"),
                F.coalesce("next", F.array().cast("array<long>")).alias("next")), "digests")
    counts = differences(rows, [("own", "edited"), ("own", "next")]).groupBy("key").agg(
        *[F.max(F.when(F.col("pair") == i, F.col("differing"))).alias(f"differing_{i}") for i in (0, 1)])
    codes = fingerprints(rows, ["own", "edited"]).select("key", F.col("own").alias("code"), F.col("edited").alias("edited_code"))
    sizes = {side: F.size(side) for side in ("own", "edited", "next")}
    # the order and repeats of paragraphs show only in the hash of the whole text
    named = lambda whole, code: F.concat_ws(" ", F.lpad(F.hex(whole), 16, "0"), code)
    return (rows.join(codes, "key", "left").join(counts, "key", "left")
            .select("doc_id", "n_chars", "edited_sha256", named("whole", "code").alias("fingerprint"),
                    named("edited_whole", "edited_code").alias("edited_fingerprint"),
                    likeness(sizes["own"], sizes["edited"], F.col("differing_0")).alias("near_edited"),
                    likeness(sizes["own"], sizes["next"], F.col("differing_1")).alias("near_next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, and how alike these are."""
    return edited_likeness(read_table(spark, data_dir, "documents").select("doc_id", "text"))
