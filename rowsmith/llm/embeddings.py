"""Link near-equal embeddings with a forest of random-projection trees."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import column, components, join_lookup, saved
from rowsmith.llm.near_text import cells, shared_items
from rowsmith.sources.tables import read_table

MIN_COSINE = 0.9
#: There are at least so many trees, and more where planted pairs at the threshold need them for this recall.
TREES, RECALL = 8, 0.999
#: Splits aim at leaves of ``LEAF`` vectors; larger ones than ``BLOCK`` are compared in blocks, each pair of blocks by itself.
LEAF, BLOCK = 400, 1_500
#: The first splits are fitted to a sample of so many vectors or bytes, later ones to one of each leaf that is still large.
SAMPLE, SAMPLE_BYTES, LEAF_SAMPLE = 20_000, 64 << 20, 4_000
#: Fewer sampled vectors than this say too little about where to split.
FEW = 16


@dataclass
class Tree:
    """Splits of the unit sphere: node ``n`` has the children ``2n`` and ``2n + 1``.

    A vector goes left up to ``high`` and right from ``low``, so those between go both ways.
    Nodes without a split are leaves. ``large`` holds the expected number of vectors of leaves
    that should be split further, but had too few sampled vectors.
    """

    directions: np.ndarray
    splits: dict[int, tuple[float, float]] = field(default_factory=dict)
    large: dict[int, float] = field(default_factory=dict)

    @classmethod
    def grow(cls, sample: np.ndarray, scale: float, min_cosine: float, leaf: int, seed: int) -> Tree:
        """``scale``: vectors in the whole table for each one in ``sample``."""
        depth = max(0, int(np.log2(max(1, len(sample)) / 8)) + 4)
        directions = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        # the overlap's half width, in parts of how far linked vectors may lie apart along a direction
        margin = 0.35 * np.sqrt((2 - 2 * min_cosine) / sample.shape[1])
        tree, open_ = cls(directions), [(1, 0, sample)]
        while open_:
            node, level, rows = open_.pop()
            if len(rows) * scale <= leaf:
                continue
            if level == depth or len(rows) < FEW:
                if max(1, len(rows)) * scale > 4 * leaf:
                    tree.large[node] = max(1, len(rows)) * scale
                continue
            at = rows @ directions[level]
            middle = np.median(at)
            left, right = at <= middle + margin, at >= middle - margin
            if max(left.mean(), right.mean()) > 0.9:  # too dense to split: its blocks are compared
                continue
            tree.splits[node] = (middle - margin, middle + margin)
            open_ += [(2 * node, level + 1, rows[left]), (2 * node + 1, level + 1, rows[right])]
        return tree

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row's number and a leaf that it falls into."""
        found, open_ = [], [(1, 0, np.arange(len(vectors)))]
        while open_:
            node, level, rows = open_.pop()
            if node not in self.splits:
                found.append((rows, np.full(len(rows), node)))
            elif len(rows):
                low, high = self.splits[node]
                at = vectors[rows] @ self.directions[level]
                open_ += [(2 * node, level + 1, rows[at <= high]), (2 * node + 1, level + 1, rows[at >= low])]
        rows, nodes = zip(*found)
        return np.concatenate(rows), np.concatenate(nodes)

    def place(self, vectors: np.ndarray, label: int) -> pd.DataFrame:
        """``row``, ``node`` and ``large`` (0 for final leaves) of all leaves; ``label`` tells trees apart."""
        rows, nodes = self.leaves(vectors)
        large = pd.Series(nodes).map(self.large).fillna(0.0).to_numpy(np.float64)
        return pd.DataFrame({"row": rows, "node": labels(nodes, label), "large": large})


def labels(nodes: np.ndarray, label: int) -> np.ndarray:
    """Names of a tree's nodes that differ from those of all other trees, whose ``label`` differs."""
    return pd.util.hash_array(nodes.astype(np.uint64) ^ np.uint64(label % (1 << 64))).view(np.int64)


def unit(packed: pd.Series | list[bytes], dtype: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def parted(tree: Tree, sample: np.ndarray, min_cosine: float) -> float:
    """The share of pairs at exactly ``min_cosine`` that do not meet in ``tree``.

    Each pair is a vector of ``sample`` and one planted next to it in a random direction.
    """
    some = sample[:2_000]
    aside = np.random.default_rng(len(some)).normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    places = [set(zip(*map(np.ndarray.tolist, tree.leaves(v))))
              for v in (some, min_cosine * some + np.sqrt(1 - min_cosine ** 2) * aside)]
    return 1 - len({row for row, _ in places[0] & places[1]}) / len(some)


def grow_forest(sample: np.ndarray, scale: float, min_cosine: float, leaf: int, recall: float = RECALL) -> list[Tree]:
    """As many trees as pairs at ``min_cosine`` need to meet in one of them with a chance of ``recall``.

    Leaves that are still large will be split further, so the loss in a first tree is raised to
    what its missing levels would add.
    """
    first = Tree.grow(sample, scale, min_cosine, leaf, 0)
    if not first.splits and not first.large:
        return [first]  # all vectors are compared
    levels = 1 + np.log2(max(1.0, max(first.large.values(), default=0) / leaf)) / max(1, np.log2(len(sample) / FEW))
    missed = 1 - (1 - parted(first, sample, min_cosine)) ** levels
    trees = max(TREES, int(np.ceil(np.log(1 - recall) / np.log(np.clip(missed, 1e-9, 0.999)))))
    return [first] + [Tree.grow(sample, scale, min_cosine, leaf, seed) for seed in range(1, trees)]


def split_further(large: DataFrame, dtype: str, min_cosine: float, leaf: int, seed: int,
                  sample: int = LEAF_SAMPLE) -> DataFrame:
    """Split large leaves once more, each by a tree of its own that is fitted to a sample of it.

    ``large`` has a row for each vector and leaf: ``content``, ``dims``, ``packed``, ``node`` and
    ``large``, the leaf's expected size, and so has the result. Vectors follow their leaf's tree
    in the sorted stream of a partition, and leaves are dealt over several, so none is held whole.
    """
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        scale = max(1.0, rows["large"].iloc[0] / sample)
        tree = Tree.grow(unit(rows["packed"], dtype), scale, min_cosine, leaf, abs(int(key[0])) + seed)
        return pd.DataFrame({"node": [key[0]], "dims": [key[1]], "tree": [pickle.dumps(tree)]})

    chance = F.pmod(F.xxhash64("content", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    trees = (large.where(chance * F.col("large") < sample).groupBy("node", "dims")
             .applyInPandas(fit, "node long, dims int, tree binary"))
    parts = int(large.agg(F.max("large")).first()[0] / 100_000) + 1
    stream = (large.withColumn("part", F.pmod(F.xxhash64("content"), F.lit(parts)))
              .unionByName(trees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))),
                           allowMissingColumns=True)
              .repartition("node", "dims", "part").sortWithinPartitions("node", "dims", "part", F.col("tree").isNull()))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, tree = None, None
        for batch in batches:
            for key, rows in batch.groupby(["node", "dims"], sort=False):
                fitted = rows["tree"].dropna()
                if len(fitted):
                    at, tree = key, pickle.loads(fitted.iloc[0])
                rows = rows[rows["tree"].isna()]
                if len(rows):
                    # no vector of a leaf much smaller than expected may have been sampled
                    own = tree if at == key else Tree(np.zeros((0, key[1])))
                    placed = own.place(unit(rows["packed"], dtype), int(key[0]))
                    yield (rows[["content", "dims", "packed"]].iloc[placed["row"]]
                           .assign(node=placed["node"].to_numpy(), large=placed["large"].to_numpy()))

    return stream.mapInPandas(route, "content string, dims int, packed binary, node long, large double")


def placed_vectors(vectors: DataFrame, dtype: str, min_cosine: float, leaf: int = LEAF, sample: int = SAMPLE,
                   leaf_sample: int = LEAF_SAMPLE) -> DataFrame:
    """``vectors`` (``content``, ``dims``, ``copies``, ``packed``) with ``nodes``: their leaves in all trees."""
    total, longest = vectors.agg(F.count(F.lit(1)), F.max(F.length("packed"))).first()
    sample = max(4 * FEW, min(sample, SAMPLE_BYTES // (longest or 1)))
    scale = max(1.0, total / sample)
    chosen: dict[int, list[bytes]] = {}
    for row in vectors.select("dims", "packed").orderBy(F.xxhash64("content")).limit(sample).collect():
        chosen.setdefault(row["dims"], []).append(row["packed"])
    forest = vectors.sparkSession.sparkContext.broadcast({
        dims: grow_forest(unit(rows, dtype), scale, min_cosine, leaf) for dims, rows in chosen.items()})

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                # lengths too rare to be sampled
                trees = forest.value.get(dims) or [Tree(np.zeros((0, dims)), {}, {1: scale} if scale > 4 * leaf else {})]
                matrix, names = unit(rows["packed"], dtype), labels(np.arange(len(trees)), dims << 32)
                placed = pd.concat([tree.place(matrix, int(name)) for tree, name in zip(trees, names)])
                placed = placed.sort_values("row", kind="stable")
                ends = np.searchsorted(placed["row"], np.arange(1, len(rows)))
                yield rows.assign(nodes=np.split(placed["node"].to_numpy(), ends),
                                  large=np.split(placed["large"].to_numpy(), ends))

    placed = saved(vectors.mapInPandas(route, "content string, dims int, copies long, packed binary, "
                                              "nodes array<long>, large array<double>"), "leaves")
    left = (placed.select("content", "dims", "packed", F.explode(F.arrays_zip("nodes", "large")).alias("at"))
            .select("content", "dims", "packed", F.col("at.nodes").alias("node"), "at.large").where("large > 0"))
    final, seed = [], 0
    while not left.isEmpty():
        seed += 1
        split = saved(split_further(left, dtype, min_cosine, leaf, seed, leaf_sample), "leaves")
        final.append(split.where("large = 0").select("content", "node"))
        left = split.where("large > 0")
    first = F.expr("transform(filter(arrays_zip(nodes, large), x -> x.large = 0), x -> x.nodes)")
    placed = placed.withColumn("nodes", first).drop("large")
    if not final:
        return placed
    later = final[0]
    for more in final[1:]:
        later = later.unionByName(more)
    later = later.groupBy("content").agg(F.collect_list("node").alias("later"))
    return saved(placed.join(later, "content", "left")
                 .withColumn("nodes", F.concat("nodes", F.coalesce("later", F.array().cast("array<long>")))).drop("later"),
                 "leaves")


def links_in_cell(cell: pa.Table, dtype: str, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the copies that it links to, and the first row that links lead to.

    Pairs that also share a leaf of a smaller name are left to that one.
    """
    own, copies = cell.column("own").to_numpy(), cell.column("copies").to_numpy()
    node, low, high = (cell.column(k)[0].as_py() for k in ("node", "low", "high"))
    first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
    matrix = unit(cell.column("packed").to_pylist(), dtype)
    links = matrix[first] @ matrix[second].T >= min_cosine
    if low == high:
        np.fill_diagonal(links, False)
    linked, root = np.zeros(len(own), np.int64), np.arange(len(own))
    some, others = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    if not len(some):
        return linked, root
    nodes = cell.column("nodes").combine_chunks()
    names, ends = nodes.values.to_numpy(), nodes.offsets.to_numpy()
    used = np.union1d(first[some], second[others])
    earlier = [names[ends[i]:ends[i + 1]] for i in used]
    met = shared_items([e[e < node] for e in earlier], np.searchsorted(used, first[some]),
                       np.searchsorted(used, second[others])) > 0
    links[np.ix_(some, others)] &= ~met
    if low != high:
        linked[second] = copies[first] @ links
    linked[first] = links @ copies[second]
    a, b = np.nonzero(links)
    a, b = first[a], second[b]
    while True:
        nearer = root.copy()
        np.minimum.at(nearer, a, root[b])
        np.minimum.at(nearer, b, root[a])
        nearer = nearer[nearer]
        if (nearer == root).all():
            return linked, root
        root = nearer


def near_links(placed: DataFrame, dtype: str, min_cosine: float) -> DataFrame:
    """Compare all vectors that share a leaf.

    Returns, for each vector and leaf with links, ``content``, ``root`` (a vector that links lead
    to) and ``linked`` (the vectors it links to). Pairs never leave the task that compares them.
    """
    at = placed.withColumn("node", F.explode("nodes"))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    large = saved(at.groupBy("node").agg(blocks).where("blocks > 1"), "large-leaves")
    dealt = (at.join(large, "node", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            linked, root = links_in_cell(cell, dtype, min_cosine)
            some, content = np.flatnonzero(linked), cell.column("content").combine_chunks()
            if len(some):
                yield pa.RecordBatch.from_arrays([content.take(pa.array(some)), content.take(pa.array(root[some])),
                                                  pa.array(linked[some])], ["content", "root", "linked"])

    return (dealt.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "content")
            .mapInArrow(compare, "content string, root string, linked long"))


def link_embeddings(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link where their cosine is at least ``min_cosine``. Equal vectors are handled as one
    that counts for all. Each tree splits the distinct ones by random projections, with overlaps,
    until leaves are small whatever the table's size; those in a common leaf are compared. Cosines
    are computed in double precision, so no link is false; a link is missed only if all trees part
    its ends. Components are joined by links, and the smallest id of each is ``component_id`` and
    is ``kept``.

    Null, empty and all-zero vectors and those with null or non-finite components have no
    links, nor do vectors of different lengths link. Ids are whole numbers; rows with a null id
    are returned without links or component. Rows that repeat an id count as vectors of their own.
    Other columns are ignored, whatever their names.
    """
    kind = column(table, embedding)
    dtype = "<f4" if dict(table.dtypes)[embedding] == "array<float>" else "<f8"
    rows = table.select(column(table, vec_id).cast("long").alias("vec_id"), kind.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("content", F.when(usable, F.md5(F.col("embedding").cast("string"))))

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.asarray(v, dtype).tobytes())

    distinct = saved(rows.where("content is not null").groupBy("content")
                     .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("e"))
                     .select("content", "id", "copies", F.size("e").alias("dims"), packed("e").alias("packed")), "vectors")
    placed = placed_vectors(distinct.select("content", "dims", "copies", "packed"), dtype, min_cosine)
    links = saved(near_links(placed, dtype, min_cosine), "vector-links")
    joined = components(links.select(F.col("content").alias("a"), F.col("root").alias("b")))
    facts = saved(distinct.select("content", "id", "copies")
                  .join(links.groupBy("content").agg(F.sum("linked").alias("linked")), "content", "left")
                  .join(joined.withColumnRenamed("node", "content"), "content", "left")
                  .withColumn("component", F.coalesce("component", "content")), "vector-classes")
    least = facts.groupBy("component").agg(F.min("id").alias("component_id"))
    known = (join_lookup(facts, least, "component", F.col("content"))
             .select("content", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    out = join_lookup(rows.select("vec_id", "content"), known, "content", F.col("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      (F.col("vec_id") == component).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
