"""Near-duplicate embeddings by product quantisation.

Vectors stand in inverted lists around coarse centroids; each goes to its
PROBES nearest lists and is compared there. In a list the vectors' residuals
are coded by subspaces. A table of distances from a query's own residual to all
codes gives its distance to every member by adding a few entries. A member is
left out only if this distance, less the member's own coding error, is too far for a
link. The exact cosine of the rest decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.components import connected_components
from gridmetrics.llm.tables import among, read_texts, stored

LEAST_COSINE = 0.93
#: Vectors that the index is fitted on at most, chosen by a hash of their id, and the least of one length that get an index.
SAMPLE_VECTORS, LEAST_SAMPLE = 20_000, 200
#: Vectors for each coarse list, and the bounds of the number of lists.
VECTORS_A_LIST, LEAST_LISTS, MOST_LISTS = 4_096, 16, 1_024
#: Two vectors meet if their PROBES nearest lists have one in common. Of pairs with the least cosine,
#: 99 % do so among 64 lists and 93 % among 1,024 (measured on random directions in 64 dimensions).
PROBES = 3
SUBSPACES, CODES = 8, 256
#: Vectors of a list that one task compares with as many others; longer lists are dealt out in such blocks.
BLOCK = 8_192
#: Long lists up to which their sizes are sent to every task.
SENT_LISTS = 500_000
QUERIES_AT_ONCE = 256


def centres(vectors: np.ndarray, count: int, steps: int = 10, seed: int = 7) -> np.ndarray:
    """Centres of `count` clusters (fewer if there are fewer vectors) by k-means."""
    found = vectors[np.random.default_rng(seed).permutation(len(vectors))[:count]].copy()
    for _ in range(steps):
        own = nearest(vectors, found, 1)[:, 0]
        sizes = np.bincount(own, minlength=len(found))
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(vectors[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
        found[filled] = sums / sizes[filled, None]
    return found


def nearest(vectors: np.ndarray, to: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the `count` nearest rows of `to`, the nearest first."""
    distance = (to**2).sum(1) - 2 * vectors @ to.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count] if count > 1 else distance.argmin(1)[:, None]


class Index:
    """Coarse centroids and one code book of residuals for each subspace, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.centroids = centres(sample, lists)
        residuals = sample - self.centroids[nearest(sample, self.centroids, 1)[:, 0]]
        self.spans = [part for part in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(part)]
        self.books = [centres(residuals[:, span], CODES) for span in self.spans]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each residual, one for each subspace, and the length of what they miss."""
        codes = np.stack([nearest(residuals[:, s], book, 1)[:, 0] for s, book in zip(self.spans, self.books, strict=True)])
        missed = sum(((residuals[:, s] - book[own]) ** 2).sum(1) for s, book, own in zip(self.spans, self.books, codes, strict=True))
        return codes, np.sqrt(missed)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each query's own residual from each coded one, by table lookup."""
        total = np.zeros((len(residuals), codes.shape[1]), dtype=np.float32)
        for span, book, own in zip(self.spans, self.books, codes, strict=True):
            part = residuals[:, span]
            table = (part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T
            total += table[:, own]
        return np.sqrt(np.maximum(total, 0))


def fit_indexes(vectors: DataFrame) -> dict[int, Index]:
    """An index for each length that is common in a bounded sample; vectors of other lengths share one list."""
    total = vectors.count()
    sample = vectors.where(among("vec_id", SAMPLE_VECTORS, total)).select("embedding").toArrow()["embedding"].to_pylist()
    lists = min(MOST_LISTS, max(LEAST_LISTS, total // VECTORS_A_LIST))
    lengths, counts = np.unique([len(v) for v in sample], return_counts=True)
    return {
        int(length): Index(unit([v for v in sample if len(v) == length]).astype(np.float32), lists)
        for length, count in zip(lengths, counts, strict=True)
        if count >= LEAST_SAMPLE
    }


def unit(vectors) -> np.ndarray:
    """Rows of length 1 in double precision, also for very large or small values."""
    vectors = np.asarray(vectors, dtype=np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _in_lists(indexes: dict[int, Index], batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with vectors of one length each, these vectors, and the numbers of their lists in ascending order."""
    lengths = batch.column("embedding").value_lengths().to_numpy()
    for length in map(int, np.unique(lengths)):
        own = batch.filter(pa.array(lengths == length))
        vectors = own.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        lists = np.zeros((len(vectors), 1), dtype=np.int64)
        if length in indexes:
            lists = np.sort(nearest(unit(vectors).astype(np.float32), indexes[length].centroids, PROBES), axis=1)
        yield own, vectors, lists


def _names(vectors: np.ndarray, lists: np.ndarray) -> pa.Array:
    """A list's name holds its vectors' length and its number in the last 16 bits."""
    return pa.array((vectors.shape[1] << 16) + lists.ravel())


def list_sizes(vectors: DataFrame, indexes: dict[int, Index]) -> DataFrame:
    """About how many different vectors each (label, list) has, for those with more than one BLOCK."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, found, lists in _in_lists(indexes, batch):
                rows = own.select(["label", "print"]).take(pa.array(np.repeat(np.arange(len(found)), lists.shape[1])))
                yield pa.RecordBatch.from_arrays([*rows.columns, _names(found, lists)], ["label", "print", "list"])

    named = vectors.select("label", "embedding", F.xxhash64("embedding").alias("print"))
    found = named.mapInArrow(name, "label long, print long, list long").groupBy("label", "list")
    blocks = F.ceil(F.approx_count_distinct("print") / BLOCK).alias("blocks")
    return stored(found.agg(blocks).where("blocks > 1"), "long-lists")


def inverted_lists(classes: DataFrame, indexes: dict[int, Index]) -> DataFrame:
    """Every vector of `classes` (label, embedding, id, copies) once for each of its lists."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, found, lists in _in_lists(indexes, batch):
                rows = np.repeat(np.arange(len(found)), lists.shape[1])
                columns = own.select(["label", "id", "copies"]).take(pa.array(rows)).columns
                packed = [pa.array([row.tobytes() for row in part]).take(pa.array(rows)) for part in (found, lists.astype("<u2"))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, _names(found, lists), *packed], ["label", "id", "copies", "list", "vector", "lists"]
                )

    return classes.mapInArrow(place, "label long, id long, copies long, list long, vector binary, lists binary")


def _numbers(column: pa.ChunkedArray, rows: int, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(rows, -1)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of a[k] and b[k] the same root, the smallest, for every k."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root[:] = root[root]


def _compare(indexes: dict[int, Index]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Links within one list, or between two blocks of a long one."""

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        _, name, upper, lower = (part.as_py() for part in key)
        length, number = name >> 16, name & 0xFFFF
        group = group.sort_by("id")
        n = len(group)
        copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
        lists = _numbers(group["lists"], n, "<u2").astype(np.int64)
        exact = unit(_numbers(group["vector"], n, "<f4" if len(group["vector"][0].as_py()) == 4 * length else "<f8"))
        queries, members = np.flatnonzero(block == upper), np.flatnonzero(block == lower)
        index = indexes.get(length)
        if index:
            residuals = exact.astype(np.float32) - index.centroids[number]
            codes, missed = index.encode(residuals[members])
            # No link is lost here: a code lies as far from its vector as `missed` says.
            reach = np.sqrt(2 - 2 * LEAST_COSINE) + missed + 1e-3
        links, root = np.zeros(n, dtype=np.int64), np.arange(n)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            own, others = queries[at : at + QUERIES_AT_ONCE], members
            if index:
                near = index.distances(residuals[own], codes) <= reach
                some = near.any(axis=0)
                near, others = near[:, some], members[some]
            cosine = exact[own] @ exact[others].T
            a, b = np.nonzero(cosine >= LEAST_COSINE if not index else near & (cosine >= LEAST_COSINE))
            a, b = own[a], others[b]
            # A pair that meets in several lists counts in the first of them.
            shared = (lists[a][:, :, None] == lists[b][:, None, :]).any(axis=2)
            counts = (a != b) & (np.where(shared, lists[a], 1 << 16).min(axis=1, initial=1 << 16) == number)
            a, b = a[counts], b[counts]
            np.add.at(links, a, copies[b])
            if upper != lower:
                np.add.at(links, b, copies[a])
            unite(root, a, b)
        linked = np.flatnonzero(links)
        ids = group["id"].to_numpy()
        return pa.table({"id": ids[linked], "links": links[linked], "first": ids[root[linked]]})

    return compare


def near_embeddings(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of `embeddings` (vec_id, embedding, label).

    Vectors are linked if they have the same label and length and a cosine of at
    least LEAST_COSINE. n_links counts the other rows that a row is linked to,
    component_id is the smallest vec_id that links lead to, its own included. Equal
    vectors are compared as one. Rows without vec_id or label link with nothing, nor
    do vectors that are NULL, empty, zero or hold a NULL or non-finite number. An
    empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    valid = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    indexes = fit_indexes(valid)
    long_lists = list_sizes(valid, indexes)
    if long_lists.count() <= SENT_LISTS:
        long_lists = F.broadcast(long_lists)
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (
        inverted_lists(classes, indexes)
        .join(long_lists, ["label", "list"], "left")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"upper": F.least("block", "other"), "lower": F.greatest("block", "other")})
        .drop("blocks", "other")
    )
    links = stored(
        placed.groupBy("label", "list", "upper", "lower").applyInArrow(_compare(indexes), "id long, links long, first long"),
        "vector-links",
    )
    components = connected_components(links.select(F.col("id").alias("a"), F.col("first").alias("b")))
    # What equal vectors have in common is found by two hashes, so that the vectors stay where they are.
    prints = [F.xxhash64(F.lit(k), "embedding").alias(f"print_{k}") for k in (1, 2)]
    keys = ["label", "print_1", "print_2"]
    told = (
        valid.select("vec_id", "label", *prints)
        .groupBy(*keys)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .where("copies > 1 OR links > 0")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            *keys,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    known = F.when(usable & F.col("vec_id").isNotNull(), F.col("label")).alias("label")
    return vectors.select("vec_id", known, *prints).join(told, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def run_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector of the folder; one vector of each group is kept."""
    found = near_embeddings(read_texts(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
