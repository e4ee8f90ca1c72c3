"""Find the vectors with the highest inner products, exactly, with an M-tree.

Vectors are dealt into cells around routing vectors, and each piece of a cell is
a tree: pages of rows around a routing row, under nodes that group the pages.
Pages keep the distances of their nearest and farthest row, their own distance
to the node, and the longest row. The inner product of q and v is
(|q|^2 + |v|^2 - |q - v|^2) / 2, so a lower bound of the distance is an upper
bound of the score, and the triangle inequality gives it without looking at a
row, often without looking at the page.

Every query searches its nearest cell first. The score of its k-th best row
there decides which other cells it has to visit. Within a tree it takes the most
promising pages first and ends when no page can hold a better row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.llm.tables import read_table
from bandwatch.plans.storage import materialize

NEIGHBOURS = 20
#: Rows of a tree, and queries that search it together.
BLOCK_ROWS = 1 << 14
#: Rows of a page.
PAGE_ROWS = 128
#: Most routing vectors; cells beyond BLOCK_ROWS are cut into pieces.
MOST_CELLS = 1 << 12

#: Scores are whole numbers; bounds come from square roots and may be off by less.
_SLACK = 0.5
_BATCH = 1 << 10


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(int(sizes.max(initial=0)), width or 0)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _square(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_square(a)[:, None] + _square(b) - 2 * (a @ b.T), 0))


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and distance of each row's nearest centre."""
    which, gap = np.zeros(len(rows), np.int64), np.zeros(len(rows))
    for low in range(0, len(rows), _BATCH):
        apart = distances(rows[low : low + _BATCH], centres)
        which[low : low + _BATCH] = apart.argmin(axis=1)
        gap[low : low + _BATCH] = apart.min(axis=1)
    return which, gap


def _highest(square: np.ndarray, longest: np.ndarray, apart: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Upper bound of a query's score with rows at distances ``near`` to ``far``
    from a point that is ``apart`` from the query."""
    gap = np.maximum(np.maximum(apart - far, near - apart), 0)
    return (square + longest - gap * gap) / 2 + _SLACK


@dataclass
class Tree:
    """Rows in page order; page ``p`` has the rows ``first[p]`` to ``first[p + 1]``,
    by their distance ``reach`` from its routing row ``centre[p]``."""

    ids: np.ndarray
    rows: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    centre: np.ndarray
    longest: np.ndarray
    node: np.ndarray
    node_of: np.ndarray
    to_node: np.ndarray


def build_tree(ids: np.ndarray, rows: np.ndarray, page_rows: int = PAGE_ROWS) -> Tree:
    random = np.random.default_rng(5)
    routing = np.unique(rows[random.choice(len(rows), -(-len(rows) // page_rows), replace=False)], axis=0)
    page, reach = _nearest(rows, routing)
    order = np.lexsort((reach, page))
    page, place = page[order], np.arange(len(rows))
    begins = np.searchsorted(page, page)
    first = np.flatnonzero((place - begins) % (2 * page_rows) == 0)  # pages with too many rows are cut into rings
    rows, centre = rows[order], routing[page[first]]
    node = centre[random.choice(len(centre), int(np.ceil(np.sqrt(len(centre)))), replace=False)]
    node_of, to_node = _nearest(centre, node)
    return Tree(ids[order], rows, reach[order], np.append(first, len(rows)), centre, np.maximum.reduceat(_square(rows), first), node, node_of, to_node)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k rows of each query by falling score, then id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[order][kept], score[order][kept]


def search(tree: Tree, own: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row id and score of each query's k best rows that reach its
    ``floor``. A row with the query's ``own`` id is no result."""
    square, near, far = _square(queries), tree.reach[tree.first[:-1]], tree.reach[tree.first[1:] - 1]
    bound = np.full((len(queries), len(near)), -np.inf)
    to_node = distances(queries, tree.node)
    for node in range(len(tree.node)):
        pages = np.flatnonzero(tree.node_of == node)
        # The distance of query and page is at least the difference of theirs to the node.
        apart = np.abs(to_node[:, node, None] - tree.to_node[pages])
        some = np.flatnonzero((_highest(square[:, None], tree.longest[pages], apart, 0, far[pages]) >= floor[:, None]).any(axis=1))
        if len(some) and len(pages):
            apart = distances(queries[some], tree.centre[pages])
            bound[some[:, None], pages] = _highest(square[some, None], tree.longest[pages], apart, near[pages], far[pages])
    order, floor = np.argsort(-bound, axis=1), floor.copy()
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    low, high = 0, 1
    while low < order.shape[1]:  # the best page, then the next four, sixteen, ...
        ahead = order[:, low:high]
        open_ = np.take_along_axis(bound, ahead, 1) >= floor[:, None]
        query, page = np.nonzero(open_)[0], ahead[open_]
        if not len(query):
            break
        turn = np.argsort(page, kind="stable")
        query, page = query[turn], page[turn]
        cuts, parts = [0, *(np.flatnonzero(np.diff(page)) + 1), len(page)], [found]
        for a, b in zip(cuts, cuts[1:]):
            who, at = query[a:b], slice(tree.first[page[a]], tree.first[page[a] + 1])
            scores = queries[who] @ tree.rows[at].T
            i, j = np.nonzero((scores >= floor[who, None]) & (tree.ids[at] != own[who, None]))
            parts.append((who[i], tree.ids[at][j], scores[i, j]))
        found = _best(*map(np.concatenate, zip(*parts)), k)
        full = np.flatnonzero(np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) == k - 1)
        floor[found[0][full]] = np.maximum(floor[found[0][full]], found[2][full])
        low, high = high, high + 4 * (high - low)
    return found


_FOUND = "query_id long, vec_id long, score double"


def _search_piece(k: int):
    def run(visits: pa.Table, rows: pa.Table) -> pa.Table:
        parts = []
        if visits.num_rows and rows.num_rows:
            own, queries = visits.column("query_id").to_numpy(), matrix(visits.column("vector"))
            vectors = matrix(rows.column("vector"), queries.shape[1])
            queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
            tree, floor = build_tree(rows.column("vec_id").to_numpy(), vectors), visits.column("floor").to_numpy()
            for low in range(0, len(own), _BATCH):
                at = slice(low, low + _BATCH)
                query, ids, score = search(tree, own[at], queries[at], floor[at], k)
                parts.append(pa.table({"query_id": own[at][query], "vec_id": ids, "score": score}))
        return pa.concat_tables(parts) if parts else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    return run


def _visit(visits: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Search the pieces of the cells that ``visits`` name. A cell that very many
    queries visit is searched by several tasks, each with some of the queries."""
    visits = materialize(visits, "visits")
    groups = F.broadcast(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("groups")))
    pieces = F.broadcast(placed.groupBy("cell").agg(F.max("piece").alias("last")))
    asked = visits.join(groups, "cell").join(pieces, "cell").select("cell", "query_id", "vector", "floor", F.pmod(F.xxhash64("query_id"), "groups").cast("int").alias("group"), F.explode(F.sequence(F.lit(0), "last")).alias("piece"))
    rows = placed.join(groups, "cell").select("cell", "piece", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    key = ["cell", "piece", "group"]
    return asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(_search_piece(k), _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _with_cell(rows: DataFrame, routing: np.ndarray) -> DataFrame:
    """``rows`` with their nearest routing vector, its distance and their squared length."""
    shared = rows.sparkSession.sparkContext.broadcast(routing)
    added = T._parse_datatype_string("cell int, apart double, square double")

    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"), shared.value.shape[1])
            cell, apart = _nearest(vectors, shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(apart), pa.array(_square(vectors))], [*batch.schema.names, *added.names])

    return rows.mapInArrow(run, T.StructType([*rows.schema, *added]))


def _other_cells(queries: DataFrame, routing: np.ndarray, cells: list) -> DataFrame:
    """The cells besides its own in which a query may find a row that reaches its floor."""
    shared = queries.sparkSession.sparkContext.broadcast((routing, np.array([r.cell for r in cells]), *(np.array([r[name] for r in cells]) for name in ("longest", "near", "far"))))

    def run(batches):
        routing, cell, longest, near, far = shared.value
        for batch in batches:
            for low in range(0, batch.num_rows, _BATCH):
                part = batch.slice(low, _BATCH)
                vectors, floor = matrix(part.column("vector"), routing.shape[1]), part.column("floor").to_numpy()
                high = _highest(_square(vectors)[:, None], longest, distances(vectors, routing[cell]), near, far)
                query, which = np.nonzero((high >= floor[:, None]) & (cell != part.column("cell").to_numpy()[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array(cell[which], pa.int32()), *(part.column(c).take(pa.array(query)) for c in ("query_id", "vector", "floor"))], ["cell", "query_id", "vector", "floor"])

    return queries.select("query_id", "vector", "floor", "cell").mapInArrow(run, "cell int, query_id long, vector array<double>, floor double")


def highest_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Columns query_id, rank, vec_id and score: for each row where ``is_query``,
    the k rows of other ids with the highest inner product, ties to smaller ids.

    Components must be whole numbers. Rows without an id, and vectors that are
    null or hold a null, NaN or infinite component, take no part. Shorter
    vectors count as ending in zeros. Every row is a candidate, also one that
    repeats another; of queries with the same id the least vector counts.
    """
    usable = F.col(vec_id).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    count = rows.count()
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MOST_CELLS, count // BLOCK_ROWS + 1)).toArrow()
    routing = np.unique(matrix(sample.column("vector")), axis=0) if count else np.zeros((1, 0))
    # Of equal vectors only the k + 1 smallest ids can be among a query's best, its own being one.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    copies = rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    placed = materialize(_with_cell(copies, routing), "vectors")
    cells = placed.groupBy("cell").agg(F.count("*").alias("size"), F.max("square").alias("longest"), F.min("apart").alias("near"), F.max("apart").alias("far"))
    cells = materialize(cells, "cells")
    pieces = F.broadcast(cells.select("cell", F.ceil(F.col("size") / BLOCK_ROWS).alias("pieces")))
    placed = placed.join(pieces, "cell").select("cell", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int").alias("piece"))
    asking = rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    queries = materialize(_with_cell(asking, routing).drop("apart", "square"), "queries")
    best = _ranked(_visit(queries.withColumn("floor", F.lit(float("-inf"))), placed, k), k)
    known = cells.collect()
    if len(known) > 1:
        best = materialize(best, "nearest-cell")
        floors = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
        open_ = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        best = _ranked(best.drop("rank").unionByName(_visit(_other_cells(open_, routing, known), placed, k)), k)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every 20th one, with
    components in whole 64ths."""
    table = read_table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")).cast("double")))
    return highest_products(table.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
