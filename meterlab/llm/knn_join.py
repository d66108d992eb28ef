"""Exact top-k inner product search, implemented as a Voronoi-partitioned k-nearest-neighbour join.

Data vectors are augmented with one extra coordinate that maps them onto the unit sphere, and queries are
normalised. The nearest vectors are then those with the highest inner product, and the triangle inequality applies
(Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce", 2012):

1. Assign every vector to the Voronoi *cell* of its nearest pivot.
2. Summarise each query cell by its radius, and each data cell by its smallest few distances to the pivot.
3. Use the summaries to compute each query cell's *search radius*, which bounds its results' distance to the pivot.
4. Combine nearby query cells into *groups*, and replicate a data vector only to groups whose search radii cover it.
5. Compute a local top-k for each group in tiles of bounded size, then merge the results.

Pruning is effective on clustered vectors. On uniformly distributed, high-dimensional vectors no
exact method can prune, and the join degrades to a blocked matrix multiplication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    from_list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from meterlab.llm.workspace import Workspace
from meterlab.storage.scratch import materialize

MAX_PIVOTS = 2_048

# Squared norms below the first limit keep inner products within a long; below the second, they are exact in a double.
_MAX_SQUARED_NORM = float(1 << 62)
_EXACT_DOUBLE_LIMIT = float(1 << 52)
# Allows for floating-point error in distances on the unit sphere, so that no bound is too tight.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 256


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or null if the scaled value is non-finite or exceeds 32 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < float(1 << 31), F.floor(scaled))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class _VectorSpace:
    """A space of vectors with up to ``dimensions`` components, where ``radius`` bounds the data vectors' norms."""

    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, offsets = from_list_array(vectors)
        matrix = np.zeros((len(vectors), self.dimensions), np.int64)
        matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            values
        )
        return matrix

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool
    ) -> np.ndarray:
        """Map vectors onto the unit sphere. A zero query stays at the origin, equidistant from all data vectors."""
        matrix = self.matrix(vectors).astype(np.float64)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return (
            np.hstack([matrix, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])
            / self.radius
        )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    tile_queries: int = 2_048,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; see ``quantize``. Ties are broken by ascending id, and a
    query with fewer than ``k`` candidates returns all of them. With ``exclude_self`` a query never matches its own id.

    A row is dropped if its id, its vector or any component is null, or if the vector's norm is at least 2**31.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Workspace(data.sparkSession) as workspace:
        tiles, space = replicate_to_tiles(
            workspace, queries, data, k + exclude_self, tile_queries, tile_rows
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return _compute_tile_top_k(space, k, exclude_self, tile)

        candidates = tiles.groupBy("group", "part", "slice").applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return materialize(
            candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


def replicate_to_tiles(
    workspace: Workspace,
    queries: DataFrame,
    data: DataFrame,
    num_neighbours: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, _VectorSpace]:
    """Tile both inputs so that each query is co-located with its ``num_neighbours`` nearest vectors, including ties.

    A tile pairs one ``part`` of a ``group``'s queries with one ``slice`` of the data within its search radii. The
    amount of data collected to the driver is bounded by the number of pivots.
    """
    queries = workspace.store(_filter_valid_vectors(queries))
    data = workspace.store(_filter_valid_vectors(data))
    agg_exprs = (F.count("*"), F.max(F.size("vector")), F.max("squared_length"))
    (_, query_dims, _), (num_rows, data_dims, squared_radius) = (
        queries.agg(*agg_exprs).first(),
        data.agg(*agg_exprs).first(),
    )
    space = _VectorSpace(
        max(query_dims or 1, data_dims or 1), math.sqrt(squared_radius or 1)
    )
    pivots = _sample_pivots(
        space, queries, data, min(MAX_PIVOTS // 2, math.isqrt(num_rows) + 1)
    )

    assignment_schema = "vec_id long, vector array<long>, cell long, distance double"
    queries = workspace.store(
        queries.mapInArrow(
            partial(_assign_nearest_pivot, space, pivots, True), assignment_schema
        )
    )
    cell_stats = queries.groupBy("cell").agg(
        F.max("distance").alias("radius"), F.count("*").alias("size")
    )
    cell_ids, cell_radii, cell_sizes = (
        column.to_numpy() for column in cell_stats.toArrow().sort_by("cell").columns
    )
    distance_rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    assigned_data = data.mapInArrow(
        partial(_assign_nearest_pivot, space, pivots, False), assignment_schema
    )
    ranked_data = assigned_data.select("cell", "distance", distance_rank.alias("place"))
    search_radii = _compute_search_radii(
        pivots,
        cell_ids,
        cell_radii,
        ranked_data.filter(F.col("place") <= num_neighbours).toArrow(),
        num_neighbours,
    )

    order, group_ids = _group_cells(pivots[cell_ids], cell_sizes, tile_queries)
    route_batches = partial(
        _route_to_groups,
        space,
        pivots[cell_ids[order]],
        search_radii[order],
        find_run_offsets(group_ids)[:-1],
    )
    routed_data = workspace.store(
        data.mapInArrow(
            route_batches, "vec_id long, vector array<long>, groups array<int>"
        )
    )
    routed_data = routed_data.select(
        "vec_id", "vector", F.explode("groups").alias("group")
    )
    cell_to_group = np.zeros(len(pivots), np.int64)
    cell_to_group[cell_ids[order]] = group_ids
    grouped_queries = queries.select(
        "vec_id", "vector", _array_lookup(cell_to_group, "cell").alias("group")
    )

    query_counts = np.bincount(group_ids, cell_sizes[order], 1)
    data_counts = dict(routed_data.groupBy("group").count().collect())
    num_parts = _array_lookup(np.ceil(query_counts / tile_queries), "group")
    num_slices = _array_lookup(
        np.ceil(
            [
                data_counts.get(group_id, 1) / tile_rows
                for group_id in range(len(query_counts))
            ]
        ),
        "group",
    )

    def assign_tiles(
        df: DataFrame,
        are_queries: bool,
        hash_axis: tuple[str, Column],
        replica_axis: tuple[str, Column],
    ) -> DataFrame:
        replicated = df.withColumn(
            replica_axis[0], F.explode(F.sequence(F.lit(0), replica_axis[1] - 1))
        )
        return replicated.withColumns(
            {
                hash_axis[0]: F.pmod(F.hash("vec_id"), hash_axis[1]),
                "is_query": F.lit(are_queries),
            }
        )

    query_axis = ("part", num_parts)
    data_axis = ("slice", num_slices)
    return (
        assign_tiles(grouped_queries, True, query_axis, data_axis).unionByName(
            assign_tiles(routed_data, False, data_axis, query_axis)
        ),
        space,
    )


def _array_lookup(values: np.ndarray, index_col: str) -> Column:
    return F.lit(values.astype(np.int32))[F.col(index_col).cast("int")]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vector = F.when(
        F.col("squared_length") < _MAX_SQUARED_NORM,
        F.struct("vector", "squared_length"),
    )
    deduplicated = (
        typed.withColumn("squared_length", squared_norm)
        .groupBy("vec_id")
        .agg(F.min(valid_vector).alias("one"))
    )
    return deduplicated.dropna().select("vec_id", "one.*")


def _sample_pivots(
    space: _VectorSpace, queries: DataFrame, data: DataFrame, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` pivots per input by id hash, plus the sphere's pole so the result is never empty."""
    points = [np.eye(1, space.dimensions + 1, space.dimensions)]
    for df in (queries, data):
        sample = (
            df.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        points.append(space.points(sample["vector"], df is queries))
    return np.unique(np.vstack(points), axis=0)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _assign_nearest_pivot(
    space: _VectorSpace,
    pivots: np.ndarray,
    are_queries: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        distances = _pairwise_distances(
            space.points(batch["vector"], are_queries), pivots
        )
        assignments = {
            "cell": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"], **assignments}
        )


def _compute_search_radii(
    pivots: np.ndarray,
    cell_ids: np.ndarray,
    cell_radii: np.ndarray,
    nearest: pa.Table,
    num_neighbours: int,
) -> np.ndarray:
    """Return, for each query cell, an upper bound on the distance from its pivot to any of its results.

    If ``num_neighbours`` vectors lie within *d* of the pivot, they lie within *d* + radius of every query in the
    cell. So do that query's nearest neighbours, which are therefore within *d* + 2 * radius of the pivot.
    """
    if len(nearest) < num_neighbours:
        return np.full(len(cell_ids), np.inf)
    data_cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    upper_bounds = [
        np.partition(row[data_cells] + distances, num_neighbours - 1)[
            num_neighbours - 1
        ]
        for row in _pairwise_distances(pivots[cell_ids], pivots)
    ]
    return np.array(upper_bounds) + 2 * cell_radii + _TOLERANCE


def _group_cells(
    centres: np.ndarray, cell_sizes: np.ndarray, max_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily group nearby cells while they fit in ``max_queries``. Return the cell order and matching group ids."""
    distances = _pairwise_distances(centres, centres)
    unassigned = np.arange(len(centres))
    order = []
    group_ids = []
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(distances[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = max(
            1,
            int(
                np.searchsorted(np.cumsum(cell_sizes[unassigned]), max_queries, "right")
            ),
        )
        order += unassigned[:num_cells].tolist()
        group_ids += [group_ids[-1] + 1 if group_ids else 0] * num_cells
        unassigned = unassigned[num_cells:]
    return np.array(order, np.int64), np.array(group_ids, np.int64)


def _route_to_groups(
    space: _VectorSpace,
    centres: np.ndarray,
    reach: np.ndarray,
    group_starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each data vector, list the groups containing a cell whose search radius (``reach``) covers it."""
    for batch in _split_batches(batches):
        within_radius = (
            _pairwise_distances(space.points(batch["vector"], False), centres) <= reach
        )
        group_mask = np.logical_or.reduceat(within_radius, group_starts, axis=1)
        groups = to_list_array(
            np.nonzero(group_mask)[1].astype(np.int32),
            lengths_to_offsets(group_mask.sum(axis=1)),
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"], "groups": groups}
        )


def _compute_tile_top_k(
    space: _VectorSpace, k: int, exclude_self: bool, tile: pa.Table
) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    data = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix = space.matrix(queries["vector"])
    data_matrix = space.matrix(data["vector"])
    if (
        space.radius * np.linalg.norm(query_matrix, axis=1).max(initial=0)
        < _EXACT_DOUBLE_LIMIT
    ):
        query_matrix = query_matrix.astype(np.float64)
        data_matrix = data_matrix.astype(np.float64)
    num_neighbours = min(k + exclude_self, len(data_ids))
    candidates = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_ids) if num_neighbours else 0, _ROWS_PER_BATCH):
        scores = query_matrix[start : start + _ROWS_PER_BATCH] @ data_matrix.T
        cutoff = np.partition(scores, -num_neighbours, axis=1)[:, [-num_neighbours]]
        is_tied = scores == cutoff
        rows, columns = np.nonzero(
            (scores > cutoff)
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= num_neighbours))
        )
        candidates.append(
            np.stack(
                [
                    query_ids[start + rows],
                    data_ids[columns],
                    scores[rows, columns].astype(np.int64),
                ]
            )
        )
    query_id, vec_id, score = np.hstack(candidates)
    results = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return results.filter(query_id != vec_id) if exclude_self else results
