"""Nearest-neighbour search over an inverted file (IVF) index with cluster pruning.

Each request first probes its nearest (primary) cluster, which gives an upper bound on the neighbour
distance. Other clusters are pruned with lower bounds from their radius and from the hyperplane that
bisects the two centres. Most remaining clusters would not improve the result, so the search radius
can be reduced by a factor calibrated with an exact search on a sample of the requests.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded, max_model_rows
from pointfold.functions.boxes import KDTreeNode, paired_squared_distances
from pointfold.functions.draws import DEFAULT_SEED, uniform
from pointfold.functions.kernels import squared_distances, iter_tiles, to_matrix
from pointfold.models import Centroids
from pointfold.operators.codebook import fit_codebook
from pointfold.operators.joins import skew_aware_join
from pointfold.operators.lloyd import StopRule
from pointfold.operators.scoring import add_columns, nearest_centroid
from pointfold.storage import Outputs, materialize, temporary_path, write_and_read

# Points sampled per cluster to fit the centres. All points are still indexed.
SAMPLE_PER_CLUSTER = 64
# Approximate maximum number of a cluster's points, and of requests, that a task compares at a time.
GROUP_ROWS = 1 << 14
# Approximate number of requests searched exactly to calibrate the search radius for the rest.
EXACT_REQUESTS = 1000
# Bytes of points or probes that a task buffers before packing them into blocks by cluster.
PACK_BYTES = 1 << 24

_BLOCK_SCHEMA = "cluster_id long, first_id long, size long, records binary"
_FOUND_SCHEMA = "request_id long, found array<struct<distance double, neighbour_id long, reach double>>"


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """Index of points sorted by cluster, with each cluster's centre, radius and searchable point count.

    Among duplicate vectors, only the `max_neighbours` with the lowest ids can appear in a result.
    The rest are flagged `is_spare` and skipped, so heavily duplicated vectors add no search cost.
    """

    points: DataFrame
    model: Centroids
    radii: np.ndarray
    sizes: np.ndarray
    max_neighbours: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        dimension: int,
        folder: str,
        max_neighbours: int = 10,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Index n points with unique ids into about sqrt(n) clusters, writing `points` and `clusters` to `folder`."""
        spark = points.sparkSession
        points = points.select("point_id", "features")
        with temporary_path(spark, "indexing") as path:
            excess_ids = _excess_duplicate_ids(points, max_neighbours, path).withColumn(
                "is_spare", F.lit(True)
            )
            flagged = points.join(excess_ids, "point_id", "left").fillna(
                False, "is_spare"
            )
            searchable = flagged.filter("NOT is_spare")
            count = searchable.count()
            k = max(1, min(math.isqrt(count), max_model_rows(8 * dimension)))
            sample = searchable.filter(
                uniform("point_id", seed) * count < SAMPLE_PER_CLUSTER * k
            )
            model = fit_codebook(
                sample, k, dimension, StopRule(max_iterations=3), seed
            ).model
            assigned = write_and_read(
                _with_nearest_centroid(flagged, model), f"{path}/assigned"
            )
            sort_keys = ["cluster_id", "is_spare", "point_id"]
            outputs = Outputs(spark, folder)
            indexed = outputs.write(
                "points",
                assigned.repartitionByRange(*sort_keys).sortWithinPartitions(
                    *sort_keys
                ),
            )
        agg_exprs = F.expr("count_if(NOT is_spare) AS n"), F.expr(
            "max(distance) AS radius"
        )
        clusters = (
            indexed.groupBy("cluster_id")
            .agg(*agg_exprs)
            .join(F.broadcast(model.to_frame(spark)), "cluster_id")
        )
        outputs.write(
            "clusters",
            clusters.withColumn("max_neighbours", F.lit(max_neighbours)).repartition(1),
        )
        return cls.open(spark, folder, dimension)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, dimension: int) -> Self:
        rows = sorted(
            collect_bounded(
                spark.read.parquet(f"{folder}/clusters"),
                dimension + 4,
                "the index's clusters",
            )
        )
        radii, sizes = (
            np.array([row[name] for row in rows]) for name in ("radius", "n")
        )
        limit = rows[0].max_neighbours if rows else np.iinfo(np.int32).max
        return cls(
            spark.read.parquet(f"{folder}/points"),
            Centroids.from_rows(rows, dimension),
            radii,
            sizes,
            limit,
        )

    def search(
        self,
        requests: DataFrame,
        count: int = 10,
        recall: float = 0.99,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Return each request's nearest neighbours as (request_id, neighbour_rank, neighbour_id, distance).

        Requests must have unique ids and valid `features`. Each gets `count` neighbours, or all points
        if there are fewer, ranked by exact distance and then by id. `recall` is the approximate fraction
        of true nearest neighbours returned; 1 gives an exact search. A point equal to the request is
        always found. Duplicate request vectors are searched only once.
        """
        if not (1 <= count <= self.max_neighbours and 0 < recall <= 1):
            raise ValueError(
                f"count must be from 1 to {self.max_neighbours}, and recall above 0 and at most 1"
            )
        requests = requests.select("request_id", "features")
        deduped = requests.groupBy("features").agg(
            F.min("request_id").alias("request_id"), F.count("*").alias("n")
        )
        with temporary_path(requests.sparkSession, "search") as path:
            assigned = write_and_read(
                _with_nearest_centroid(deduped, self.model).drop("distance").dropna(),
                f"{path}/asked",
            )
            probes = _pack_rows_by_cluster(
                assigned, "request_id", self.model.dimension, limit=np.inf, reach=0.0
            )
            primary_matches = self._compare(
                write_and_read(probes, f"{path}/home"), count
            )
            initial_results = write_and_read(
                assigned.join(_best(primary_matches, count), "request_id"),
                f"{path}/begun",
            )

            # Weight the sample by duplicate count, so a vector shared by many requests is always searched exactly.
            n_requests = initial_results.agg(F.zeroifnull(F.sum("n"))).first()[0]
            is_exact = (
                uniform("request_id", seed) * n_requests < EXACT_REQUESTS * F.col("n")
            ) | F.lit(recall == 1)
            results = self._widen(
                initial_results.filter(is_exact), count, 1.0, f"{path}/exact"
            )
            if n_requests > EXACT_REQUESTS and recall < 1:
                radius_factor = (
                    results.select(F.explode("found.reach"))
                    .agg(F.percentile("col", recall))
                    .first()[0]
                )
                results = results.union(
                    self._widen(
                        initial_results.filter(~is_exact),
                        count,
                        radius_factor,
                        f"{path}/others",
                    )
                )
        duplicate_results = skew_aware_join(
            requests,
            results.filter("n > 1"),
            ["features"],
            "n",
            self.model.dimension + 3 * count,
        )
        unique_results = results.filter("n = 1").selectExpr(
            "first_id AS request_id", "found"
        )
        ranked = unique_results.union(
            duplicate_results.select("request_id", "found")
        ).select("request_id", F.posexplode("found"))
        return ranked.selectExpr(
            "request_id",
            "pos + 1 AS neighbour_rank",
            "col.neighbour_id",
            "col.distance",
        )

    def _widen(
        self, initial_results: DataFrame, count: int, reach: float, path: str
    ) -> DataFrame:
        """Refine primary-cluster results by probing clusters within `reach` times the farthest neighbour's distance."""
        ids = self.model.ids
        centres = self.model.centres
        radii = self.radii
        has_enough = self.sizes >= count
        tree = KDTreeNode(centres) if len(ids) else None

        def generate_probes(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            vectors = to_matrix(batch["features"], centres.shape[1])
            primary_idx = ids.searchsorted(batch["cluster_id"])
            request_ids = batch["request_id"].to_numpy()
            limits = batch["limit"].to_numpy()
            is_incomplete = np.isinf(limits)
            search_radii = reach * np.nan_to_num(limits)
            # If the primary cluster had too few points, extend the radius to cover a whole cluster that has enough.
            search_radii[is_incomplete] = _covering_distances(
                vectors[is_incomplete], centres[has_enough], radii[has_enough]
            )
            for rows, clusters, lower_bounds in _candidate_clusters(
                vectors, primary_idx, search_radii, tree, radii
            ):
                in_range = np.where(
                    is_incomplete[rows],
                    lower_bounds <= search_radii[rows],
                    lower_bounds < search_radii[rows],
                )
                selected = np.flatnonzero(in_range)
                for pair_idx in (
                    selected[tile]
                    for tile in iter_tiles(len(selected), centres.shape[1])
                ):
                    request_idx = rows[pair_idx]
                    extra_fields = {
                        "limit": limits[request_idx],
                        "reach": lower_bounds[pair_idx] / limits[request_idx],
                    }
                    yield ids[clusters[pair_idx]], _records(
                        request_ids[request_idx], vectors[request_idx], **extra_fields
                    )

        limit_expr = (
            f"coalesce(get(found, {count - 1}).distance, double('inf')) AS limit"
        )
        probes = _pack_blocks(
            initial_results.selectExpr(
                "request_id", "features", limit_expr, "cluster_id"
            ),
            generate_probes,
        )
        secondary_matches = self._compare(write_and_read(probes, path), count)
        neighbours = _best(
            secondary_matches.union(initial_results.select("request_id", "found")),
            count,
        )
        requests = initial_results.selectExpr(
            "request_id", "if(n > 1, features, NULL) AS features", "n"
        )
        return materialize(
            requests.join(neighbours, "request_id").withColumnRenamed(
                "request_id", "first_id"
            ),
            "answers",
        )

    def _compare(self, probes: DataFrame, count: int) -> DataFrame:
        """Find the nearest points in each probe's cluster that are closer than its `limit`.

        Only probed clusters are shuffled. To limit skew, a large cluster's points are salted by `page`
        and a hot cluster's probes by `share`. Each (page, share) pair forms a separate group.
        """
        probe_counts = collect_bounded(
            probes.groupBy("cluster_id").sum("size"), 2, "the visited clusters"
        )
        probed_ids, n_probes = np.array(probe_counts, dtype=np.int64).reshape(-1, 2).T
        n_points = self.sizes[self.model.ids.searchsorted(probed_ids)].astype(np.int64)
        salt_counts = {
            "cluster_id": probed_ids,
            "pages": -(-n_points // GROUP_ROWS),
            "shares": -(-n_probes // GROUP_ROWS),
        }
        salt_counts = F.broadcast(
            probes.sparkSession.createDataFrame(pa.table(salt_counts))
        )

        def salt_and_group(
            blocks: DataFrame, salt_column: str, replica_column: str
        ) -> GroupedData:
            salt_exprs = (
                f"pmod(xxhash64(first_id), {salt_column}s) AS {salt_column}",
                f"explode(sequence(0L, {replica_column}s - 1)) AS {replica_column}",
            )
            salted = blocks.join(salt_counts, "cluster_id").selectExpr(
                "cluster_id", "records", *salt_exprs
            )
            return salted.groupBy("cluster_id", "page", "share")

        dimension = self.model.dimension
        searchable = self.points.filter("NOT is_spare")
        point_blocks = _pack_rows_by_cluster(
            searchable.join(salt_counts, "cluster_id", "left_semi"),
            "point_id",
            dimension,
        )
        cogrouped = salt_and_group(probes, "share", "page").cogroup(
            salt_and_group(point_blocks, "page", "share")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _nearest_in_page(left, right, dimension, count),
            _FOUND_SCHEMA,
        )


def _layout(dimension: int, *extra_fields: str) -> np.dtype:
    return np.dtype(
        [
            ("id", "<i8"),
            ("vector", "<f8", (dimension,)),
            *((name, "<f8") for name in extra_fields),
        ]
    )


def _records(
    ids: np.ndarray, vectors: np.ndarray, **extra_fields: np.ndarray | float
) -> np.ndarray:
    """Serialise each id, its vector and any extra numeric fields into one row of bytes."""
    records = np.empty(len(ids), _layout(vectors.shape[1], *extra_fields))
    for name, values in {"id": ids, "vector": vectors, **extra_fields}.items():
        records[name] = values
    return records.view(np.uint8).reshape(len(ids), records.itemsize)


def _pack_blocks(
    rows: DataFrame,
    encode_batch: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Pack the cluster ids and `_records` from `encode_batch` into per-cluster blocks to reduce shuffle overhead."""
    block_rows = max(1, GROUP_ROWS // 64)

    def build_batch(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        clusters, records = map(np.concatenate, zip(*chunks))
        order = clusters.argsort(kind="stable")
        clusters = clusters[order]
        records = records.take(order, axis=0)
        starts = np.flatnonzero(
            (np.arange(len(order)) - clusters.searchsorted(clusters)) % block_rows == 0
        )
        offsets = np.append(starts, len(order))
        buffers = [
            None,
            pa.py_buffer((offsets * records.shape[1]).astype(np.int32)),
            pa.py_buffer(records),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        columns = [
            clusters[starts],
            records.view("<i8")[starts, 0],
            np.diff(offsets),
            packed,
        ]
        return pa.record_batch(
            columns, names=["cluster_id", "first_id", "size", "records"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for clusters, records in (
            chunk for batch in batches for chunk in encode_batch(batch)
        ):
            chunks.append((clusters, records))
            buffered_bytes += records.nbytes
            if buffered_bytes >= PACK_BYTES:
                yield build_batch(chunks)
                chunks, buffered_bytes = [], 0
        if buffered_bytes:
            yield build_batch(chunks)

    return rows.mapInArrow(pack_partition, _BLOCK_SCHEMA)


def _pack_rows_by_cluster(
    rows: DataFrame, id_column: str, dimension: int, **extra_fields: float
) -> DataFrame:
    """Pack each row once, under its own `cluster_id`, using `_pack_blocks`."""

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = batch[id_column].to_numpy()
        vectors = to_matrix(batch["features"], dimension)
        yield batch["cluster_id"].to_numpy(), _records(ids, vectors, **extra_fields)

    return _pack_blocks(rows.select("cluster_id", id_column, "features"), encode_batch)


def _excess_duplicate_ids(points: DataFrame, max_copies: int, path: str) -> DataFrame:
    """Return the ids of duplicates beyond the first `max_copies`. Only vectors with that frequent a hash are shuffled."""
    hashed = points.withColumn("key", F.xxhash64("features"))
    frequent_hashes = write_and_read(
        hashed.groupBy("key").count().filter(F.col("count") > max_copies),
        f"{path}/frequent",
    )
    duplicates = skew_aware_join(hashed, frequent_hashes, ["key"], "count").select(
        "point_id", "features"
    )
    duplicates = write_and_read(duplicates, f"{path}/copies")
    # Spark pushes the rank limit below the shuffle, so no task receives all duplicates of a vector.
    row_number = F.row_number().over(Window.partitionBy("features").orderBy("point_id"))
    first_copies = duplicates.withColumn("copy_no", row_number).filter(
        F.col("copy_no") <= max_copies
    )
    return write_and_read(
        duplicates.select("point_id").join(first_copies, "point_id", "left_anti"),
        f"{path}/spare",
    )


def _with_nearest_centroid(rows: DataFrame, model: Centroids) -> DataFrame:
    """Return the same result as `nearest_centroid`, using a k-d tree to check only nearby centres."""
    if not len(model.ids):
        return nearest_centroid(rows, model)
    ids, tree = model.ids, KDTreeNode(model.centres)

    def assign_batch(vectors: pa.Array) -> pa.Table:
        matrix = to_matrix(vectors, tree.vectors.shape[1])
        _, distances, cluster_ids = tree.nearest(
            matrix, np.full(len(matrix), np.inf), 1, ids
        )
        is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        indices = pa.array(is_not_null.cumsum() - 1, mask=~is_not_null)
        return pa.table({"cluster_id": cluster_ids, "distance": distances}).take(
            indices
        )

    return add_columns(
        rows,
        assign_batch,
        pa.schema({"cluster_id": pa.int64(), "distance": pa.float64()}),
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    """Merge each request's `found` arrays and keep the `count` nearest neighbours."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, count)
    return found.groupBy("request_id").agg(top_k.alias("found"))


def _covering_distances(
    vectors: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return each vector's smallest search radius that is guaranteed to cover an entire cluster."""
    covering_radii = np.empty(len(vectors))
    for tile in iter_tiles(len(vectors), len(centres)):
        upper_bounds = np.sqrt(squared_distances(vectors[tile, None], centres)) + radii
        covering_radii[tile] = upper_bounds.min(axis=1, initial=np.inf)
    return covering_radii


def _candidate_clusters(
    vectors: np.ndarray,
    primary_idx: np.ndarray,
    search_radii: np.ndarray,
    tree: KDTreeNode,
    radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (vector indices, cluster indices, distance lower bounds) for non-primary clusters that may be in range."""
    centres = tree.vectors
    primary_sq_distances = squared_distances(vectors, centres[primary_idx])
    # A point is no farther from its own centre than from the primary centre, so its centre lies within this bound.
    for rows, clusters in tree.candidates(
        vectors, np.sqrt(primary_sq_distances) + 2 * search_radii
    ):
        is_secondary = clusters != primary_idx[rows]
        rows = rows[is_secondary]
        clusters = clusters[is_secondary]
        sq_distances = paired_squared_distances(vectors, rows, centres, clusters)
        centre_distances = np.sqrt(
            paired_squared_distances(centres, primary_idx[rows], centres, clusters)
        )
        distances = np.sqrt(sq_distances)
        plane_distances = (sq_distances - primary_sq_distances[rows]) / np.where(
            centre_distances > 0, 2 * centre_distances, np.inf
        )
        lower_bounds = np.fmax(
            np.minimum(plane_distances, distances), distances - radii[clusters]
        )
        yield rows, clusters, np.where(np.isfinite(lower_bounds), lower_bounds, 0).clip(
            0
        )


def _nearest_in_page(
    probe_blocks: pa.Table, point_blocks: pa.Table, dimension: int, count: int
) -> pa.Table:
    """Return one row per probe that has points within its distance limit, with the nearest in the `found` array."""
    probes = np.frombuffer(
        b"".join(probe_blocks["records"].to_numpy()),
        _layout(dimension, "limit", "reach"),
    )
    points = np.frombuffer(
        b"".join(point_blocks["records"].to_numpy()), _layout(dimension)
    )
    rows = np.empty(0, dtype=np.intp)
    distances = np.empty(0)
    ids = points["id"]
    if len(points):
        rows, distances, ids = KDTreeNode(points["vector"]).nearest(
            probes["vector"], probes["limit"], count, ids
        )
    entries = pa.StructArray.from_arrays(
        [distances, ids, probes["reach"][rows]], ["distance", "neighbour_id", "reach"]
    )
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    neighbours = pa.ListArray.from_arrays(
        np.append(starts, len(rows)).astype(np.int32), entries
    )
    return pa.table({"request_id": probes["id"][rows[starts]], "found": neighbours})
