"""Label alignment to keep cluster ids stable across fits."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.models import Centroids
from pointfold.operators.scoring import nearest_centroid


def assign_aligned_labels(
    points: DataFrame, model: Centroids, previous_labels: DataFrame
) -> DataFrame:
    """Label points with a new model, reusing cluster ids from `previous_labels` where possible.

    Each new cluster is matched to the previous cluster it shares the most points with. If several match
    the same one, the largest overlap inherits its id (ties: lowest id). The remaining clusters get ids
    that do not appear in `previous_labels`. Adds `cluster_id`, `inherited` and `distance`.
    """
    clustered = previous_labels.filter("cluster_id >= 0").selectExpr(
        "point_id", "cluster_id AS earlier_id"
    )
    best_matches = (
        nearest_centroid(points, model)
        .join(clustered, "point_id")
        .groupBy("cluster_id", "earlier_id")
        .agg(F.count("*").alias("n"))
        .groupBy("cluster_id")
        .agg(
            F.expr("min_by(earlier_id, struct(-n, earlier_id)) AS earlier_id"),
            F.max("n").alias("n"),
        )
    )
    old_to_new = {}
    for row in sorted(best_matches.collect(), key=lambda row: (-row.n, row.cluster_id)):
        old_to_new.setdefault(row.earlier_id, row.cluster_id)
    new_to_old = {new_id: old_id for old_id, new_id in old_to_new.items()}

    unused_ids = itertools.count(
        clustered.selectExpr("coalesce(max(earlier_id) + 1, 0)").first()[0]
    )
    aligned_ids = [
        new_to_old[id_] if id_ in new_to_old else next(unused_ids) for id_ in model.ids
    ]
    schema = pa.schema({"cluster_id": pa.int64(), "inherited": pa.bool_()})
    return nearest_centroid(
        points,
        model,
        pa.table(
            [aligned_ids, [id_ in new_to_old for id_ in model.ids]], schema=schema
        ),
    )
