"""Top-k selection over packed blocks, for multiple scoring functions in one pass."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size
from pointfold.functions.kernels import to_matrix, to_vectors
from pointfold.operators.blocks import Block, PointBlocks

# Parallel arrays of scores, ids and coordinates.
ScoredPoints = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps ids and coordinates to scores.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ENTRY_SCHEMA = pa.schema(
    {
        "list_no": pa.int32(),
        "score": pa.float64(),
        "point_id": pa.int64(),
        "features": pa.list_(pa.float64()),
        "hides_more": pa.bool_(),
    }
)


@dataclass(frozen=True, eq=False)
class TopCandidates:
    """Points sorted by descending score. After the first `n_certain`, higher-ranked points may be missing."""

    scores: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    n_certain: int

    def certain(self) -> ScoredPoints:
        """Return the prefix guaranteed to match the full ranking. It is never empty."""
        return (
            self.scores[: self.n_certain],
            self.ids[: self.n_certain],
            self.points[: self.n_certain],
        )


def collect_top_candidates(
    blocks: PointBlocks, scorers: Sequence[tuple[int, Scorer]], limit: int
) -> list[TopCandidates]:
    """Collect up to `limit` of the group's highest-scoring points for each (group, scorer) pair.

    Each task emits only twice its even share of a list, which keeps data transfer low regardless
    of the task count, and flags its last row if its output was truncated.
    """
    check_model_size(len(scorers) * limit * blocks.dimension, "the shortlists")
    task_limit = min(limit, max(4, 2 * limit // blocks.tasks))
    scorers_by_group = defaultdict(list)
    for list_no, (group, scorer) in enumerate(scorers):
        scorers_by_group[group].append((list_no, scorer))

    def select_task_candidates(task_blocks: Iterator[Block]) -> Iterator[list]:
        top_by_list, row_counts = {}, defaultdict(int)
        for group, ids, points in task_blocks:
            for list_no, scorer in scorers_by_group[group]:
                candidates = _top_k((scorer(ids, points), ids, points), task_limit)
                if list_no in top_by_list:
                    candidates = _top_k(
                        tuple(
                            map(np.concatenate, zip(top_by_list[list_no], candidates))
                        ),
                        task_limit,
                    )
                top_by_list[list_no] = candidates
                row_counts[list_no] += len(ids)
        for list_no, (scores, ids, points) in top_by_list.items():
            is_truncated = np.zeros(len(ids), dtype=bool)
            is_truncated[-1] = row_counts[list_no] > len(ids)
            yield [
                np.full(len(ids), list_no),
                scores,
                ids,
                to_vectors(points),
                is_truncated,
            ]

    entries = blocks.scan(select_task_candidates, _ENTRY_SCHEMA)
    if not blocks.returns_little(len(scorers) * task_limit * blocks.dimension):
        rank_window = Window.partitionBy("list_no").orderBy(
            F.desc("score"), "point_id", "features"
        )
        entries = entries.withColumn("rank", F.row_number().over(rank_window)).filter(
            f"rank <= {limit}"
        )

    table = entries.toArrow()
    list_numbers, scores, ids, is_truncated = (
        table[name].to_numpy()
        for name in ("list_no", "score", "point_id", "hides_more")
    )
    points = to_matrix(table["features"], blocks.dimension)
    shortlists = []
    for rows in np.split(
        np.argsort(list_numbers), np.cumsum(np.bincount(list_numbers))[:-1]
    ):
        rows = rows[rank_order(scores[rows], ids[rows], points[rows])[:limit]]
        n_certain = (
            is_truncated[rows].argmax() + 1 if is_truncated[rows].any() else len(rows)
        )
        shortlists.append(
            TopCandidates(scores[rows], ids[rows], points[rows], n_certain)
        )
    return shortlists


def rank_order(scores: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return indices that sort by descending score, then ascending id, then coordinates for duplicate ids."""
    coordinates = points.T[::-1] if (np.diff(np.sort(ids)) == 0).any() else []
    return np.lexsort([*coordinates, ids, -scores])


def _top_k(candidates: ScoredPoints, k: int) -> ScoredPoints:
    scores, ids, points = candidates
    cutoff = np.partition(scores, -k)[-k] if len(ids) > k else -np.inf
    rows = np.flatnonzero(scores >= cutoff)
    rows = rows[rank_order(scores[rows], ids[rows], points[rows])[:k]]
    return scores[rows], ids[rows], points[rows]
