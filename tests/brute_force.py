"""Naive single-machine reference implementations of the algorithms. Points are dicts from id to vector."""

import hashlib
from dataclasses import dataclass, field

import numpy as np

EARLY_STOP_PARAMS = {"max_iterations": 10, "few": 100, "share": 0.02}


def squared_distances(vectors, centres, variances=1.0):
    terms = (np.asarray(vectors)[:, None, :] - np.asarray(centres)) ** 2 / variances
    return terms.cumsum(axis=2)[:, :, -1]


def farthest_first_seeds(points, k, first=None):
    """Return the farthest-first seed ids and, for each after the first, its distance to the nearest earlier seed."""
    ids = sorted(points)
    vectors = np.array([points[id_] for id_ in ids])
    seed_ids = [ids[0] if first is None else first]
    seed_distances = []
    min_sq_dists = np.inf
    while len(seed_ids) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, squared_distances(vectors, [points[seed_ids[-1]]])[:, 0]
        )
        if min_sq_dists.max() == 0:
            break
        seed_ids.append(ids[min_sq_dists.argmax()])
        seed_distances.append(np.sqrt(min_sq_dists.max()))
    return seed_ids, seed_distances


@dataclass
class Clustering:
    labels: dict
    distances: dict
    centres: dict
    sizes: dict
    trace: list

    @property
    def cost(self):
        return self.trace[-1][3]

    @property
    def groups(self):
        labels = sorted(set(self.labels.values()))
        return [
            [id_ for id_, point_label in self.labels.items() if point_label == label]
            for label in labels
        ]


def kmeans(
    points,
    k=None,
    first=None,
    centres=None,
    weights=None,
    max_iterations=20,
    few=0,
    share=0.0,
):
    ids = sorted(points)
    vectors = np.array([points[id_] for id_ in ids])
    weights = np.array([weights[id_] if weights else 1 for id_ in ids])
    centres = centres or {
        label: points[id_]
        for label, id_ in enumerate(farthest_first_seeds(points, k, first)[0])
    }

    def assign_clusters():
        cluster_ids = sorted(centres)
        sq_dists = squared_distances(
            vectors, [centres[cluster_id] for cluster_id in cluster_ids]
        )
        return np.array(cluster_ids)[sq_dists.argmin(axis=1)], sq_dists.min(axis=1)

    (labels, _), trace = assign_clusters(), []
    for iteration in range(1, max_iterations + 1):
        centres = {
            int(c): np.average(
                vectors[labels == c], axis=0, weights=weights[labels == c]
            )
            for c in set(labels)
        }
        previous_labels, (labels, sq_dists) = labels, assign_clusters()
        n_reassigned = (
            len(ids) if iteration == 1 else int((previous_labels != labels).sum())
        )
        trace.append((iteration, len(set(labels)), n_reassigned, sq_dists.sum()))
        if n_reassigned <= max(few, share * len(ids)):
            break
    dense_labels = np.unique(labels, return_inverse=True)[1].tolist()
    sizes = {cluster_id: int((labels == cluster_id).sum()) for cluster_id in centres}
    return Clustering(
        dict(zip(ids, dense_labels)),
        dict(zip(ids, np.sqrt(sq_dists))),
        centres,
        sizes,
        trace,
    )


def online_kmeans(centres, chunks):
    """Return (round_no, cluster_id, centre, cumulative point count) rows after each chunk."""
    assigned = {label: [] for label in centres}
    history = []
    for round_no, chunk in chunks:
        vectors = list(chunk.values())
        for vector, index in zip(
            vectors, squared_distances(vectors, list(centres.values())).argmin(axis=1)
        ):
            assigned[list(centres)[index]].append(vector)
        centres = {
            label: np.mean(members, axis=0) if members else centres[label]
            for label, members in assigned.items()
        }
        history += [
            (round_no, label, centre.tolist(), len(assigned[label]))
            for label, centre in centres.items()
        ]
    return history


def summarize(vectors):
    vectors = np.array(vectors)
    return np.array(
        [
            np.full(vectors.shape[1], len(vectors)),
            vectors.sum(axis=0),
            (vectors**2).sum(axis=0),
        ]
    )


def match(vector, summaries):
    """Return the id of the nearest summary within the Mahalanobis distance threshold, or None."""
    cluster_ids = [
        cluster_id
        for cluster_id in sorted(summaries)
        if summaries[cluster_id][0, 0] > 1
    ]
    if not cluster_ids:
        return None
    counts, sums, sumsqs = np.array(
        [summaries[cluster_id] for cluster_id in cluster_ids]
    ).transpose(1, 0, 2)
    means = sums / counts
    distances = np.sqrt(
        squared_distances(
            [vector], means, np.maximum(sumsqs / counts - means**2, 1e-10)
        )[0]
    )
    return (
        cluster_ids[distances.argmin()]
        if distances.min() < 2 * np.sqrt(len(vector))
        else None
    )


@dataclass
class IncrementalClustering:
    k: int
    one_by_one: bool = False
    main: dict = field(default_factory=dict)
    side: dict = field(default_factory=dict)
    loose: dict = field(default_factory=dict)
    places: dict = field(default_factory=dict)
    report: list = field(default_factory=list)

    def add(self, round_id, chunk):
        """Process a chunk, re-keying its points by (id, round_id)."""
        chunk = {(id_, round_id): vector for id_, vector in chunk.items()}
        if self.places or self.main:
            for batch in (
                [{key: vector} for key, vector in chunk.items()]
                if self.one_by_one
                else [chunk]
            ):
                self.route(batch)
            n_points = len(self.loose) + self.size(self.main) + self.size(self.side)
            if len(self.loose) > max(50 * self.k, n_points / 100):
                self.compress(self.loose, merge=True)
        else:
            sample = {
                key: v
                for key, v in chunk.items()
                if hashlib.md5(b"42:%d" % key[0]).hexdigest() < "1999999a"
            }
            for label, group in enumerate(
                kmeans(sample, self.k, **EARLY_STOP_PARAMS).groups
            ):
                self.absorb("DS", label, {key: chunk[key] for key in group})
            self.compress(
                {key: v for key, v in chunk.items() if key not in sample}, merge=False
            )
        sizes = (
            len(self.main),
            self.size(self.main),
            len(self.side),
            self.size(self.side),
            len(self.loose),
        )
        self.report.append((round_id, *sizes))
        return self

    def route(self, chunk):
        for key, assignment in [
            (key, self.place_for(vector)) for key, vector in chunk.items()
        ]:
            self.absorb(*assignment, {key: chunk[key]})

    def place_for(self, vector):
        for tier, summaries in (("DS", self.main), ("CS", self.side)):
            if (cluster_id := match(vector, summaries)) is not None:
                return tier, cluster_id
        return "RS", None

    def compress(self, points, merge):
        self.loose = {}
        for group in kmeans(points, 5 * self.k, **EARLY_STOP_PARAMS).groups:
            self.add_group({key: points[key] for key in group}, merge)

    def add_group(self, members, merge=True):
        if len(members) == 1:
            self.absorb("RS", None, members)
            return "retained", None
        merge_target = (
            match(np.mean(list(members.values()), axis=0), self.side) if merge else None
        )
        cluster_id = (
            max(self.side, default=-1) + 1 if merge_target is None else merge_target
        )
        self.absorb("CS", cluster_id, members)
        return "new" if merge_target is None else "merged", cluster_id

    def absorb(self, tier, cluster_id, members):
        self.places.update(dict.fromkeys(members, (tier, cluster_id)))
        if tier == "RS":
            self.loose.update(members)
        else:
            summaries = self.main if tier == "DS" else self.side
            summaries[cluster_id] = summaries.get(cluster_id, 0) + summarize(
                list(members.values())
            )

    def labels(self):
        """Return (round_id, point_id, tier, tier_cluster, cluster_id) rows."""
        final_ids = {("RS", None): -1, **{("DS", label): label for label in self.main}}
        next_id = max(self.main) + 1
        for label, (counts, sums, _) in sorted(self.side.items()):
            final_ids["CS", label] = match(sums / counts, self.main)
            if final_ids["CS", label] is None:
                final_ids["CS", label], next_id = next_id, next_id + 1
        return [
            (round_id, id_, *assignment, final_ids.get(assignment))
            for (id_, round_id), assignment in self.places.items()
        ]

    @staticmethod
    def size(summaries):
        return int(sum(summary[0, 0] for summary in summaries.values()))


def silhouettes(clusters):
    """Return the exact mean silhouette of each cluster. `clusters` maps each cluster id to a matrix of points."""

    def compute_mean_distances(left, right):
        sq_dists = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        return np.sqrt(np.maximum(sq_dists, 0)).mean(axis=1)

    scores = {}
    for label, members in clusters.items():
        within = (
            compute_mean_distances(members, members)
            * len(members)
            / max(len(members) - 1, 1)
        )
        between = np.min(
            [
                compute_mean_distances(members, other)
                for key, other in clusters.items()
                if key != label
            ],
            axis=0,
        )
        scores[label] = np.mean(
            (between - within) / np.maximum(np.maximum(within, between), 1e-300)
        ) * (len(members) > 1)
    return scores


def mixture(vectors, centres, iterations=20):
    """Fit a diagonal Gaussian mixture with expectation-maximization.

    Return (cluster ids, weights, means, variances), followed by each point's responsibilities and log density.
    """
    cluster_ids = np.array(list(centres))
    resp = np.eye(len(cluster_ids))[
        squared_distances(vectors, list(centres.values())).argmin(axis=1)
    ]
    for _ in range(iterations):
        cluster_ids, resp = (
            cluster_ids[resp.sum(axis=0) > 0],
            resp[:, resp.sum(axis=0) > 0],
        )
        means = np.array([np.average(vectors, axis=0, weights=r) for r in resp.T])
        raw_variances = [
            np.average((vectors - mean) ** 2, axis=0, weights=r)
            for mean, r in zip(means, resp.T)
        ]
        weights = resp.mean(axis=0)
        variances = np.maximum(raw_variances, 1e-10)
        log_joint = (
            np.log(weights)
            - (
                squared_distances(vectors, means, variances)
                + np.log(2 * np.pi * variances).sum(axis=1)
            )
            / 2
        )
        log_densities = np.logaddexp.reduce(log_joint, axis=1)
        resp = np.exp(log_joint - log_densities[:, None])
    return (cluster_ids, weights, means, variances), resp, log_densities
