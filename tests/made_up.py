"""Synthetic test data, including deliberately invalid vectors and malformed lines."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
VECTOR = pa.list_(pa.float64())
FLOATS = pa.list_(pa.float32())
SCHEMAS = {
    "points": {"point_id": ID, "source_id": ID, "round_no": INT, "features": VECTOR},
    "point_lines": {"file_name": TEXT, "line_no": ID, "line": TEXT},
    "point_updates": {
        "update_id": ID,
        "point_id": ID,
        "measured_at": pa.timestamp("us"),
        "features": VECTOR,
    },
    "wide_points": {"point_id": ID, "features": FLOATS},
    "embeddings": {"vec_id": ID, "embedding": FLOATS},
    "assignments": {"point_id": ID, "cluster_id": ID},
    "prior_assignments": {"point_id": ID, "cluster_id": ID},
    "point_labels": {"point_id": ID, "class_id": ID},
    "centroids": {"model_name": TEXT, "cluster_id": ID, "centroid": VECTOR},
    "cluster_summaries": {
        "tier": TEXT,
        "cluster_id": ID,
        "n": ID,
        "sums": VECTOR,
        "sumsqs": VECTOR,
    },
    "placements": {"point_id": ID, "round_no": INT, "tier": TEXT, "cluster_id": ID},
    "retained_points": {"point_id": ID, "features": VECTOR},
}

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 8,
    [1.0] * 10,
    *([1.0] * 8 + [x] for x in (None, np.nan, np.inf, -np.inf)),
]

_LAST_EIGHT_FEATURES = ",2,3,4,5,6,7,8,9"
# Pairs of (line, expected fault). The fault is None for valid lines.
LINE_VALIDATION_CASES = [
    (f"7,1{_LAST_EIGHT_FEATURES}", None),
    (f" \t+007 , -0.0\t{_LAST_EIGHT_FEATURES} ", None),
    (f"-9223372036854775808,+1.5E+2{_LAST_EIGHT_FEATURES}", None),
    (f"9223372036854775807,.5{_LAST_EIGHT_FEATURES}", None),
    (f"000000000000000000000000012,5.{_LAST_EIGHT_FEATURES}", None),
    (f"13,1e-999{_LAST_EIGHT_FEATURES}", None),
    (f"14,0.1000000000000000055511151231257827021182{_LAST_EIGHT_FEATURES}", None),
    (None, "blank"),
    ("", "blank"),
    (" \t ", "blank"),
    ("# a comment", "field_count"),
    (f"7{_LAST_EIGHT_FEATURES}", "field_count"),
    (f"7,1{_LAST_EIGHT_FEATURES},", "field_count"),
    (f"7,1{_LAST_EIGHT_FEATURES}".replace(",", ";"), "field_count"),
    (f"7,1{_LAST_EIGHT_FEATURES}" * 1500, "field_count"),
    *(
        (f"{id_},1{_LAST_EIGHT_FEATURES}", "bad_id")
        for id_ in ("id", "", "12.0", "12.", "1e3", "+", "1 2", "١", "\f7", str(2**63))
    ),
    *(
        (f"7,{value}{_LAST_EIGHT_FEATURES}", "bad_number")
        for value in (
            "",
            ".",
            "e5",
            "1e",
            "--1",
            "1 2",
            "nan",
            "Infinity",
            "1e999",
            "1d",
            "0x1p2",
            '"1"',
            "−1",
            "1\f",
        )
    ),
]


def make_blobs(
    count: int, dimension: int = 9, clusters: int = 5, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return points around random centres and their cluster labels. Integer values make ties common and sums exact."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(clusters, size=count)
    centres = rng.integers(-60, 60, (clusters, dimension))
    return (centres[labels] + rng.integers(-4, 5, (count, dimension))).astype(
        float
    ), labels


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return tables with skewed keys, identical vectors, exact ties, extreme ids, gaps, nulls and duplicates."""
    rng, count = np.random.default_rng(1), 1500
    vectors, labels = make_blobs(count, clusters=7)
    vectors[labels == 0] = vectors[labels == 0][0]
    vectors[labels == 1, 4] = 3
    vectors[-12:] = rng.integers(-900, 900, (12, 9))
    ids = [
        -(2**63),
        2**63 - 1,
        2**53 + 1,
        *(7 * rng.permutation(count - 3) - 200).tolist(),
    ]
    rows, labels = vectors.tolist(), labels.tolist()

    def pick(*values):
        return values[rng.integers(len(values))]

    def make_summary_row(tier, cluster_id, members):
        members = np.array(members, dtype=float)
        return (
            tier,
            cluster_id,
            len(members),
            members.sum(axis=0).tolist(),
            (members**2).sum(axis=0).tolist(),
        )

    def get_members(cluster_id):
        return [row for row, label in zip(rows[:700], labels) if label == cluster_id]

    points = [
        (
            id_,
            pick(17, 17, None, int(rng.integers(200))),
            pick(2, 5, 5, 6, 9, None),
            row,
        )
        for id_, row in zip(ids, rows)
    ]
    points += [(10**6 + i, 999, 3, vector) for i, vector in enumerate(INVALID_VECTORS)]
    points += [(2 * 10**6, 17, 2, [0.0] * 9), (2 * 10**6 + 1, 17, 5, [2.0] * 9)]
    day_us = 86_400_000_000
    updates = [
        (
            i,
            pick(ids[0], pick(*ids[:60]), 5 * 10**6 + i, None),
            pick(None, day_us - 1, day_us, 9 * day_us),
            row,
        )
        for i, row in enumerate(rows[:300])
    ]
    updates += [
        (900 + i, ids[0], 20 * day_us, vector)
        for i, vector in enumerate(INVALID_VECTORS)
    ]
    lines = [
        ("data2", 3 * i, line) for i, (line, _) in enumerate(LINE_VALIDATION_CASES)
    ]
    lines += [
        ("data10", 1, f"7,0{_LAST_EIGHT_FEATURES}"),
        ("Data", 1, f"13,4{_LAST_EIGHT_FEATURES}"),
    ]
    lines += [("_SUCCESS", 1, "x"), (".old", 1, f"7,1{_LAST_EIGHT_FEATURES}")]
    placements = [(10**7 + i, pick(1, 2), "DS", pick(0, 4)) for i in range(40)]
    placements += [(id_, 4, "CS", pick(0, 1, 2, 3, 8)) for id_ in ids[:30]] + [
        (id_, 1, "RS", None) for id_ in ids[:9]
    ]
    placements += [(ids[9], 2, "CS", 9)] + [
        (2 * 10**7 + i, 4, "RS", None) for i in range(320)
    ]
    placements += [(3 * 10**7, 2, "DS", None), (3 * 10**7 + 1, 4, "CS", None)]
    return {
        "points": points,
        "point_lines": lines[::-1],
        "point_updates": updates + updates[:40] + [updates[5]] * 150,
        "wide_points": [
            (i, row) for i, row in enumerate(make_blobs(12, 256)[0].tolist() * 2)
        ]
        + [(99, None)],
        "embeddings": [
            (-i, row) for i, row in enumerate(make_blobs(80, 64)[0].tolist())
        ]
        + [(1, [np.nan] * 64)],
        "assignments": [
            (id_, pick(*[10 * min(label, 4)] * 9, None, -1))
            for id_, label in zip(ids[:1300], labels)
        ]
        + [
            (ids[1300], 2**40),
            (ids[1301], 77),
            (ids[1302], 77),
            (ids[1303], -5),
            (10**6, 55),
            (3 * 10**6, 0),
        ],
        "prior_assignments": [
            (pick(*ids), pick(0, 10, 20, -1, None)) for _ in range(900)
        ]
        + [(ids[4], -1)] * 500,
        "point_labels": [
            (id_, pick(label, label, label, 0, None))
            for id_, label in list(zip(ids, labels))[:150] * 2
        ]
        + [(ids[200], 50), (4 * 10**6, 1)],
        "centroids": [
            ("current", 9, [1.0] * 9),
            ("current", 3, [-1.0] * 9),
            ("current", 12, [1e7] * 9),
        ]
        + [("current", 20 - i, rows[i // 2]) for i in range(6)]
        + [("fine", 2 * i, rows[i]) for i in range(20)]
        + [("codebook", 2 * i, rows[i]) for i in range(150)]
        + [("previous", 5, rows[0])],
        "cluster_summaries": [
            make_summary_row("DS", 0, get_members(1)),
            make_summary_row("DS", 1, [[1] * 9, [-1] * 9]),
            make_summary_row("DS", 4, get_members(0)[:1]),
            *(make_summary_row("CS", i, get_members(2)[i::3]) for i in range(3)),
            make_summary_row("CS", 3, get_members(1)[:20]),
            make_summary_row("CS", 7, get_members(2)[::3]),
            make_summary_row("CS", 8, get_members(2)[:1]),
            make_summary_row("CS", 9, get_members(0)[:2]),
        ],
        "placements": placements + placements[::7],
        "retained_points": [(2 * 10**7 + i, row) for i, row in enumerate(rows[-320:])],
    }


def make_degenerate_tables() -> dict[str, list[tuple]]:
    """Return tables with no valid input points, no labels and only zero-variance clusters."""
    return {
        **{name: [] for name in SCHEMAS},
        "points": [(1, None, 1, None), (2, 5, 1, [])],
        "centroids": make_edge_case_tables()["centroids"],
        "cluster_summaries": [
            (tier, 0, 1, [1.0] * 9, [1.0] * 9) for tier in ("DS", "CS")
        ],
        "placements": [(3, 1, "RS", None)],
        "retained_points": [(3, [1.0] * 9)],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_text(path: Path, points: dict[int, np.ndarray], extra: str = "") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{id_},{','.join(map(str, vector))}\n" for id_, vector in points.items()
        )
        + extra
    )


def make_drifting_chunks(dimension: int = 3) -> list[dict[int, np.ndarray]]:
    """Return three chunks with two initial clusters, two clusters that appear later, outliers and a reused id."""
    vectors, labels = make_blobs(1500, dimension, clusters=4, seed=3)
    vectors[::130] *= 25
    chunk_indices = np.maximum(np.arange(1500) % 3, labels - 1)
    chunks = [
        {int(id_): vectors[id_] for id_ in np.flatnonzero(chunk_indices == i)}
        for i in range(3)
    ]
    chunks[2][min(chunks[0])] = np.full(dimension, -9000.0)
    return chunks


def make_point_rows(*chunks):
    """Build point rows from (round_no, points) pairs. A pair with no points produces an end-of-round marker."""
    rows = [
        (id_, 0, round_no, list(vector))
        for round_no, points in chunks
        for id_, vector in points.items()
    ]
    return rows + [
        (None, None, round_no, None) for round_no, points in chunks if not points
    ]


def split_into_thirds(chunk):
    return [dict(list(chunk.items())[offset::3]) for offset in range(3)]
