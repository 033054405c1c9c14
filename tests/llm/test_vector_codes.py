import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pointfold.bounded import create_local_df
from pointfold.llm import queries
from pointfold.llm.vector_codes import (
    compress_vectors,
    encode_vectors,
    nearest_entries,
    pivot_distances,
)
from tests.helpers import is_valid
from tests.llm import brute_force
from tests.llm.corpora import read
from tests.test_scaling import fail_first_task_attempt, simulate_executor_loss

# The invalid vectors are synthetic test data.
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 7,
    [1.0] * 16,
    *([0.5] * 7 + [x] for x in (None, np.nan, np.inf, -np.inf)),
]


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def integer_vectors(count):
    return arrays(np.int64, (count, 3), elements=st.integers(-3, 3))


@settings(deadline=None, max_examples=300)
@given(
    integer_vectors(30),
    integer_vectors(9),
    integer_vectors(3),
    st.sampled_from([1, 7, 10**4, 10**9, 1 << 38]),
)
def test_pruning_preserves_nearest_entry_and_tie_breaking(
    subvectors, codebook, pivots, scale
):
    subvectors = subvectors * scale
    codebook = codebook * scale + codebook[::-1] // 3
    pivots = pivots * scale
    indices, min_distances, _ = nearest_entries(
        subvectors,
        pivot_distances(subvectors, pivots),
        codebook,
        pivot_distances(codebook, pivots),
    )
    distances = ((subvectors[:, None] - codebook).astype(object) ** 2).sum(axis=2)
    assert (indices.tolist(), min_distances.tolist()) == (
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


@pytest.mark.parametrize("pivots", [1, 6, 20])
def test_codes_match_brute_force_with_ties_and_skew(spark, fragmented, pivots):
    vectors = (
        np.random.default_rng(pivots).integers(-3, 3, (300, 8)) / 4096 + 1e-5
    ).tolist()
    vectors[:150:2] = [vectors[0]] * 75
    result = compress_vectors(
        make_embeddings_df(spark, list(enumerate(vectors, -40))),
        parts=4,
        rounds=3,
        pivots=pivots,
    )
    codebooks, codes = brute_force.product_quantize(vectors, parts=4, rounds=3)
    assert np.array_equal(result.codebooks, codebooks)
    assert [(row.code, row.error) for row in sorted(result.vectors.collect())] == codes


def test_clustered_subvectors_need_few_evaluations_and_report_exact_reconstruction_error(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(16, 8)), (20, 1)) + rng.normal(0, 0.01, (320, 8))
    result = compress_vectors(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), parts=2, rounds=1
    )
    for row in result.vectors.withColumn("restored", result.restored()).collect():
        assert row.evaluations <= 4
        assert (
            (
                np.floor(np.multiply(row.embedding, 4096))
                - np.multiply(row.restored, 4096)
            )
            ** 2
        ).sum() == row.error


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (-(2**63), [0.25] * 8),
        (5, [-1.0] * 8),
        (5, [3.0] * 8),
        (5, [3.0] * 8),
        (7, [2e5] * 8),
        (None, [0.0] * 8),
    ]
    embeddings_df = make_embeddings_df(
        spark, valid_rows[::-1] + [(1, vector) for vector in INVALID_VECTORS]
    )
    encoded_df = compress_vectors(
        embeddings_df.selectExpr("*", "'x' AS CODE", "'own' AS n", "1 AS `a.b`"),
        entries=3,
    ).vectors
    _, codes = brute_force.product_quantize(
        [vector for _, vector in valid_rows], entries=3
    )
    assert encoded_df.columns == [
        "vec_id",
        "embedding",
        "n",
        "a.b",
        "code",
        "error",
        "evaluations",
    ]
    assert Counter(
        (row.vec_id, row.n, row.code, row.error) for row in encoded_df.collect()
    ) == Counter((vec_id, "own", *code) for (vec_id, _), code in zip(valid_rows, codes))


def test_error_is_null_on_long_overflow_and_oversized_component_raises(spark):
    distant_df = make_embeddings_df(spark, [(1, [1e8] * 8), (2, [-1e8] * 8)])
    assert [
        row.error
        for row in compress_vectors(distant_df, entries=1, rounds=1).vectors.collect()
    ] == [None, None]
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_embeddings_df(spark, [(1, [-1e30] * 8)]))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_empty_result_without_valid_vectors(spark, rows):
    result = compress_vectors(make_embeddings_df(spark, rows))
    assert (
        result.vectors.select("code", "error").collect() == []
        and result.codebooks.size == 0
    )


def test_codes_are_unaffected_by_task_retries_and_executor_loss(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 8)).tolist()
    encoded_df = compress_vectors(
        fail_first_task_attempt(make_embeddings_df(spark, list(enumerate(vectors)))),
        rounds=2,
    ).vectors
    simulate_executor_loss(spark)
    assert [
        (row.code, row.error) for row in sorted(encoded_df.collect())
    ] == brute_force.product_quantize(vectors, rounds=2)[1]


@pytest.mark.parametrize("count", [5, 200])
def test_job_matches_brute_force(spark, folders, tmp_path, count):
    rows = sorted(read(folders["given"], "embeddings"), key=lambda row: row["vec_id"])[
        :count
    ]
    rows[0]["label"] = rows[2]["label"] = rows[1]["embedding"] = None
    schema = pq.read_schema(f"{folders['given']}/embeddings.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows[::-1], schema), tmp_path / "embeddings.parquet"
    )

    valid_rows = [row for row in rows if is_valid(row["embedding"], 64)]
    label_errors = Counter()
    codebooks, codes = brute_force.product_quantize(
        [row["embedding"] for row in valid_rows]
    )
    for row, (_, error) in zip(valid_rows, codes):
        label_errors[row["label"]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    assert sorted(
        queries.embedding_codes(spark, str(tmp_path)).drop("evaluations").collect()
    ) == [
        (row["vec_id"], code.hex(), error, label_errors[row["label"]], digest)
        for row, (code, error) in zip(valid_rows, codes)
    ]


def test_saved_codebooks_reproduce_training_codes_and_encode_new_rows(
    spark, fragmented, tmp_path
):
    def make_df(vectors):
        return spark.createDataFrame(
            list(enumerate(vectors)), "vec_id long, embedding array<double>"
        )

    train_vectors, new_vectors = (
        np.random.default_rng(5).integers(-3, 4, size=(2, 60, 6)) / 4
    )
    trained = compress_vectors(
        make_df(train_vectors.tolist()), parts=3, entries=5, rounds=2, scale=4
    )
    trained.codebook_table().write.parquet(f"{tmp_path}/codebooks")
    codebooks_df = spark.read.parquet(f"{tmp_path}/codebooks")
    reencoded_df = encode_vectors(trained.vectors, codebooks_df).vectors
    assert sorted(reencoded_df.drop("evaluations").collect()) == sorted(
        trained.vectors.drop("evaluations").collect()
    )

    invalid_vectors = [None, [], [None] * 6, [float("nan")] * 6, *[[0.0] * 3] * 70]
    encoded_df = encode_vectors(
        make_df(new_vectors.tolist() + invalid_vectors), codebooks_df
    ).vectors
    distances = (((4 * new_vectors).reshape(60, 3, 1, 2) - trained.codebooks) ** 2).sum(
        axis=3
    )
    expected = zip(
        range(60),
        map(bytes, distances.argmin(axis=2).tolist()),
        distances.min(axis=2).sum(axis=1),
    )
    assert sorted(encoded_df.select("vec_id", "code", "error").collect()) == list(
        expected
    )
    assert encode_vectors(make_df([]), codebooks_df).vectors.collect() == []
    for malformed_df in (
        codebooks_df.limit(0),
        codebooks_df.filter("part != 1 OR entry != 2"),
        codebooks_df.union(codebooks_df),
    ):
        with pytest.raises(ValueError, match="must have"):
            encode_vectors(make_df([]), malformed_df)
