import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pointfold.llm import queries, text_encoder
from pointfold.llm.context_mixing import fit_mixture
from pointfold.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from pointfold.llm.text_encoder import TextEncoder
from pointfold.llm.token_files import (
    audit_token_files,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, read
from tests.test_scaling import fail_first_task_attempt

TOKEN_SEQUENCES = st.lists(
    st.sampled_from([0, 1, 2, 3, 255, 65_536, MAX_ID]), min_size=1, max_size=9
)


@pytest.fixture
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


def expected_token_ids(path, texts, end=(2,)):
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end]
        for text in texts
    ]


def generate_markov_tokens(order, num_tokens=150_000, vocab_size=16):
    """Generate IDs with two candidates per context of `order` preceding IDs, for about one bit of entropy per token."""
    rng = np.random.default_rng(order)
    transitions = rng.integers(vocab_size, size=(vocab_size,) * order + (2,))
    ids = [0] * order
    for choice in rng.integers(2, size=num_tokens):
        ids.append(transitions[(*ids[len(ids) - order :], choice)])
    return np.array(ids)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(TOKEN_SEQUENCES, st.sampled_from([1, 2, 7, 300])),
        min_size=1,
        max_size=4,
    )
)
def test_block_round_trips(patterns):
    ids = [id_ for pattern, repeats in patterns for id_ in pattern * repeats]
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


@pytest.mark.parametrize("source", ["uniform", "skewed", "surprise", "every id"])
def test_large_blocks_round_trip(source):
    rng = np.random.default_rng(0)
    ids = {
        "uniform": rng.integers(50_000, size=300_001),
        "skewed": rng.zipf(1.3, 400_000) % MAX_ID,
        "surprise": np.where(
            rng.random(400_000) < 0.001, rng.integers(MAX_ID, size=400_000), 7
        ),
        "every id": rng.permutation(MAX_ID + 1),
    }[source]
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compression_approaches_entropy_for_each_markov_order(order):
    ids = generate_markov_tokens(order)
    assert 8 * len(encode_block(ids)) < 1.3 * len(ids)


def test_intervals_are_contiguous_and_match_interpolated_ngram_probabilities():
    rng, vocab_size = np.random.default_rng(3), 13
    ids = (rng.zipf(1.6, 4000) % vocab_size).tolist()
    counts = {2: Counter(zip(ids, ids[1:], ids[2:]))}
    counts[1] = Counter(trigram[1:] for trigram in counts[2])
    unigrams = (
        np.bincount([symbol for _, symbol in counts[1]], minlength=vocab_size) + 0.5
    )

    def interpolate_probs(context):
        if not context:
            return unigrams / unigrams.sum()
        observed = np.array(
            [counts[len(context)][*context, symbol] for symbol in range(vocab_size)]
        )
        discounted = np.where(observed >= 3, observed - 7 / 8, 0)
        weight = np.floor(32 * discounted.sum() / max(observed.sum(), 1)) / 32
        return weight * discounted / max(discounted.sum(), 1) + (
            1 - weight
        ) * interpolate_probs(context[1:])

    model = fit_mixture(
        np.array([a << 8 | b << 4 | c for a, b, c in counts[2].elements()]), vocab_size
    )
    for a, b in np.ndindex(vocab_size, vocab_size):
        starts, ends = model.intervals(
            np.full(vocab_size, a << 4 | b), np.arange(vocab_size)
        )
        assert starts.tolist() == [0, *ends[:-1]] and ends[-1] <= 1 << model.bits
        assert (ends - starts) / (1 << model.bits) == pytest.approx(
            interpolate_probs((a, b)), abs=0.006
        )
        for values in (starts, ends - 1):
            assert model.locate(np.full(vocab_size, a << 4 | b), values)[
                0
            ].tolist() == list(range(vocab_size))


def test_decode_detects_corruption_or_truncation_at_any_byte():
    # The corruption is simulated.
    block = encode_block(np.arange(40) % 7)
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(
    tokenizer_dir, monkeypatch, name, by_word
):
    monkeypatch.setattr(text_encoder, "MAX_REMEMBERED_BYTES", 30_000)
    rng = random.Random(0)
    path = f"{tokenizer_dir}/{name}"
    text_pieces = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 ́\0ΣσİaE1'.#漢😀가",
        "'s",
        "<|endoftext|>",
        "the",
        " ",
    ]
    text_pieces += [*'J\u030cÉßж"\\]^-_[<', "<|ENDOFTEXT|>", "'S"]
    with open(path) as file:
        encoder = TextEncoder(file.read())
    assert encoder.by_word == by_word
    for _ in range(8):
        texts = [
            "".join(rng.choices(text_pieces, k=rng.randrange(30))) for _ in range(150)
        ]
        ids, ends = encoder.encode(pa.array(texts, pa.binary()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, ends[:-1])
        ] == expected_token_ids(path, texts, end=())


def test_edge_cases_round_trip_in_order_with_task_retries(
    spark, fragmented, tokenizer_path, tmp_path
):
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, generate_text(doc_id, doc_id % 40) + " #x")
            for doc_id in range(100, 200)
        ),
    ]
    df = documents(spark, rows).selectExpr(
        "*", "1 AS key", "2 AS origin", "3 AS ids", "4 AS start"
    )
    write_token_files(
        fail_first_task_attempt(df),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        block_ids=2000,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows),
        map(tuple, expected_token_ids(tokenizer_path, [row[1] for row in rows])),
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    lengths_by_block = pq.read_table(tmp_path / "blocks")["lengths"].to_pylist()
    assert len(lengths_by_block) > 6 and all(
        sum(lengths) <= 2000 or len(lengths) == 1 for lengths in lengths_by_block
    )


def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, fragmented, tokenizer_path, tmp_path
):
    df = spark.range(0, 1200, numPartitions=8).selectExpr(
        "IF(id % 6 = 0, id, 7) AS doc_id", "'a b' AS text"
    )
    write_token_files(df, str(tmp_path), tokenizer_path, end_id=2)
    assert (
        max(map(len, pq.read_table(tmp_path / "blocks")["doc_ids"].to_pylist())) < 500
    )
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 3600, 3))


def test_empty_input_produces_empty_token_stream(spark, tokenizer_path, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, end_id=2)
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == audit_token_files(spark, str(tmp_path)).collect()
        == []
    )


@pytest.mark.parametrize("column", ["payload", "lengths"])
def test_corrupt_block_raises_and_other_blocks_remain_readable(
    spark, tokenizer_path, tmp_path, column
):
    rows = [(doc_id, generate_text(doc_id, 5 + doc_id)) for doc_id in range(12)]
    write_token_files(
        documents(spark, rows),
        f"{tmp_path}/whole",
        tokenizer_path,
        end_id=2,
        block_ids=100,
    )
    # Simulate corruption in the first block.
    corruption_expr = {
        "payload": "concat(X'00', payload)",
        "lengths": "transform(lengths, length -> length - 1)",
    }[column]
    column_expr = f"IF(first_doc_id = 0, {corruption_expr}, {column}) AS {column}"
    blocks_df = spark.read.parquet(f"{tmp_path}/whole/blocks").selectExpr(
        f"* EXCEPT ({column})", column_expr
    )
    blocks_df.write.parquet(f"{tmp_path}/damaged/blocks")
    spark.read.parquet(f"{tmp_path}/whole/parts").write.parquet(
        f"{tmp_path}/damaged/parts"
    )
    with pytest.raises(PythonException, match="do not match their checksum"):
        read_token_files(spark, f"{tmp_path}/damaged").collect()
    intact_rows = (
        read_token_files(spark, f"{tmp_path}/damaged", between=(10, 11))
        .orderBy("start")
        .collect()
    )
    assert [row.ids for row in intact_rows] == expected_token_ids(
        tokenizer_path, [text for _, text in rows[10:]]
    )


def test_read_fails_on_missing_blocks_and_audit_locates_every_fault(
    spark, tokenizer_path, tmp_path
):
    rows = [(doc_id, generate_text(doc_id, 5 + doc_id)) for doc_id in range(8)]
    write_token_files(
        documents(spark, rows),
        f"{tmp_path}/whole",
        tokenizer_path,
        end_id=2,
        block_ids=1,
    )
    assert audit_token_files(spark, f"{tmp_path}/whole").collect() == []
    # Simulate faults: drop the first and last blocks, corrupt one block and duplicate another.
    corruption_expr = "IF(first_doc_id = 2, concat(X'00', payload), payload) AS payload"
    blocks_df = spark.read.parquet(f"{tmp_path}/whole/blocks").selectExpr(
        "* EXCEPT (payload)", corruption_expr
    )
    blocks_df = blocks_df.filter("first_doc_id NOT IN (0, 7)").union(
        blocks_df.filter("first_doc_id = 4")
    )
    blocks_df.write.parquet(f"{tmp_path}/damaged/blocks")
    spark.read.parquet(f"{tmp_path}/whole/parts").write.parquet(
        f"{tmp_path}/damaged/parts"
    )
    with pytest.raises(CorruptBlockError, match="were written"):
        read_token_files(spark, f"{tmp_path}/damaged")

    lengths = list(
        map(len, expected_token_ids(tokenizer_path, [text for _, text in rows]))
    )
    faults = {0: "unreadable", 2: "unreadable", 4: "repeated", 7: "unreadable"}
    expected = [
        (sum(lengths[:doc_id]), lengths[doc_id], fault)
        for doc_id, fault in faults.items()
    ]
    assert (
        sorted(audit_token_files(spark, f"{tmp_path}/damaged").drop("part").collect())
        == expected
    )


def test_token_manifest_matches_per_document_encoding(
    spark, folders, tokenizer_path, tmp_path
):
    rows = sorted(read(folders["given"]), key=lambda row: row["doc_id"])
    encoded = [
        np.array(ids, "<u4")
        for ids in expected_token_ids(tokenizer_path, [row["text"] for row in rows])
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert (
        sorted(
            queries.token_manifest(
                spark, folders["given"], output_dir=str(tmp_path)
            ).collect()
        )
        == expected
    )
    payloads = pq.read_table(tmp_path / "tokens" / "blocks")["payload"].to_pylist()
    assert sum(map(len, payloads)) < 0.8 * len(
        zlib.compress(np.concatenate(encoded).astype("<u2"))
    )


@pytest.mark.parametrize("job", [queries.token_manifest, queries.chat_perspectives])
def test_missing_tokenizer_error_names_required_env_var(
    spark, folders, monkeypatch, job
):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        job(spark, folders["tiny"])
