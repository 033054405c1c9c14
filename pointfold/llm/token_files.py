"""Store a corpus as a single stream of token ids, in compressed blocks that can be read independently.

A token directory contains two Parquet tables, which provides Spark's atomic commits and splittable files:

- `blocks` has one row per block: the `payload` (see `range_coder`), the `doc_ids` and `lengths` of its
  documents, its partition (`part`) and `offset` within it, and a `checksum` that ties these to the payload.
- `parts` has each partition's `start` in the stream and its `size`. It is written last, so it serves
  as a completion marker and allows blocks lost later to be detected.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointfold.bounded import collect_bounded, create_local_df
from pointfold.llm.batches import iter_chunks
from pointfold.llm.documents import document_key, text_bytes
from pointfold.llm.range_coder import CorruptBlockError, decode_block, encode_block
from pointfold.llm.text_encoder import TextEncoder
from pointfold.storage import HadoopPath

TEXT_BATCH_BYTES = 8 << 20
# Limit row groups to a few blocks so that files are splittable and readers use little memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "checksum": pa.int64(),
        "payload": pa.binary(),
    }
)
_PART_SCHEMA = "part int, start long, size long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 22,
) -> None:
    """Write each row's token ids, followed by `end_id`, to a new token directory in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` JSON file. A null or empty text produces only `end_id`,
    which may also occur within a text. Rows are not deduplicated, so duplicate rows are repeated in
    the stream. Rows with the same id are ordered by a hash of their text, and null ids sort last.
    Other columns are ignored, and empty input produces an empty stream.

    The texts are shuffled once, by range. A block holds whole documents totaling at most `block_ids`
    tokens, or a single longer document. Larger blocks compress better; smaller ones are faster to fetch.
    """
    spark = documents.sparkSession
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = spark.sparkContext.broadcast(
        TextEncoder(HadoopPath(spark, tokenizer_path).read_text())
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], TEXT_BATCH_BYTES, len(batch)):
                ids, ends = encoder.value.encode(batch["text"][chunk])
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(
                    np.int32
                )
                terminated_ids = pa.ListArray.from_arrays(
                    offsets, np.insert(ids, ends, end_id)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": terminated_ids}
                )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for block in _pack_blocks(tokenize(batches), block_ids):
            lengths = block["ids"].value_lengths().to_pylist()
            payload = encode_block(block["ids"].flatten().to_numpy())
            row = dict(
                part=part,
                offset=offset,
                doc_ids=block["doc_id"].to_pylist(),
                lengths=lengths,
                payload=payload,
            )
            yield pa.RecordBatch.from_pylist(
                [{**row, "checksum": _checksum(row)}], _BLOCK_SCHEMA
            )
            offset += sum(lengths)

    # Salt the range key with the source partition id so that a heavily duplicated row does not become a hot key.
    keyed = documents.select(document_key(), F.spark_partition_id(), text_bytes()).toDF(
        "key", "origin", "text"
    )
    ordered = (
        keyed.repartitionByRange("key", "origin")
        .sortWithinPartitions("key")
        .select("key.doc_id", "text")
    )
    ordered.mapInArrow(compress, from_arrow_schema(_BLOCK_SCHEMA)).selectExpr(
        "*",
        "aggregate(lengths, offset, (reached, length) -> reached + length) AS end",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
    ).write.options(**_PARQUET_OPTIONS).parquet(f"{path}/blocks")
    encoder.destroy()

    sizes = (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.max("end").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", start.alias("start"), "size").write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids`.

    `ids` is an array, or little-endian uint32 bytes if `packed` is set. `between` is an inclusive
    `doc_id` range; only blocks that overlap it are decoded. No documents are shuffled. A checksum
    mismatch fails the job with `CorruptBlockError`. Missing or extra blocks raise the same error
    before any block is decoded; use `audit_token_files` to locate them.
    """
    parts = collect_bounded(
        spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"),
        2,
        "the parts of the stream",
    )
    blocks = spark.read.parquet(f"{path}/blocks")
    (actual,), expected = blocks.selectExpr(
        "zeroifnull(sum(end - offset))"
    ).first(), sum(part.size for part in parts)
    if actual != expected:
        raise CorruptBlockError(
            f"the blocks at {path} hold {actual} ids, but {expected} were written"
        )
    if between:
        blocks = blocks.where(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _expand_block(batch.slice(i, 1).to_pylist()[0], packed)

    joined = blocks.select(*_BLOCK_SCHEMA.names).join(
        F.broadcast(create_local_df(spark, parts, _PART_SCHEMA)), "part"
    )
    ids_field = "ids binary" if packed else "ids array<int>"
    documents = joined.mapInArrow(
        decompress, f"doc_id long, start long, n_tokens long, {ids_field}"
    )
    return documents.where(F.col("doc_id").between(*between)) if between else documents


def audit_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Report the corrupt ranges of a token directory: `part`, `start` (stream offset), `n_tokens` and `fault`.

    `fault` is `unreadable` for blocks that are missing or fail a checksum, and `repeated` for each
    extra copy of a block. Every block is decoded, but only the offsets of valid blocks are shuffled.
    Returns no rows for an intact directory, including one with an empty stream.
    """

    def get_valid_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                if _is_valid_block(row := batch.slice(i, 1).to_pylist()[0]):
                    bounds = {
                        "part": row["part"],
                        "offset": row["offset"],
                        "end": row["offset"] + sum(row["lengths"]),
                    }
                    yield pa.RecordBatch.from_pylist([bounds])

    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{path}/blocks"
    )
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    # Append an empty sentinel block to each partition so that missing trailing blocks also show up as a gap.
    sentinels = parts.selectExpr("part", "size AS offset", "size AS end")
    ranges = blocks.mapInArrow(
        get_valid_ranges, "part long, offset long, end long"
    ).union(sentinels)
    previous_end = F.lag("end", default=0).over(
        Window.partitionBy("part").orderBy("offset")
    )
    discontinuities = ranges.withColumn("reached", previous_end).where(
        "offset != reached"
    )
    return parts.join(discontinuities, "part").selectExpr(
        "part",
        "start + least(offset, reached) AS start",
        "abs(offset - reached) AS n_tokens",
        "IF(offset > reached, 'unreadable', 'repeated') AS fault",
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents, in order, into batches of at most `block_ids` tokens. A longer document gets its own batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while True:
            n_docs = max(
                1,
                int(
                    pending["ids"]
                    .value_lengths()
                    .to_numpy()
                    .cumsum()
                    .searchsorted(block_ids, "right")
                ),
            )
            if n_docs == len(pending):
                break
            yield pending[:n_docs]
            pending = pending[n_docs:]
    if pending is not None:
        yield pending


def _checksum(row: dict) -> int:
    """Compute the CRC-32 of a block's metadata, formatted as decimals, and its payload's trailing checksum."""
    fields = [row["part"], row["offset"], *row["doc_ids"], *row["lengths"]]
    return zlib.crc32(
        ",".join("" if field is None else str(field) for field in fields).encode()
        + row["payload"][-4:]
    )


def _is_valid_block(row: dict) -> bool:
    try:
        _verify_and_decode_block(row)
    except CorruptBlockError:
        return False
    return True


def _verify_and_decode_block(row: dict) -> np.ndarray:
    if _checksum(row) != row["checksum"]:
        raise CorruptBlockError(
            f"the documents at {row['offset']} in part {row['part']} do not match their checksum"
        )
    return decode_block(row["payload"])


def _expand_block(row: dict, packed: bool) -> pa.RecordBatch:
    ids = _verify_and_decode_block(row)
    offsets = np.cumsum([0, *row["lengths"]])
    if packed:
        buffers = [
            None,
            pa.py_buffer((ids.itemsize * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    else:
        column = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32)
        )
    doc_ids = pa.array(row["doc_ids"], pa.int64())
    starts = row["start"] + row["offset"] + offsets[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "n_tokens": np.diff(offsets),
            "ids": column,
        }
    )
