"""Jobs that run the corpus operators with production settings on a directory of standard tables."""

import hashlib
import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.llm.chat import add_token_masks, rotate_perspectives
from pointfold.llm.decontamination import flag_contamination
from pointfold.llm.documents import text_bytes, total_length
from pointfold.llm.language_id import fit_language_model, identify_languages
from pointfold.llm.line_frequency import remove_boilerplate_lines
from pointfold.llm.mixing import Source, mix_sources
from pointfold.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from pointfold.llm.sharding import assign_shards
from pointfold.llm.shuffles import settle
from pointfold.llm.simhash import group_near_duplicates
from pointfold.llm.suffix_dedup import remove_repeated_substrings
from pointfold.llm.text_statistics import METRIC_COLUMNS, add_text_statistics
from pointfold.llm.token_files import read_token_files, write_token_files
from pointfold.llm.toxicity import fit_toxicity_model, score_toxicity
from pointfold.llm.unit_dedup import remove_repeated_units
from pointfold.llm.vector_codes import compress_vectors
from pointfold.operators.joins import skew_aware_join
from pointfold.storage import HadoopPath, Outputs

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
CORPUS_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PASSAGE_WORDS = 20
# Below this many bytes per core, a table may be a single row group and would be processed by only one task.
SMALL_TABLE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table. Small tables are repartitioned across all cores because text processing is CPU-heavy."""
    path = f"{folder}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(num_cores)
        if HadoopPath(spark, path).size() < num_cores * SMALL_TABLE_BYTES
        else df
    )


def cyclic_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the repeating weights 5, 2, 1, 5, 2, ... to the sources in order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training split of `labels`: the two thirds not held out for evaluation."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter(~_is_toxicity_test())


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item (up to 2 mismatches) and locate the overlaps."""
    flagged_df = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        "overlap_words",
        "overlaps",
        "item_ids",
        "common_item_ids",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filters.

    A document is kept if it passes the base checks and enough text remains after removing its source's boilerplate.
    """
    quality_df = remove_boilerplate_lines(
        add_text_statistics(read_table(spark, folder, "documents"))
    )
    passes_filters = (F.col("kept") & ~F.col("base_failed")).alias("kept")
    return quality_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", passes_filters, "removed_chars"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix the same size as the corpus."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "source"
    )
    sampled_df, sources_df = mix_sources(documents, cyclic_weights)
    joined_df = sampled_df.join(
        F.broadcast(sources_df), sampled_df["source"].eqNullSafe(sources_df["source"])
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def chat_perspectives(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Render every conversation from each participant's perspective, as text and tokens with loss masks.

    The tokenizer defaults to a file in the local directory set by `TOKENIZER_DIR`.
    """
    tokenizer_path = tokenizer_path or _default_tokenizer(CHAT_TOKENIZER)
    return add_token_masks(
        rotate_perspectives(read_table(spark, folder, "conversations")), tokenizer_path
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _fold(4) == 2
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, keeping identical texts in the same shard."""
    documents = read_table(spark, folder, "documents").withColumn(
        "text_crc32", F.crc32(text_bytes())
    )
    metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the first document in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 2.
    """
    components_df = group_near_duplicates(read_table(spark, folder, "documents"))
    return components_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20+ words whose lines or clauses occurred earlier, and return the text and removed spans."""
    deduped_df = remove_repeated_units(
        read_table(spark, folder, "documents"), "clause", min_words=PASSAGE_WORDS
    )
    return deduped_df.select("doc_id", "removed_chars", "removed_spans", "kept_text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier, holding out a third of the labels from training."""
    documents = read_table(spark, folder, "documents")
    scored_df = score_toxicity(
        documents,
        fit_toxicity_model(documents, toxicity_training_labels(spark, folder)),
    )
    return scored_df.select(
        "doc_id", _is_toxicity_test().alias("held_out"), "score", "predicted"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_manifest(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write tokenized documents to the `tokens` directory and read back each one's offset, length and checksum.

    The tokenizer defaults to a file in the local directory set by `TOKENIZER_DIR`.
    """
    tokenizer_path = tokenizer_path or _default_tokenizer(CORPUS_TOKENIZER)
    path = Outputs(spark, output_dir).path("tokens")
    write_token_files(
        spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_path, END_ID
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and hashes of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    collapsed_df = collapse_periodic_runs(documents.select("doc_id", "text"))
    return collapsed_df.withColumn("best", most_repeated_run()).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", format_run)), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each valid embedding using 8 codebooks of 16 entries.

    Returns each embedding's code and quantization error, the total error for its label, and a hash of the codebooks.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )
    codes_df, codebooks, _ = compress_vectors(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = settle(
        codes_df.drop("embedding").withColumn("label", F.struct("label")), "codes"
    )
    label_stats_df = codes_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error"), F.count("*").alias("n")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return skew_aware_join(codes_df, label_stats_df, ["label"], "n").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
        "evaluations",
    )


def _default_tokenizer(file_name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer_path, or set TOKENIZER_DIR to a local folder that holds {file_name}"
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def _fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its ID. Null IDs go to fold 0."""
    return F.zeroifnull(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    )


def _is_toxicity_test() -> Column:
    return _fold(3) == 1
