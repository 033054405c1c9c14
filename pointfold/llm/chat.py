"""Convert conversations with any number of speakers into training examples, one per speaker."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pointfold.llm.documents import text_or_empty
from pointfold.llm.shuffles import find_hot_keys, join_skewed, settle
from pointfold.llm.vocabularies import Vocabulary, load_vocabulary
from pointfold.operators.ranking import number_rows
from pointfold.storage import HadoopPath

# The ChatML markers around a message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
ASSISTANT = "assistant"
USER = "user"
UNKNOWN_SPEAKER = "unknown"
DIALOGUE_BATCH_SIZE = 256
# Unit for measuring a conversation's rendered size when detecting skew.
LOAD_UNIT_BYTES = 1024
_TOKENS_TYPE = pa.struct(
    {"input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", max_turns: int | None = None
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant and the rest as named users.

    `turns_df` has `conv_id`, `turn`, `text` and the speaker's name in `speaker_col`; other columns are
    ignored. The speaker "system" keeps that role and is not a participant. Null text is treated as empty,
    a null or blank speaker becomes "unknown", and turns with a null `conv_id` form one conversation.
    Duplicate rows are dropped. Unnumbered turns sort last, and ties are broken by speaker and text hash.

    By default a conversation is one segment regardless of length, so every reply has its full history
    as context. If its perspectives together would overload a task, each is rendered separately. If
    `max_turns` is set, the conversation is split into segments of at most that many turns, which bounds
    the turns per row. Segments share no context. A segment is rendered once per participant who speaks
    in it, so each participant turn is a training target exactly once. A segment with no participants
    is rendered once, with a null perspective and no target.

    Returns `conv_id`, `segment` (zero-based), `perspective`, `messages` (role, name, content), the
    ChatML `text`, and `loss_spans`: the `start` and exclusive `end`, in code points, of the content
    and closing marker of each assistant message.
    """
    if max_turns is not None and max_turns < 1:
        raise ValueError("a segment must have at least one turn")
    keyed_df = _add_turn_keys(turns_df, speaker_col)
    sizes_df = (
        settle(_estimate_conversation_sizes(keyed_df), "loads")
        if max_turns is None
        else None
    )
    hot_keys_df = F.broadcast(
        settle(
            find_hot_keys(keyed_df, ["conversation"], "ways", sizes_df),
            "huge-conversations",
        )
    )
    regular_df, skewed_df = (
        keyed_df.join(hot_keys_df, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    examples_df = _render(
        _with_perspectives(_number_turns_in_partition(regular_df), max_turns)
    )
    if hot_keys_df.isEmpty():
        return examples_df
    numbered_skewed_df = (
        _number_turns_by_perspective(skewed_df)
        if max_turns is None
        else _with_perspectives(_number_turns_by_range(skewed_df), max_turns)
    )
    return examples_df.union(_render(numbered_skewed_df))


def add_token_masks(examples_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `input_ids` and `loss_mask`, which is true for the tokens in `loss_spans`.

    `tokenizer_path` points to a ".tiktoken" ranks file or a `tokenizers` JSON file; the latter is
    slower. Markers missing from the vocabulary get the next unused ids. Markers are inserted by
    position, so a marker string inside a message is tokenized as ordinary text.
    """
    spark = examples_df.sparkSession
    tokenizer_definition = spark.sparkContext.broadcast(
        HadoopPath(spark, tokenizer_path).read_text()
    )

    @F.arrow_udf(from_arrow_type(_TOKENS_TYPE))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(
            str(tokenizer_path), tokenizer_definition.value, [OPEN, CLOSE]
        )
        for dialogues in batches:
            for start in range(0, len(dialogues), DIALOGUE_BATCH_SIZE):
                yield _encode_dialogues(
                    dialogues[start : start + DIALOGUE_BATCH_SIZE], vocabulary
                )

    def to_tokenizer_input(message: Column) -> Column:
        is_target = (message["role"] == ASSISTANT).alias("target")
        return F.struct(
            _format_header(message).alias("header"),
            message["content"].alias("content"),
            is_target,
        )

    tokens = F.inline(F.array(tokenize(F.transform("messages", to_tokenizer_input))))
    return examples_df.drop("input_ids", "loss_mask").select("*", tokens)


def _encode_dialogues(
    dialogues: pa.ListArray, vocabulary: Vocabulary
) -> pa.StructArray:
    """Return token ids and loss masks, encoding each distinct text once and reusing its ids across perspectives."""
    messages = dialogues.flatten()
    texts = pa.concat_arrays(
        [messages.field("header"), messages.field("content")]
    ).dictionary_encode()
    encoded = [
        vocabulary.encode(text) for text in [*texts.dictionary.to_pylist(), "\n"]
    ]
    encoded += [[marker_id] for marker_id in vocabulary.marker_ids]
    header_indices, content_indices = np.split(texts.indices.to_numpy(), 2)
    newline_index, open_index, close_index = range(len(texts.dictionary), len(encoded))

    def stack_per_message(*columns: np.ndarray | int) -> np.ndarray:
        return np.column_stack(np.broadcast_arrays(*columns))

    layout = stack_per_message(
        open_index, header_indices, content_indices, close_index, newline_index
    )
    token_lists = pa.array(encoded, pa.list_(pa.int32())).take(layout.ravel())
    is_target = messages.field("target").to_numpy(zero_copy_only=False)
    loss_mask = stack_per_message(False, False, is_target, is_target, False).repeat(
        token_lists.value_lengths().to_numpy()
    )
    offsets = token_lists.offsets.take(
        layout.shape[1] * np.append(0, dialogues.value_lengths().to_numpy().cumsum())
    )
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (token_lists.values, loss_mask)
    ]
    return pa.StructArray.from_arrays(list_columns, fields=list(_TOKENS_TYPE))


def _format_header(message: Column) -> Column:
    return F.concat(
        F.concat_ws(" name=", message["role"], message["name"]), F.lit("\n")
    )


def _add_turn_keys(turns_df: DataFrame, speaker_col: str) -> DataFrame:
    """Return each turn's non-null `conversation` key, its `order` sort key and its `content`."""
    name = F.nullif(
        F.trim(F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " ")),
        F.lit(""),
    )
    name = F.coalesce(name, F.lit(UNKNOWN_SPEAKER)).alias("speaker")
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        name,
        F.xxhash64(text_or_empty()).alias("digest"),
    )
    return turns_df.select(
        F.struct("conv_id").alias("conversation"),
        sort_key.alias("order"),
        text_or_empty().alias("content"),
    )


def _estimate_conversation_sizes(keyed_df: DataFrame) -> DataFrame:
    """Estimate each conversation's rendered size `n`, summed over all perspectives."""
    size = F.sum(F.octet_length("content") + len(OPEN + CLOSE)).alias("size")
    speaker_sizes_df = keyed_df.groupBy("conversation", "order.speaker").agg(size)
    return speaker_sizes_df.groupBy("conversation").agg(
        (F.sum("size") / LOAD_UNIT_BYTES * F.count("*")).alias("n")
    )


def _number_turns_by_perspective(keyed_df: DataFrame) -> DataFrame:
    """Number turns per participant, replicating them before the shuffle to spread perspectives across tasks."""
    speakers_df = keyed_df.select(
        "conversation", F.col("order.speaker").alias("perspective")
    )
    participants_df = speakers_df.where(F.col("perspective") != SYSTEM).distinct()
    replicated_df = join_skewed(
        keyed_df, participants_df, ["conversation"], "order", "left"
    )
    return _number_turns_in_partition(replicated_df, "perspective").withColumn(
        "segment", F.lit(0).cast("long")
    )


def _number_turns_in_partition(keyed_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate turns and add `row_no`. Rendering reuses this shuffle by conversation and `partition_cols`."""
    turn_window = Window.partitionBy("conv_id", *partition_cols).orderBy("order")
    is_duplicate = F.lag("order").over(turn_window).eqNullSafe(F.col("order"))
    return (
        keyed_df.select("conversation.conv_id", *partition_cols, "order", "content")
        .withColumns(
            {"row_no": F.dense_rank().over(turn_window), "is_repeat": is_duplicate}
        )
        .where("NOT is_repeat")
    )


def _number_turns_by_range(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate and number turns of conversations too large for one task, range-partitioning only their keys."""
    join_keys = ["conversation", "order"]
    row_numbers_df = number_rows(
        keyed_df.select(*join_keys).distinct(), ["order"], within=["conversation"]
    )
    # Match the key types of `row_numbers_df` exactly so that the join reuses the deduplication shuffle.
    return (
        keyed_df.withColumns(
            {
                key: F.col(key).cast(row_numbers_df.schema[key].dataType)
                for key in join_keys
            }
        )
        .dropDuplicates(join_keys)
        .join(row_numbers_df, join_keys)
        .withColumn("conv_id", F.col("conversation.conv_id"))
    )


def _with_perspectives(numbered_df: DataFrame, max_turns: int | None) -> DataFrame:
    """Assign each turn a `segment` and explode it into one row per `perspective` of that segment."""
    name = F.col("order.speaker")
    segment = (
        F.lit(0).cast("long")
        if max_turns is None
        else F.floor((F.col("row_no") - 1) / max_turns)
    )
    participants = F.collect_set(F.when(name != SYSTEM, name)).over(
        Window.partitionBy("conv_id", "segment")
    )
    segmented_df = numbered_df.withColumn("segment", segment).withColumn(
        "participants", participants
    )
    return segmented_df.withColumn("perspective", F.explode_outer("participants"))


def _render(numbered_df: DataFrame) -> DataFrame:
    name = F.col("speaker")
    perspective = F.col("perspective")
    role = (
        F.when(name == SYSTEM, SYSTEM)
        .when(name == perspective, ASSISTANT)
        .otherwise(USER)
    )
    message = F.struct(
        role.alias("role"), F.when(role == USER, name).alias("name"), "content"
    )
    rendered = F.concat(
        F.lit(OPEN), _format_header(F.col("message")), "content", F.lit(CLOSE + "\n")
    )

    example_keys = ["conv_id", "segment", "perspective"]
    end = (
        F.sum(F.length("rendered")).over(
            Window.partitionBy(*example_keys).orderBy("row_no")
        )
        - 1
    )
    loss_span = F.struct(
        (end - F.length("content") - len(CLOSE)).alias("start"), end.alias("end")
    )
    return (
        numbered_df.select(*example_keys, "row_no", "order.speaker", "content")
        .withColumn("message", message)
        .withColumn("rendered", rendered)
        .withColumn("target", F.when(name == perspective, loss_span))
        .groupBy(*example_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("row_no", "message", "rendered", "target"))
            ).alias("turns")
        )
        .select(
            *example_keys,
            F.col("turns.message").alias("messages"),
            F.concat_ws("", "turns.rendered").alias("text"),
            F.array_compact("turns.target").alias("loss_spans"),
        )
    )
