"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages except the last preserve the input columns.
No stage truncates the text.
"""

from pyspark.sql import DataFrame, SparkSession

from pointfold.llm.decontamination import flag_contamination
from pointfold.llm.documents import filter_with_operator
from pointfold.llm.mixing import mix_sources, repeat_documents
from pointfold.llm.queries import (
    SHARDS,
    cyclic_weights,
    read_table,
    toxicity_training_labels,
)
from pointfold.llm.sharding import assign_shards
from pointfold.llm.shuffles import settle
from pointfold.llm.simhash import drop_near_duplicates
from pointfold.llm.toxicity import fit_toxicity_model, score_toxicity
from pointfold.storage import ManagedFolder, scratch_root, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `docs` and drop the documents it predicts as toxic.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Empty input yields empty output.
    """
    model = fit_toxicity_model(docs, toxicity_training_labels(spark, sf_dir))
    return filter_with_operator(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each group of near-duplicates.

    Groups are connected components of fingerprints within Hamming distance 2. This catches all exact
    duplicates, including duplicate rows, but only near-duplicates with very few edits relative to their
    length. Texts with no words form one group. Empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, ignoring overlaps that are only common phrases.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Empty input yields empty output.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_with_operator(
        docs, lambda df: flag_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents (zero to three copies each) to match source weights that cycle through 5, 2, 1.

    A null source sorts last, and texts with no words are dropped. Duplicate rows count as one document,
    and each row is repeated by that document's copy count. Empty input yields empty output.
    """
    return filter_with_operator(
        docs, lambda df: repeat_documents(mix_sources(df, cyclic_weights).documents)
    )


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, replacing any existing columns with those names.

    Identical texts go to the same shard (null is treated as empty), and duplicate rows are spread
    across its slots. Empty input yields empty output.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources_by_weight),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedFolder(spark, scratch_root(spark), name)
        with scratch_scope(spark, "stage"):
            docs = settle(stage(spark, docs, sf_dir), "documents", stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
