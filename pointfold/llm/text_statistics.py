"""Per-document length and repetition metrics, computed with native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.documents import WORD_PATTERN, temp_column_name, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def add_text_statistics(
    documents: DataFrame,
    window: int = 8,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add five metric columns and the `base_failed` quality flag, without a shuffle.

    - `n_words`, `word_chars`: number of words and of code points in them. Words are split on ASCII whitespace.
    - `n_symbols`: characters that suggest markup or spam.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by an n-gram of `window` words that occurs more than once in the text.

    A text fails if it has fewer than `min_words` words (null and empty texts have none), or if more
    than `max_repeat_percent` percent of its words are repeated.
    """
    text = text_or_empty()

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            _count_duplicates(lines),
            _count_repeated_words(words, window),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for count, name in zip(counts, METRIC_COLUMNS)
            )
        )

    # Pass words and lines as lambda arguments so they are split only once, wherever the optimizer moves the expression.
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_col = temp_column_name()
    with_metrics = (
        documents.withColumn(
            metrics_col, F.zip_with(F.array(words), F.array(lines), compute_metrics)[0]
        )
        .drop(*METRIC_COLUMNS)
        .select("*", f"{metrics_col}.*")
        .drop(metrics_col)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return with_metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams of `window` words.

    A hash check rules out most texts. For the rest, the n-grams are sorted so that duplicates are adjacent.
    """
    n_ngrams = F.size(words) - window + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(window)]

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["run"].isin(
                F.get(ngrams, i - 1)["run"], F.get(ngrams, i + 1)["run"]
            )

        return F.sort_array(
            F.transform(F.filter(ngrams, is_duplicate), lambda ngram: ngram["start"])
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(F.lit(window), start - F.get(positions, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    n_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("run"), i.alias("start")
        ),
    )
    exact_count = F.transform(
        F.transform(F.array(F.sort_array(ngrams)), find_repeat_starts),
        count_covered_words,
    )[0]
    return F.when(n_ngrams < 2, 0).when(n_hashes == n_ngrams, 0).otherwise(exact_count)
