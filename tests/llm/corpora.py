"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq

from pointfold.bounded import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ru mi to sen na yo shi ko ra".split(),
    "bb": "brz czy wsz ło prze dź ść nie ów gę".split(),
    "cc": "ла но ми ст ое пр ка ть ен бы".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return create_local_df(
        spark, [(*row, "aa", "web")[:4] for row in rows], SCHEMA
    ).repartition(3)


def edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicate rows and duplicate IDs."""
    shared_text = generate_text("shared", 60)
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c\n", "aa", None),
        (4, "word", "aa", "web"),
        (5, f"{generate_text(5, 40)}\n{shared_text}\n", "aa", "web"),
        (5, f"{generate_text(5, 40)}\n{shared_text}\n", "aa", "web"),
        (6, f"{shared_text}\r\n\r\n{generate_text(6, 30, 'bb')}", "bb", "news"),
        (6, generate_text("other", 50, "bb"), "bb", None),
        (None, f"{generate_text(7, 25, 'cc')}\n{shared_text}", "cc", "news"),
        (None, None, None, None),
        (-8, "Éa \0 ÀB c 漢字 😀 #*$ 12 x\x85y " * 9, "cc", "ünï"),
        (2**62, generate_text("long", 160_000), "aa", "web"),
        (9, "ha " * 5000, "aa", "web"),
        (10, "12 345 !!!", "aa", "news"),
    ]


def read(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_by_document(df, *columns):
    """Collect the given columns keyed by (doc_id, text), asserting that duplicate rows have the same values."""
    values_by_document = {}
    for row in df.collect():
        values = tuple(row[name] for name in columns)
        assert values_by_document.setdefault((row.doc_id, row.text), values) == values
    return values_by_document


def collect_by_id(df, column):
    return dict(df.select("doc_id", column).collect())
