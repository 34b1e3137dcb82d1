"""Small test corpora and shared helpers. All texts are synthetic, including the insults and credentials in them."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ne pu ra si to ve zu än él".split()
INSULTS = "grobnik snarfle blugwort drizzock".split()
# Output and intermediate column names used by the operators, plus two names that need escaping.
CLASHING_COLUMNS = "row serial rank size length node first Score kept shard lot label pattern secrets sections a.b c`d".split()


def prose(pick, words):
    """Generate sentences of synthetic words mixed with English stop words."""

    def random_word():
        synthetic_word = "".join(pick.choices(SYLLABLES, k=pick.randint(1, 4)))
        return (
            pick.choice(["the", "of", "and", "to"])
            if pick.random() < 0.3
            else synthetic_word
        )

    return "".join(
        random_word() + pick.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def insulting(pick, words):
    parts = prose(pick, words).split(" ")
    for _ in range(3):
        parts.insert(pick.randrange(len(parts)), pick.choice(INSULTS))
    return " ".join(parts)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÅÄÖ İstanbul ΣΟΦΟΣ é ́x 🎓 漢字 no break\x85 a\x00b \x1c",
    "It's  two spaces \n and\r\n\r\nlines <|endoftext|>   <|endoftext|>x 12 345 ",
    "again and again " * 40,
    "x" * 20_000,
    prose(random.Random(0), 30_000),
    prose(random.Random(1), 80),
]
# One row per edge-case text, then a duplicate row, a duplicate id with different text, and rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, EDGE_CASE_TEXTS[10]),
    (3, "another text"),
    (None, "no id at all"),
    (None, None),
]


def make_dataframe(spark, rows, schema):
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def make_documents(spark, rows):
    """Build a documents DataFrame from (id, text) pairs. Language and source are derived from the id and may be null."""

    def build_row(doc_id, text):
        numeric_id = doc_id or 0
        n_chars = None if text is None else len(text)
        return (
            doc_id,
            text,
            ["en", None][numeric_id % 2],
            ["a", "b", None][numeric_id % 3],
            n_chars,
        )

    return make_dataframe(spark, [build_row(*row) for row in rows], DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_columns_preserved(rows, *overwritten_columns):
    """Assert that the clashing columns are unchanged, except those overwritten by an output column of the same name."""
    assert len({name.lower() for name in rows[0]}) == len(rows[0])
    assert {
        row[name]
        for row in rows
        for name in CLASHING_COLUMNS
        if name.lower() not in overwritten_columns
    } == {"mine"}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row_multiset(rows, *columns):
    return Counter(tuple(row[column] for column in columns) for row in rows)


def connected_component_labels(adjacency):
    """Label each node of a symmetric boolean adjacency matrix with the lowest index in its connected component."""
    labels = [None] * len(adjacency)
    for start in range(len(adjacency)):
        stack = [start]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = start
                stack += adjacency[node].nonzero()[0].tolist()
    return labels
