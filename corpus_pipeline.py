"""Pipeline from raw documents to packed training sequences. This module belongs to ``meritatlas.llm``.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last preserve the
input schema. Extra columns pass through unchanged regardless of their names, texts are never truncated, duplicate
rows are treated as separate documents, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.llm import mixing, packing, secret_scan, simhash, toxicity
from meritatlas.llm.encoding import get_tokenizer_path
from meritatlas.llm.queries import (
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_training_labels,
)
from meritatlas.llm.rows import unwrap_rows, wrap_rows
from meritatlas.llm.texts import word_count
from meritatlas.operators.frames import ensure_parallelism
from meritatlas.scratch import discarding_steps, new_intermediate_path, write_table
from meritatlas.sources.tables import table_path

# The packing tokenizer has fewer than 65,536 token ids.
ID_BYTES = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop all documents that score 0.5 or higher.

    Null and empty texts score like any text with no informative words. Duplicate rows get the same score.
    """
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    scored = toxicity.score_toxicity(wrap_rows(docs, text=F.col("text")), model)
    return unwrap_rows(scored.filter(F.col("score") < TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in each text and recompute ``n_chars`` for the texts that changed.

    No rows are dropped. Texts that are null, empty or free of credentials are unchanged.
    """
    masked = secret_scan.mask_secrets(wrap_rows(docs, text=F.col("text")))
    updated = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return unwrap_rows(
        masked.withColumn(
            "row", F.when(F.expr("text != row.text"), updated).otherwise(F.col("row"))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that word counts per source match the source weights.

    Null is treated as a separate source. Texts with no words count toward no source and are dropped.
    """
    rows = wrap_rows(docs, doc_id=F.col("doc_id"))
    mix_plan = mixing.plan_mix(
        rows, word_count(F.col("row.text")), F.array("row.source"), SOURCE_WEIGHTS
    )
    return unwrap_rows(mixing.apply_mix_plan(mix_plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ``ids`` and its position in a 2,048-token sequence.

    Documents sampled twice are packed twice, long ones are split, and null or empty ones yield only the end token.
    """
    return packing.pack(
        packing.tokenize_and_chunk(
            docs, get_tokenizer_path(PACKING_TOKENIZER), id_bytes=ID_BYTES
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory and reading it back."""
    docs = ensure_parallelism(spark.read.parquet(table_path(sf_dir, "documents")))
    for _, stage in STAGES:
        path = new_intermediate_path(spark)
        with discarding_steps(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
