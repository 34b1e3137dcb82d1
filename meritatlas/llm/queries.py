"""Queries that run each corpus operator on the full tables in a data directory, using its intended settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.llm import (
    embeddings,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from meritatlas.llm.encoding import get_tokenizer_path
from meritatlas.llm.learning import is_held_out
from meritatlas.llm.texts import word_count
from meritatlas.operators.frames import ensure_parallelism
from meritatlas.scratch import materialize, new_intermediate_path
from meritatlas.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 16
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.9, and keep the smallest id in each group."""
    return embeddings.group_vectors(_read_table(spark, data_dir, "embeddings"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document and report which rules it fails."""
    base_rule_names = F.lit(
        [threshold.name for threshold in quality_rules.BASE_THRESHOLDS]
    )
    return quality_rules.apply_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of 2."""
    fingerprints = _read_documents(spark, data_dir).select(
        "doc_id", simhash.compute_simhash().alias("fingerprint")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.group_fingerprints(fingerprints).withColumn(
        "fingerprint", fingerprint_hex
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and list each chunk's position and token id checksum."""
    chunks = packing.tokenize_and_chunk(
        _read_documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 16 shards with balanced row counts, clustered by source, language and length.

    Returns the rows read back from the files, with each text's size and checksum.
    """
    docs = _read_table(spark, data_dir, "documents")
    assigned = sharding.assign_shards(
        docs, SHARD_DIMENSIONS, NUM_SHARDS, bulk=F.col("n_chars")
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(assigned, new_intermediate_path(spark)).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, with a breakdown for its first line and each sentence."""
    counts = token_counts.count_by_pattern(
        _read_documents(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select("doc_id", "n_tokens", "n_crossing", "n_outside", "sections")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with its nearest labelled examples as evidence."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from text and metadata. Pages are joined on the id at the end of their URL path."""
    url_doc_id = F.regexp_extract("url", r"^[^?#]*/(\d+)/?(?:[?#]|$)", 1).try_cast(
        "bigint"
    )
    page_metadata = quality_classifier.extract_page_metadata(
        _read_table(spark, data_dir, "pages").withColumn("doc_id", url_doc_id)
    )
    doc_metadata = _read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars"
    )
    labels = read_training_labels(spark, data_dir, "quality")
    scores = quality_classifier.score_quality(
        _read_documents(spark, data_dir), [doc_metadata, page_metadata], labels
    )
    return scores.withColumn("held_out", is_held_out(F.col("doc_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix of 1.5 times the corpus size, and report how many words each document contributes."""
    doc_sizes = _read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    return mixing.plan_mix(
        materialize(doc_sizes), F.col("size"), F.array("source"), SOURCE_WEIGHTS
    ).selectExpr(
        "doc_id",
        "size",
        "shares[0].source_size AS source_size",
        "shares[0].target AS target",
        "copies * size AS taken",
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding held-out documents."""
    labels = _read_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
