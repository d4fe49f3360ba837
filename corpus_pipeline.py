"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask PII and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. This module belongs to ``caseline.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from caseline.llm.bpe import encode_texts
from caseline.llm.decontamination import drop_contaminated
from caseline.llm.frames import repartition_single_file
from caseline.llm.near_dedup import drop_near_duplicates
from caseline.llm.pii import sanitise
from caseline.llm.quality import evaluate_quality, learn_quality_rules
from caseline.llm.queries import BPE_RANKS_FILE, read_corpus_table
from caseline.llm.vocabulary import resolve_vocabulary_file
from caseline.session import materialize
from caseline.sources.tables import repartition_for_parsing


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality checks or the rules learned from the labels."""
    docs = repartition_single_file(docs)
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return evaluate_quality(_nest_input_row(docs), rules).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(repartition_for_parsing(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(
        repartition_for_parsing(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute ``n_chars`` to match."""
    masked_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", length)
    output_row = when(size("spans") > 0, masked_row).otherwise(col("row"))
    return (
        sanitise(_nest_input_row(repartition_for_parsing(docs)))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``token_ids`` and flag whether its text round-trips."""
    encoded = encode_texts(
        repartition_for_parsing(docs),
        resolve_vocabulary_file(BPE_RANKS_FILE),
        decode=True,
    )
    round_trip = "decoded = binary(coalesce(text, '')) AS round_trip"
    return encoded.selectExpr("doc_id", "n_tokens", "token_ids", round_trip)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in ``row`` so outputs cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
