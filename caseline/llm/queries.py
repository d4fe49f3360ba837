"""Queries that run each corpus operator on a data directory's full tables and summarise the output.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from caseline.llm import bpe, pii, quality, sharding, token_files, toxicity
from caseline.llm.decontamination import mark_contamination
from caseline.llm.frames import repartition_single_file
from caseline.llm.identifiers import IDENTIFIER_KINDS
from caseline.llm.near_dedup import SimilarityConfig, group_near_duplicates
from caseline.llm.substring_dedup import remove_duplicate_substrings
from caseline.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_urls
from caseline.llm.vocabulary import resolve_vocabulary_file
from caseline.session import new_working_folder
from caseline.sources.tables import repartition_for_parsing

TOXICITY_THRESHOLD = 0.3
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NUM_SHARDS = 16

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Advertising, adult, gambling, pharmacy and spam sites, under each top-level domain.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    docs = repartition_for_parsing(_read_texts(spark, data_dir))
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, train_labels)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document; return digests of the token ids and decoded bytes."""
    docs = repartition_for_parsing(_read_texts(spark, data_dir))
    return bpe.encode_texts(
        docs, resolve_vocabulary_file(BPE_RANKS_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base checks and learned rules."""
    docs = repartition_single_file(_read_texts(spark, data_dir))
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.evaluate_quality(docs, rules)
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_working_folder(spark, "tokens")
    tokenizer = resolve_vocabulary_file(WORD_TOKENIZER_FILE)
    encoding = token_files.EncodingConfig(tokenizer, END_OF_DOCUMENT, word_wise=True)
    token_files.write_token_files(_read_texts(spark, data_dir), output_dir, encoding)
    return token_files.read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark items, and hash the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(
        repartition_for_parsing(_read_texts(spark, data_dir)), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 contiguous shards of nearly equal byte size."""
    sizes_df = sharding.with_sizes(_read_texts(spark, data_dir)).drop("text")
    return sharding.assign_shards(sizes_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the domain blocklist."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    blocklist = spark.range(1).select(explode(lit(list(BLOCKED_DOMAINS))).alias("key"))
    evaluated_df = evaluate_urls(pages, blocklist, URL_RULES)
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    normalised_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_duplicate_substrings(
        repartition_for_parsing(_read_texts(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all of its redacted PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.sanitise(repartition_for_parsing(_read_texts(spark, data_dir))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag each cluster's representative."""
    return group_near_duplicates(
        repartition_for_parsing(_read_texts(spark, data_dir)),
        SimilarityConfig(similarity=0.85),
    )
