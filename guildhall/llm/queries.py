"""Queries that run each corpus operator on a full table with production settings.

The data directory holds the ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``
Parquet tables. Large outputs are summarised as counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from guildhall.llm import byte_bpe, quality, toxicity
from guildhall.llm.decontamination import find_contamination
from guildhall.llm.jaccard_join import find_similarity_components
from guildhall.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from guildhall.llm.repeated_text import remove_repeated_text
from guildhall.llm.token_counts import count_tokens
from guildhall.llm.top_k import quantize, top_k_inner_products
from guildhall.llm.url_filter import Rule, classify_urls
from guildhall.llm.vocabulary import vocabulary_path
from guildhall.storage.files import Folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Per label: (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (4, 2)}
# Exclude language and source so that the model can't score a text based on its origin.
QUALITY_METADATA = ("floor(log2(n_chars))",)
QUANTIZATION_SCALE = 64
QUERY_EVERY = 20
NEIGHBOURS = 20
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
SMALLEST_SPLIT_BYTES = 4 << 20


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    rank_file = vocabulary_path(RANK_FILE, tokenizer_dir)
    tokens = byte_bpe.round_trip(read_documents(spark, data_dir), rank_file)
    return tokens.select("doc_id", *token_digests())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list PII spans per document: e-mails, IPs, and card, phone and other numbers."""
    spans = col("personal_data")
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(spans_col: Column) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        array_max(spans.score).alias("highest_score"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    tokenizer_file = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _is_held_out("toxic"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product of quantised vectors."""
    vector = quantize(col("embedding"), QUANTIZATION_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k_inner_products(queries, vectors, NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of 0.8 or more on five-word shingles."""
    return find_similarity_components(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by a matching rule, or by its similarity to rule-matched URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur in an earlier document, and report the removed spans.

    Passages and short lines are also reported separately, since clean documents share short lines.
    """

    def summarize_spans(spans_col: str, prefix: str) -> list[Column]:
        n_chars = aggregate(
            spans_col, lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        )
        formatted = array_join(
            transform(spans_col, lambda s: concat_ws(":", s.start, s.end)), ","
        )
        return [
            size(spans_col).cast("long").alias(f"n_{prefix}_spans"),
            n_chars.alias(f"n_{prefix}_chars"),
            formatted.alias(f"{prefix}_spans"),
        ]

    return remove_repeated_text(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        *summarize_spans("removed", "removed"),
        *summarize_spans("passages", "passage"),
        *summarize_spans("lines", "line"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained without the held-out fold."""
    scored = quality.score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_held_out("quality"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``."""
    labels = _read_training_labels(spark, data_dir, "quality")
    docs = read_table(spark, data_dir, "documents")
    return quality.fit_quality(docs, labels, metadata=QUALITY_METADATA)


def token_digests() -> list[Column]:
    """Return round-trip summary columns: token count and digests of the ids and decoded bytes."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one split per core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, f"{data_dir}/documents.parquet").size()
        < n_cores * SMALLEST_SPLIT_BYTES
    ):
        return docs.repartition(n_cores)
    return docs


def _is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label)).select(
        "doc_id", col(label).alias("label")
    )
