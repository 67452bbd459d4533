"""Named corpus queries that run each operator with production settings on a directory of tables."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from feedpulse.llm import packing, pieces, quality, urls
from feedpulse.llm.columns import text_or_empty, split_on_whitespace
from feedpulse.llm.embeddings import find_near_duplicate_vectors
from feedpulse.llm.jaccard import cluster_similar_documents
from feedpulse.llm.language_model import KatzModel
from feedpulse.llm.pii.detector import Detector
from feedpulse.llm.pii.examples import generate_training_examples
from feedpulse.llm.repeated_bytes import remove_repeated_bytes
from feedpulse.llm.repeated_windows import remove_repeated_windows
from feedpulse.scratch import materialize, new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    urls.UrlRule("block", "net"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def language_model_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on a 90% split by id hash."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model, scores_df = KatzModel.fit_and_score(
        docs, ~is_held_out, new_scratch_path(spark, "katz")
    )
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def piece_encoding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they decode to the original text."""
    model = load_default_piece_model()
    digest = sha2("text", 256)
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("original")
    )
    return pieces.round_trip(docs, model).select(
        "doc_id",
        array_size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        digest.alias("decoded_sha256"),
        digest.eqNullSafe(col("original")).alias("round_trips"),
    )


def quality_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics and failure bits, and flag low-quality or abusive documents."""
    metrics_df = materialize(
        quality.compute_quality_metrics(_read_table(spark, data_dir, "documents"))
    )
    evaluated_df = quality.apply_policy(metrics_df, quality.CIVILITY_POLICY).withColumn(
        "base_failed", ~quality.BASIC_POLICY.keeps(col("failure_bits"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def repeated_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 35-word window and return a digest of the remaining text."""
    deduplicated_df = remove_repeated_windows(
        _read_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2(array_join(split_on_whitespace(col("text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def length_bucket_batches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all tokens of all documents to length-bucketed batches."""
    return packing.plan_batches(
        compute_token_lengths(_read_table(spark, data_dir, "documents"))
    )


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document and count the spans identified by format alone."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s["end"]))
        return array_join(entries, ",")

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda s: s.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections_df = Detector.fit(generate_training_examples(spark)).detect(docs)
    return detections_df.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def url_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, segmenting it with a lexicon built from the pages' text."""
    pages = _read_table(spark, data_dir, "pages")
    visible_text = regexp_replace(text_or_empty("html"), "<[^<>]*>", " ")
    lexicon = urls.build_lexicon(pages.select(visible_text.alias("text")))
    classified_df = urls.classify_urls(pages, lexicon, URL_RULES)
    return classified_df.withColumns(
        {name: array_join(name, " ") for name in ("host_words", "path_words")}
    )


def repeated_bytes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte substring and return a digest of the remaining bytes."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, min_length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_similar_documents(
        _read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def similar_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.98 and keep one per cluster."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def load_default_piece_model(model_dir: str | None = None) -> pieces.PieceModel:
    """Load the production tokenizer from ``model_dir``, falling back to ``$TOKENIZER_DIR``."""
    return pieces.PieceModel(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Encode each document as ``piece_ids`` with the production tokenizer and append EOS."""
    model = load_default_piece_model()
    encoded_df = pieces.encode(
        docs.select("doc_id", text_or_empty().alias("text")), model
    )
    return encoded_df.withColumn("piece_ids", array_append("piece_ids", model.end_id))


def compute_token_lengths(docs: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens``, the number of ids :func:`tokenize_documents` produces."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    counts_df = pieces.count_pieces(texts, load_default_piece_model())
    return counts_df.select("doc_id", (col("n_pieces") + 1).alias("n_tokens"))


def sql_statement(name: str) -> str:
    """Load independent DuckDB reference SQL for a query's result or its exactly defined columns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
