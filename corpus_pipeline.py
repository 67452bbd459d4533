"""Corpus preprocessing pipeline: quality filtering, two deduplication passes, redaction, packing.

Each stage consumes the full output of the previous one. All but the last return the documents
table schema. See each stage's operator for how it handles null, empty and very long texts,
duplicate rows and empty tables. Columns outside the documents table schema are dropped.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedpulse.llm import jaccard, packing, quality, repeated_bytes
from feedpulse.llm.pii.detector import Detector
from feedpulse.llm.pii.examples import generate_training_examples
from feedpulse.llm.queries import tokenize_documents, compute_token_lengths
from feedpulse.scratch import new_scratch_path, written
from feedpulse.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules flag as empty, malformed or abusive."""
    return quality.drop_rejected(docs.select(*COLUMNS), quality.CIVILITY_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_similar_documents(
        docs.select(*COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate substrings of at least 200 bytes. No documents are dropped.

    This threshold catches any repeated passage of 50 typical words but preserves common phrases.
    """
    return _recompute_n_chars(
        repeated_bytes.remove_repeated_bytes(docs.select(*COLUMNS), min_length=200)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its entity type. No documents are dropped."""
    return _recompute_n_chars(
        Detector.fit(generate_training_examples(spark)).redact(docs.select(*COLUMNS))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and EOS token into batches. Empty texts still get an EOS."""
    return packing.plan_batches(compute_token_lengths(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch packing plan.

    Each stage writes to ``<output>/<stage>``, which the next stage reads. ``output`` defaults to a
    new scratch directory.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write each batch's padded token ids to <output>/batches."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the results")
    args = parser.parse_args(argv)
    spark = build_session()
    batch_plan = run(spark, args.input, args.output)
    tokens = tokenize_documents(spark.read.parquet(f"{args.output}/pii"))
    written(packing.fill_batches(batch_plan, tokens), f"{args.output}/batches")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)


if __name__ == "__main__":
    main()
