"""Tests for the named corpus queries on sample data, using DuckDB where equivalent SQL exists."""

import duckdb
import pytest

from feedpulse.llm import quality, queries
from tests.support import assert_same_rows, sorted_rows, rows


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    "name",
    ["language_model_scores", "quality_ledger", "repeated_windows", "url_verdicts"],
)
def test_sql_defined_columns_match_duckdb(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    cursor = connection.execute(queries.sql_statement(name))
    columns = [column[0] for column in cursor.description]
    result = getattr(queries, f"{name}_query")(spark, str(folder))
    assert result.columns[: len(columns)] == columns
    assert_same_rows(sorted_rows(result, *columns), sorted_rows(cursor.fetchall()))


def test_policies_match_quality_and_toxicity_labels(spark, folder):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    labelled_df = queries.quality_ledger_query(spark, str(folder)).join(
        labels_df, "doc_id"
    )
    standard_policy_df = quality.apply_policy(labelled_df, quality.STANDARD_POLICY)
    assert (
        standard_policy_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0]
        > 0.95
    )
    insults_df = labelled_df.where("contains(reasons, 'insults')")
    assert set(rows(insults_df, "kept", "toxic")) == {(False, 1)}


def test_encoding_round_trips_every_document(spark, folder):
    assert set(
        rows(queries.piece_encoding_query(spark, str(folder)), "round_trips")
    ) == {(True,)}
