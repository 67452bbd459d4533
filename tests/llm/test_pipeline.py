"""Test each stage of the corpus pipeline. The email address and toxic text are synthetic."""

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, random_text
from tests.support import sorted_rows, make_df, rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    clean_text = random_text(80, 1)
    original = random_text(200, 2)
    shared_passage = random_text(55, 3)
    long_text = random_text(20_000, 4)
    texts = {
        1: clean_text,
        2: original,
        3: replace_random_words(original, 2, 0),
        4: f"{random_text(30, 5)} A{shared_passage}B",
        5: f"C{shared_passage}D {random_text(30, 6)}",
        6: f"{random_text(30, 7)} jo@example.com",
        7: long_text,
        8: "spam " * 50,
        9: f"You idiot, {random_text(80, 9)} Stupid!",
        None: random_text(40, 8),
        **dict(enumerate(EDGE_CASE_TEXTS, 20)),
    }
    records = [
        (doc_id, text, None, "web", 0, "extra") for doc_id, text in texts.items()
    ]
    make_df(spark, SCHEMA, [*records, records[0]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(["--input", str(tmp_path), "--output", out])

    *stage_dfs, plan_df = (
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert all(tuple(df.columns) == corpus_pipeline.COLUMNS for df in stage_dfs)
    expected = {doc_id: texts[doc_id] for doc_id in (None, *range(1, 8))}
    assert sorted_rows(stage_dfs[0], "doc_id", "text") == sorted_rows(
        [*expected.items(), (1, clean_text)]
    )
    del expected[3]
    assert sorted_rows(stage_dfs[1], "doc_id", "text") == list(expected.items())
    expected |= {
        doc_id: expected[doc_id].replace(shared_passage, "") for doc_id in (4, 5)
    }
    assert sorted_rows(stage_dfs[2], "doc_id", "text") == list(expected.items())
    expected[6] = expected[6].replace("jo@example.com", "[EMAIL]")
    assert sorted_rows(stage_dfs[3]) == [
        (doc_id, text, None, "web", len(text)) for doc_id, text in expected.items()
    ]
    assert sorted_rows(plan_df.where("token_start = 0"), "doc_id") == [
        (doc_id,) for doc_id in expected
    ]
    assert plan_df.where("doc_id = 7").count() > 5
    matrices = rows(spark.read.parquet(f"{out}/batches"), "input_ids")
    n_non_pad_tokens = sum(
        piece_id != 0 for [matrix] in matrices for ids in matrix for piece_id in ids
    )
    assert n_non_pad_tokens == sum(n for [n] in rows(plan_df, "n_tokens"))


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
