"""Tests for quality metrics, filtering policies and rule ablations."""

import re
from collections import Counter

from feedpulse.llm import quality
from tests.llm.corpora import (
    documents,
    random_text,
    has_python_stage,
    with_edge_case_rows,
    split_words,
)
from tests.support import sorted_rows, make_df, rows

CLEAN_TEXT = random_text(120, 1)

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": "only nine words stand in this short line here",
    "repeated_windows": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", " | "),
    "repeated_lines": CLEAN_TEXT.replace(" ", "\nmenu\nhome\n"),
    "odd_word_length": " ".join(word * 9 for word in split_words(CLEAN_TEXT)),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(50)),
    "narrow_vocabulary": "spam eggs " * 30,
    "insults": f"You idiot, {CLEAN_TEXT} Stupid!",
}


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    dup_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(dup_positions),
    )


def test_metrics_match_reference_implementation(spark):
    random_texts = (random_text(n, n, vocabulary=3) for n in range(60))
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        *random_texts,
        random_text(100_000, 2, 30),
        "a a a a a a",
        "x\r\nx\n \n \nx\r\n<#>",
    ]
    records = with_edge_case_rows(texts)
    metrics_df = quality.compute_quality_metrics(documents(spark, records))
    assert sorted_rows(metrics_df, *metrics_df.columns[:6]) == sorted_rows(
        [expected_quality_metrics(*record) for record in records]
    )
    assert not has_python_stage(metrics_df)


def test_each_rule_rejects_its_example_and_policy_selects_rules(spark):
    borderline_text = " ".join(
        ["aa bb cc dd ee", *split_words(CLEAN_TEXT)[:40], "aa bb cc dd ee"]
    )
    docs = documents(
        spark,
        list(
            enumerate([CLEAN_TEXT, borderline_text, None, *LOW_QUALITY_TEXTS.values()])
        ),
    )
    results = sorted_rows(
        quality.apply_policy(
            quality.compute_quality_metrics(docs), quality.CIVILITY_POLICY
        ),
        "doc_id",
        "kept",
        "reasons",
    )
    assert results[:3] == [(0, True, ""), (1, True, ""), (2, False, "too_few_words")]
    for rule, (_, is_kept, reasons) in zip(LOW_QUALITY_TEXTS, results[3:], strict=True):
        assert not is_kept and rule in reasons.split(",")

    filtered_df = quality.drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df, "doc_id", "text") == [
        (0, CLEAN_TEXT),
        (1, borderline_text),
        (11, LOW_QUALITY_TEXTS["insults"]),
    ]


def test_insult_rule_requires_two_distinct_insults_in_any_supported_language(spark):
    # Synthetic examples written for this test.
    abusive = [
        "Du Trottel, du Versager!",
        "Quel crétin minable.",
        "Eres un payaso estúpido.",
    ]
    harmless = [
        "Take out the trash",
        "trash and more trash",
        "Dumbbells from Scunthorpe",
    ]
    docs = documents(
        spark,
        [(n, f"{CLEAN_TEXT} {suffix}") for n, suffix in enumerate(abusive + harmless)],
    )
    assert sorted_rows(
        quality.drop_rejected(docs, quality.CIVILITY_POLICY), "doc_id"
    ) == [(3,), (4,), (5,)]
    assert quality.drop_rejected(docs, quality.CIVILITY_POLICY, insults=()).count() == 6


def test_counts_insults_regardless_of_text_length_case_or_punctuation(spark):
    # Synthetic abusive text written for this test.
    words = split_words(random_text(20_000, 3))
    words[::60] = ["idiot", "moron"] * 167
    suffixes = [
        "IDIOT!!! ...sTuPiD CRÉTIN?!",
        "idiot idiot idiot",
        "Trash, more trash.",
    ]
    texts = [" ".join(words), *(f"{CLEAN_TEXT} {suffix}" for suffix in suffixes)]
    docs = documents(spark, list(enumerate(texts)))
    result_df = quality.apply_policy(
        quality.compute_quality_metrics(docs), quality.CIVILITY_POLICY
    )
    assert sorted_rows(result_df, "doc_id", "n_insults", "reasons") == [
        (0, 334, "insults"),
        (1, 3, "insults"),
        (2, 3, "insults"),
        (3, 2, ""),
    ]
    assert sorted_rows(
        quality.drop_rejected(docs, quality.CIVILITY_POLICY), "doc_id"
    ) == [(3,)]


def test_ablations_require_only_failure_bitmask(spark):
    metrics_df = make_df(
        spark, "failure_bits bigint", [(bits,) for bits in (0, 0, 1, 3, 3, 4, 6)]
    )
    assert rows(quality.compute_rule_ablations(metrics_df, quality.BASIC_POLICY))[
        :4
    ] == [
        ("too_few_words", True, 3, 3, 4, 1),
        ("repeated_windows", True, 3, 3, 4, 2),
        ("many_symbols", False, 2, 3, 2, 4),
        ("repeated_lines", False, 0, 3, 3, None),
    ]


def test_empty_input_returns_no_metrics(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert rows(metrics_df) == []
    assert rows(quality.compute_rule_ablations(metrics_df), "n_failing", "n_kept") == [
        (0, 0)
    ] * len(quality.RULES)
