"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

import pytest

from feedpulse.llm.pii.detector import Detector
from feedpulse.llm.pii.examples import generate_training_examples
from tests.llm.corpora import (
    documents,
    random_text,
    has_python_stage,
    with_edge_case_rows,
)
from tests.support import sorted_rows, rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.fit(generate_training_examples(spark))


def test_high_confidence_spans_match_reference_regexes(spark, detector):
    def find_reference_spans(text):
        matches = [
            (match.start(), match.end(), kind)
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        return sorted(matches, key=lambda span: span[0])

    rng = random.Random(1)
    fragments = [
        *"@.. -+(_é😀\n",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "007",
        "+44 20",
        "4111 1111 1111 1111",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    records = with_edge_case_rows(
        [
            "a@b.c_d@e.f 1.2.3.4@x.org",
            "0" * 30 + "9.9.9.9 " + "9" * 400 + ".1.1.1",
            *fuzz_texts,
        ]
    )
    result_df = detector.detect(documents(spark, records))
    actual = [
        (doc_id, [s[:3] for s in spans if s.certain])
        for doc_id, spans in rows(result_df, "doc_id", "spans")
    ]
    assert sorted_rows(actual) == sorted_rows(
        [(doc_id, find_reference_spans(text)) for doc_id, text in records]
    )
    assert not has_python_stage(result_df)


def test_tree_model_detects_pii_by_format_and_context_without_false_positives(
    spark, detector
):
    hex_token = "747e8edd6430861f24c6911d38d6f174e76a63b3"
    redactions = {
        "😀 mail jo@example.com﻿ or jo [at] example [dot] org": "😀 mail [EMAIL]﻿ or [EMAIL]",
        "Ring (202) 555-0147 or 202-555-0199 today": "Ring [PHONE] or [PHONE] today",
        "+1 (202) 555-0147 4111111111111111 left": "[PHONE] [CARD] left",
        "Their SSN is 123-45-6789.": "Their SSN is [SSN].",
        "Pay to DE89370400440532013000 now": "Pay to [IBAN] now",
        f'set token = "{hex_token}" there': 'set token = "[SECRET]" there',
        "Robin was born 1984-03-12 in town": "Robin was born [BIRTHDATE] in town",
        "from 2001:db8:85a3::7334 and 192.0.2.7": "from [IP] and [IP]",
    }
    non_pii_texts = [
        f"fixed in commit {hex_token}",
        "released 2019-03-12 at 12:30:45, version 2.0.",
        "order 4111111111111112 has 1 250 000 units",
        "ISBN 978-3-161-48410-1, the years 1990-2005",
        "counterrevolutionaries met in 1921",
        random_text(300, 1),
        "",
        None,
    ]
    docs_df = documents(spark, list(enumerate([*redactions, *non_pii_texts])))
    result_df = detector.redact(docs_df)
    assert result_df.columns == docs_df.columns and not has_python_stage(result_df)
    assert sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([*redactions.values(), *non_pii_texts])
    )


def test_distinguishes_emails_with_spelled_out_at_from_prose(spark, detector):
    # These addresses and sentences are synthetic.
    redactions = {
        "write to jane.doe at example.com": "write to [EMAIL]",
        "Ask jane_doe AT example.org today": "Ask [EMAIL] today",
        "mail robin at example.com.": "mail [EMAIL].",
        "reach me at jane.doe at example.com": "reach me at [EMAIL]",
        "contact Robin at jane.doe@example.com": "contact Robin at [EMAIL]",
    }
    non_pii_texts = [
        "have a look at example.com",
        "the guide is available at docs.example.org",
        "contact us at www.example.com",
        "we meet at 10.30 today",
    ]
    result_df = detector.redact(
        documents(spark, list(enumerate([*redactions, *non_pii_texts])))
    )
    assert sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([*redactions.values(), *non_pii_texts])
    )


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = (
        generate_training_examples(spark, 7500)
        .offset(6000)
        .withColumnRenamed("spans", "truth")
    )
    indexed_rows = list(enumerate(rows(detector.detect(held_out_df), "truth", "spans")))
    ground_truth, predicted = (
        {(n, *s[:3]) for n, row in indexed_rows for s in row[col_index]}
        for col_index in (0, 1)
    )
    assert (
        len(ground_truth & predicted)
        >= 0.95 * max(len(ground_truth), len(predicted))
        > 500
    )


def test_redact_handles_long_character_runs_and_many_spans(spark, detector):
    texts = [
        "7" * 200_000,
        "x" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    actual = sorted_rows(
        detector.redact(documents(spark, list(enumerate(texts)))), "doc_id", "text"
    )
    assert actual == list(enumerate([*texts[:2], "[EMAIL]", "é [EMAIL] " * 20_000]))


def test_empty_input_returns_no_rows(spark, detector):
    assert rows(detector.redact(documents(spark, []))) == []
