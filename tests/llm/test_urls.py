"""Tests for URL rules, word segmentation and the URL classifier. All hosts are fictional."""

import random
from itertools import product
from math import log

import pytest

from feedpulse.llm.queries import URL_RULES
from feedpulse.llm.urls import build_lexicon, classify_urls, segment_name
from tests.llm.corpora import documents
from tests.support import sorted_rows, make_df, rows

BENIGN_WORDS = ["garden", "library", "recipes", "weather", "museum", "school"]
SPAM_WORDS = ["casino", "pills", "poker", "bonus", "lucky"]
NEUTRAL_WORDS = ["best", "online", "world", "daily", "my"]


def pages(spark, urls):
    records = [(n, url, "extra", None) for n, url in enumerate(urls)]
    return make_df(
        spark, "page_id bigint, url string, host string, address int", records
    )


@pytest.fixture
def lexicon(spark):
    return build_lexicon(
        documents(
            spark,
            [
                (1, " ".join(BENIGN_WORDS + SPAM_WORDS + NEUTRAL_WORDS).title()),
                (2, None),
            ],
        )
    )


def test_viterbi_finds_most_likely_segmentation():
    def log_likelihood(words):
        return sum(log(counts.get(word, 10.0 ** -len(word)) / 501) for word in words)

    rng = random.Random(1)
    counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 90)
        for _ in range(9)
    }
    for name in ("".join(rng.choices("aabbc", k=8)) for _ in range(40)):
        separator_combos = product(["", " "], repeat=len(name))
        segmentations = (
            "".join(map("".join, zip(name, separators))).split()
            for separators in separator_combos
        )
        words = segment_name(name, counts, 500)
        assert "".join(words) == name
        assert log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, segmentations))
        )


def test_uses_longest_matching_rule_and_falls_back_to_word_classifier(spark, lexicon):
    long_path = "/" + "garden" * 500
    cases = {
        "http://A.Example.NET/en/x?q=/de#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://poker.org/fr/1": ("poker.org", "/fr/1", "org/fr/", "allow"),
        "https://luckycasino.test/": ("luckycasino.test", "/", None, "block"),
        "https://casinobonus.test/": ("casinobonus.test", "/", None, "block"),
        "ftp://ÉCOLE.planet:21/a\nb": ("École.planet:21", "/a\nb", None, "allow"),
        f"http://school.example{long_path}": (
            "school.example",
            long_path,
            None,
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = sorted_rows(classify_urls(pages(spark, [*cases] * 2), lexicon, URL_RULES))
    assert [row[1:5] for row in results] == [*cases.values()] * 2
    assert results[6][6] == ["lucky", "casino", "test"]


def test_classifier_generalizes_to_unseen_hosts(spark, lexicon):
    examples = [
        (f"https://{prefix}{topic}{suffix}.example/{i}", topics is SPAM_WORDS)
        for topics in (BENIGN_WORDS, SPAM_WORDS)
        for i, (prefix, topic, suffix) in enumerate(
            product(NEUTRAL_WORDS, topics, NEUTRAL_WORDS + topics)
        )
    ]
    random.Random(2).shuffle(examples)
    train_df = make_df(spark, "url string, blocked boolean", examples[:200])
    holdout = examples[200:]
    predictions_df = classify_urls(
        pages(spark, [url for url, _ in holdout]), lexicon, labelled=train_df
    )
    is_correct = [
        (verdict == "block") == holdout[n][1]
        for n, verdict in rows(predictions_df, "page_id", "verdict")
    ]
    assert sum(is_correct) >= 0.97 * len(holdout)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(classify_urls(pages(spark, []), build_lexicon(documents(spark, []), ())))
        == []
    )
