"""Test the distributed Katz backoff model against an in-memory textbook implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.sql.functions import col

from feedpulse.llm import exchange
from feedpulse.llm.language_model import KatzModel, good_turing_discounts
from tests.llm.corpora import documents, ascii_lower, with_edge_case_rows, split_words
from tests.support import assert_same_rows, sorted_rows, rows

END_TOKEN = ""


def sentence(seed, n_words=25):
    """Generate words from a long-tailed distribution, each often determined by the previous word."""
    rng, word_ids = random.Random(seed), [1]
    for _ in range(n_words):
        word_ids.append(
            word_ids[-1] % 40 + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def extract_ngrams(text, order):
    tokens = [END_TOKEN] * (order - 1) + split_words(ascii_lower(text)) + [END_TOKEN]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts, order):
    """Return a function computing P(ngram[-1] | ngram[:-1]), and the unigram counts."""
    counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    ngrams_by_context = defaultdict(list)
    for ngram in counts:
        ngrams_by_context[ngram[:-1]].append(ngram)

    def discounted_count(ngram):
        n, r = len(ngram), counts[ngram]
        cutoff_correction = 6 * count_of_counts[n, 6] / count_of_counts[n, 1]
        discount = (
            (r + 1) * count_of_counts[n, r + 1] / (r * count_of_counts[n, r])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return r * discount if r <= 5 and 0 < discount < 1 else r

    @cache
    def total_and_backoff_weight(context):
        total = sum(counts[ngram] for ngram in ngrams_by_context[context])
        discounted_total = sum(map(discounted_count, ngrams_by_context[context]))
        total += discounted_total == total
        lower_order_mass = (
            sum(probability(ngram[1:]) for ngram in ngrams_by_context[context])
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(ngram):
        if not ngram:
            return 1
        total, backoff_weight = total_and_backoff_weight(ngram[:-1])
        return (
            discounted_count(ngram) / total
            if ngram in counts
            else backoff_weight * probability(ngram[1:])
        )

    return probability, Counter(
        {ngram[0]: counts[ngram] for ngram in ngrams_by_context[()]}
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_normalized_reference_model(spark, out, order):
    train_records = with_edge_case_rows(
        [*map(sentence, range(200)), sentence(0, 20_000), "solid pair " * 9]
    )
    eval_records = [*train_records, (500, sentence(500)), (501, "solid unheard of")]
    probability, counts = build_reference_model(
        [text for _, text in train_records], order
    )
    for ngram in extract_ngrams("solid unheard w1 w2", order):
        assert sum(
            probability((*ngram[:-1], word)) for word in [*counts, "new"]
        ) == pytest.approx(1)

    def expected_row(doc_id, text):
        ngrams = extract_ngrams(text, order)
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        unigram_score = sum(
            log10((counts[ngram[-1]] + 0.1) / smoothed_total) for ngram in ngrams
        )
        score = sum(log10(probability(ngram)) for ngram in ngrams)
        n_known = sum(ngram[-1] in counts for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            n_known,
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )

    KatzModel.fit(documents(spark, train_records), out, order, block_bytes=10_000)
    model = KatzModel(spark, out)
    actual = sorted_rows(model.score(documents(spark, eval_records)))
    assert model.n_tokens == counts.total()
    assert_same_rows(
        actual, sorted_rows([expected_row(*record) for record in eval_records])
    )
    held_out_row = next(row for row in actual if row[0] == 500)
    assert order == 1 or held_out_row[4] > held_out_row[3]


def test_held_out_rows_are_excluded_from_training_and_relayed_exchange_preserves_scores(
    spark, out, monkeypatch
):
    monkeypatch.setattr(exchange, "_MOST_CELLS", 3)
    records = [(n, sentence(n)) for n in range(150)]
    probability, _ = build_reference_model([text for _, text in records[50:]], 2)
    docs_df = documents(spark, records)
    _, scores_df = KatzModel.fit_and_score(
        docs_df, col("doc_id") >= 50, out, block_bytes=1500
    )
    expected = [
        (doc_id, sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 2)))
        for doc_id, text in records
    ]
    assert_same_rows(sorted_rows(scores_df, "doc_id", "score"), expected)


def test_good_turing_discounts_match_formula_and_reserve_singleton_mass():
    count_of_counts = [1000, 300, 140, 80, 52, 36]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216))
    assert sum(
        (1 - discounts[r]) * r * n for r, n in enumerate(count_of_counts, 1)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 7]).tolist() == [1, 1, 1, 1]


def test_fit_and_score_handle_empty_input(spark, out):
    model = KatzModel.fit(documents(spark, []), out)
    assert rows(model.score(documents(spark, [(1, "any words")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert rows(model.score(documents(spark, []))) == []
