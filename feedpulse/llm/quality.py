"""Rule-based quality filtering: scan each text once, then apply policies as bitmask operations.

The metrics table stores each document's metrics and one failure bit per rule. A policy is a
versioned bitmask of the rules that reject a document. Evaluating another policy or running a rule
ablation reads only the metrics table. Only built-in Spark functions are used, and computing the
metrics requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedpulse.functions.evaluation import evaluate_once
from feedpulse.llm.columns import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    split_on_whitespace,
)

# Failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "narrow_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    # A single listed word that occurs at most twice may be meant literally, e.g. "trash".
    "insults": "(n_distinct_insults > 1 OR n_insults > 2) AND 1000 * n_insults > n_words",
}

# Default word list for the "insults" rule.
INSULTS = (
    # English
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
    # German
    "abschaum",
    "arschloch",
    "depp",
    "dreckskerl",
    "dumm",
    "dummkopf",
    "ekelhaft",
    "erbärmlich",
    "mistkerl",
    "schwachkopf",
    "trottel",
    "versager",
    "vollidiot",
    "wertlos",
    "widerlich",
    # French
    "abruti",
    "bouffon",
    "connard",
    "crétin",
    "débile",
    "dégoûtant",
    "imbécile",
    "minable",
    "ordure",
    "pathétique",
    "salaud",
    "stupide",
    # Spanish
    "asqueroso",
    "basura",
    "cabrón",
    "escoria",
    "estúpido",
    "gilipollas",
    "idiota",
    "imbécil",
    "inútil",
    "patético",
    "payaso",
    "perdedor",
    "tonto",
)

_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that reject a document. Released versions must not change."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return sum(_get_rule_bitmask(rule) for rule in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document passes all of the policy's rules."""
        return failure_bits.bitwiseAND(self.mask) == 0


BASIC_POLICY = QualityPolicy(1, ("too_few_words", "repeated_windows"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASIC_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "shouting",
        "few_letters",
        "narrow_vocabulary",
    ),
)
CIVILITY_POLICY = QualityPolicy(3, (*STANDARD_POLICY.rules, "insults"))


def compute_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, metrics over the full ``text``, and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words inside five-word windows
    that occur more than once in the text, and ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_insults`` counts words found in ``insults``, ignoring case and surrounding
    ``.,!?``, and ``n_distinct_insults`` counts the distinct matches.
    A metric exactly at a rule's threshold passes.

    Null or empty text has all-zero metrics and fails ``too_few_words``. Rows are processed
    independently, so ids may be null, duplicate rows get the same metrics, and empty input returns
    no rows. Other columns are ignored.
    """
    return _evaluate_documents(docs, col("doc_id"), insults).withColumnRenamed(
        "doc", "doc_id"
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and rejection ``reasons`` to a metrics table."""
    failure_bits = col("failure_bits")
    reasons = [
        when(failure_bits.bitwiseAND(_get_rule_bitmask(rule)) != 0, rule)
        for rule in policy.rules
    ]
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(failure_bits),
            "policy_version": lit(policy.version),
            "reasons": concat_ws(",", *reasons),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report the impact of each ``rule`` under a policy. Empty input gives zero counts.

    ``n_failing`` counts documents that fail the rule, and ``n_kept`` those the policy keeps.
    ``n_kept_if_toggled`` counts those kept if the rule were removed, or added when ``in_policy`` is
    false. ``implied_bits`` is the bitmask of rules failed by every document that fails this rule.
    """
    failure_bits = col("failure_bits")

    def count_documents(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_rule_stats(rule: str) -> Column:
        fails_rule = failure_bits.bitwiseAND(_get_rule_bitmask(rule)) != 0
        return struct(
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            count_documents(fails_rule).alias("n_failing"),
            count_documents(policy.keeps(failure_bits)).alias("n_kept"),
            count_documents(
                failure_bits.bitwiseAND(policy.mask ^ _get_rule_bitmask(rule)) == 0
            ).alias("n_kept_if_toggled"),
            bit_and(when(fails_rule, failure_bits)).alias("implied_bits"),
        )

    bitmask_counts_df = metrics_df.groupBy("failure_bits").count()
    return bitmask_counts_df.agg(
        array(*map(build_rule_stats, RULES)).alias("rules")
    ).select(inline("rules"))


def drop_rejected(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass the policy, with all their original columns."""
    metrics_df = _evaluate_documents(docs, struct("*"), insults)
    return metrics_df.where(policy.keeps(col("failure_bits"))).select("doc.*")


def _get_rule_bitmask(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _evaluate_documents(
    docs: DataFrame, doc: Column, insults: Sequence[str]
) -> DataFrame:
    text = text_or_empty()
    parsed_text = struct(
        split_on_whitespace(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Most characters match no counted class, so strip them once instead of rescanning them.
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )

    def compute_metrics(parsed: Column) -> Column:
        matched_insults = _find_insults(parsed.words, insults)
        return bind_once(
            matched_insults,
            lambda matches: _build_metrics_struct(
                parsed.words, parsed.lines, parsed.unusual, matches
            ),
        )

    metrics = bind_once(parsed_text, compute_metrics)
    failure_bits_sql = " | ".join(
        f"IF({condition}, {_get_rule_bitmask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    return (
        docs.select(doc.alias("doc"), evaluate_once(metrics).alias("measured"))
        .select("doc", "measured.*")
        .withColumn("failure_bits", expr(failure_bits_sql))
    )


def _find_insults(words: Column, insults: Sequence[str]) -> Column:
    normalized_words = transform(words, lambda word: lower(btrim(word, lit(".,!?"))))
    return F.filter(
        normalized_words, lambda word: word.isin([insult.lower() for insult in insults])
    )


def _build_metrics_struct(
    words: Column, lines: Column, residual_chars: Column, matched_insults: Column
) -> Column:
    def count_chars(pattern: str) -> Column:
        return regexp_count(residual_chars, lit(pattern))

    word_chars = length(concat_ws("", words))
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_letters": word_chars - count_chars(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_insults": size(matched_insults),
        "n_distinct_insults": size(array_distinct(matched_insults)),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate windows, found by sorting on a short hash and verified by text.

    Each duplicate window contributes only the words before the next one starts, so overlapping
    words are counted once.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def filter_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, i: Column) -> Column:
                return key(item).isin(
                    key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return bind_once(sort_array(items), filter_adjacent_duplicates)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(F.slice(words, start, _WINDOW_WORDS)), 32) + start

    def unpack_window(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(2**31 - 1).cast("int")
        text = concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    hashes = transform(
        sequence(lit(1), size(words) - _WINDOW_WORDS + 1), pack_hash_and_start
    )
    candidates = find_duplicates(hashes, lambda packed: shiftright(packed, 32))
    duplicates = find_duplicates(
        transform(candidates, unpack_window), lambda window: window.text
    )
    return when(
        size(words) > _WINDOW_WORDS,
        bind_once(sort_array(duplicates.start), count_covered_words),
    ).otherwise(0)
