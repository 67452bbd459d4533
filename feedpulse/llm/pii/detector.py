"""Gradient-boosted PII span classifier, with per-kind thresholds calibrated on held-out texts.

The trees are trained with MLlib and compiled into a single SQL expression. Detection and redaction
therefore run as one projection over the corpus, with no shuffle, model broadcast or Python UDF.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    desc,
    encode,
    exists,
    explode_outer,
    expr,
    get,
    greatest,
    lead,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from feedpulse.functions.evaluation import evaluate_once
from feedpulse.llm.columns import bind_once, merge_spans, prefix_scan, text_or_empty
from feedpulse.llm.pii.candidates import PII_KINDS, candidates
from feedpulse.scratch import ScratchSpace


@dataclass(frozen=True)
class Detector:
    """PII detector. ``score_sql`` is the margin of ``span.features``; ``thresholds`` follow PII_KINDS."""

    score_sql: str
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_candidates: int = 200_000,
        n_trees: int = 12,
        max_depth: int = 6,
        false_negative_cost: float = 2.0,
    ) -> "Detector":
        """Train a detector on ``text`` annotated with PII ``spans`` (start, end, kind).

        A candidate is positive if it exactly matches an annotated span. At most ``max_candidates``
        are sampled, by a hash of their source text. A quarter of the texts is held out to choose
        the lowest-cost threshold for each kind, where a false negative costs
        ``false_negative_cost`` times as much as a false positive.
        """
        span = col("span")
        kinds = lit(list(PII_KINDS))

        def matches_candidate(annotation: Column) -> Column:
            same_offsets = (annotation.start == span.start) & (
                annotation["end"] == span["end"]
            )
            return same_offsets & (annotation.kind == kinds[span.kind])

        labelled_df = (
            examples.select("spans", evaluate_once(text_or_empty()).alias("text"))
            .withColumn("span", explode_outer(candidates(col("text"))))
            .where(span.isNotNull())
            .select(
                span,
                xxhash64("text").alias("draw"),
                coalesce(exists("spans", matches_candidate), lit(False))
                .cast("double")
                .alias("label"),
            )
        )
        with ScratchSpace(examples.sparkSession) as scratch:
            sample_df = scratch.store(
                labelled_df.orderBy("draw", span).limit(max_candidates)
            )
            is_held_out = pmod("draw", lit(4)) == 0
            features_df = sample_df.withColumn(
                "features", array_to_vector(span.features)
            )
            classifier = GBTClassifier(
                maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, seed=0
            )
            model = classifier.fit(features_df.where(~is_held_out))
            trees = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
            terms = (
                f"{w!r}D * {_tree_to_sql(tree)}"
                for w, tree in zip(model.treeWeights, trees)
            )
            score_sql = " + ".join(terms)
            scored_df = sample_df.withColumn(
                "span", _score_spans(score_sql, "array(span)")[0]
            )
            return cls(
                score_sql,
                _calibrate_thresholds(
                    scored_df.where(is_held_out), false_negative_cost
                ),
            )

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return every input row with the PII ``spans`` detected in its full ``text``.

        Each span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``score``, and a
        ``certain`` flag that is set when the format alone identifies it. Certain spans are always
        kept. Any other span is kept if its score is at or above its kind's threshold and it is not
        nested in another kept span; among spans with the same offsets, the highest score wins.
        Spans are sorted by start, then kind.

        Null or empty text has no spans. Rows are processed independently, so ids are not used,
        duplicate rows get the same spans, and empty input returns no rows. Other columns are passed
        through, except that an existing ``spans`` column is replaced.
        """
        return self._found(docs).select(_with_spans().alias("doc")).select("doc.*")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`detect` and replace each merged span in ``text`` with a tag like ``[EMAIL]``.

        Offsets in ``spans`` still refer to the original text. Null text stays null.
        """
        text, spans = col("doc.text"), col("spans")
        redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
        doc = _with_spans().withField("text", redacted)
        return self._found(docs).select(doc.alias("doc")).select("doc.*")

    def _found(self, docs: DataFrame) -> DataFrame:
        thresholds = lit(list(self.thresholds))
        scored_spans = _score_spans(self.score_sql, "candidates")
        accepted_spans = F.filter(
            scored_spans,
            lambda span: span.certain | (span.score >= thresholds[span.kind]),
        )
        candidate_spans = evaluate_once(candidates(text_or_empty())).alias("candidates")
        candidates_df = docs.select(struct("*").alias("doc"), candidate_spans)
        return candidates_df.select(
            "doc", evaluate_once(_drop_nested_spans(accepted_spans)).alias("spans")
        )


def _with_spans() -> Column:
    return col("doc").withField("spans", col("spans"))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in an MLlib tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split()[1])!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(span.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _score_spans(score_sql: str, spans_sql: str) -> Column:
    fields = "span.start start, span.end end, span.kind kind, span.certain certain"
    return expr(f"transform({spans_sql}, span -> struct({fields}, {score_sql} score))")


def _calibrate_thresholds(
    held_out_df: DataFrame, false_negative_cost: float
) -> tuple[float, ...]:
    """Return the lowest-cost threshold per kind: the midpoint of two scores, or 0 by default."""
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    gain = F.sum(when(col("label") == 1, false_negative_cost).otherwise(-1.0)).alias(
        "gain"
    )
    next_score = coalesce(lead("score").over(score_window), -F.abs("score"))
    cutoffs_df = (
        held_out_df.groupBy("span.kind", "span.score")
        .agg(gain)
        .select(
            "kind",
            F.sum("gain").over(score_window).alias("gain"),
            ((col("score") + next_score) / 2).alias("threshold"),
        )
    )
    best_threshold = max_by("threshold", struct("gain", -F.abs("threshold")))
    thresholds = dict(
        cutoffs_df.where(col("gain") > 0).groupBy("kind").agg(best_threshold).collect()
    )
    return tuple(thresholds.get(kind, 0.0) for kind in range(len(PII_KINDS)))


def _drop_nested_spans(spans: Column) -> Column:
    """Drop uncertain spans nested in others, sort the rest, and map kind indices to names."""

    def sort_spans(spans: Column, *keys) -> Column:
        keyed = transform(
            spans, lambda s: struct(*(key(s) for key in keys), s.alias("span"))
        )
        return sort_array(keyed).span

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: s.certain | (i == 0) | (s["end"] > get(max_ends, i - 1))
        )

    widest_first = sort_spans(
        spans,
        lambda s: s.start,
        lambda s: -s["end"],
        lambda s: ~s.certain,
        lambda s: -s.score,
    )
    retained_spans = bind_once(
        widest_first,
        lambda s: bind_once(
            prefix_scan(s["end"], greatest), lambda ends: drop_nested(s, ends)
        ),
    )
    sorted_spans = sort_spans(retained_spans, lambda s: s.start, lambda s: s.kind)
    return transform(
        sorted_spans, lambda s: s.withField("kind", lit(list(PII_KINDS))[s.kind])
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholder tags. Fixed-width UTF-32 allows slicing without a scan."""

    def build_redacted_text(merged: Column, utf32: Column) -> Column:
        def build_tag_and_gap(span: Column, i: Column) -> Column:
            tag = encode(concat(lit("["), upper(span.kind), lit("]")), "UTF-32")
            gap_end = coalesce(get(merged, i + 1).start * 4, length(utf32))
            gap = substring(utf32, span["end"] * 4 + 1, gap_end - span["end"] * 4)
            return decode(concat(tag, gap), "UTF-32")

        prefix = left(text, merged[0].start)
        return concat(prefix, array_join(transform(merged, build_tag_and_gap), ""))

    utf32 = encode(make_valid_utf8(text), "UTF-32")
    return bind_once(
        merge_spans(spans),
        lambda merged: bind_once(
            utf32, lambda utf32: build_redacted_text(merged, utf32)
        ),
    )
