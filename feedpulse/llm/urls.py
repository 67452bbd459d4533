"""Classify URLs by explicit rules, falling back to the words in their host and path.

Names such as ``cheappillsnow`` are segmented into words by Viterbi search under a unigram model,
and the words are scored with multinomial naive Bayes. The lexicon and weights are joined as tables
and never collected to the driver. Each distinct name and address is processed once.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    lower,
    map_from_entries,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha1,
    sort_array,
    struct,
    substring,
    transform,
    udf,
    unhex,
    when,
)

from feedpulse.llm.columns import ascii_lower, text_or_empty
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import ScratchSpace, materialize

# Keywords that indicate a gambling, adult, drug or spam host. Used to seed the training labels.
UNWANTED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# A name is a run of letters. Runs over the DNS label length limit are split into multiple names.
_NAME_PATTERN = r"\p{L}{1,63}"

_MAX_WORD_LENGTH = 24

# Per-letter factor by which the probability of an out-of-vocabulary word is divided.
_LETTER_ODDS = 10


class UrlRule(NamedTuple):
    """Rule applying ``verdict`` to ``host`` and its subdomains for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    lexicon: DataFrame,
    rules: Sequence[UrlRule] = (),
    labelled: DataFrame | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, the
    verdict is ``block`` when the ``log_odds`` of ``host_words`` and ``path_words`` is above 0, and
    ``allow`` otherwise. The classifier is trained on ``labelled`` (``url``, ``blocked``) if given,
    or else on the pages themselves, labelling those with any of ``unwanted_words`` in their host as
    blocked. ``lexicon`` must have one row per ``word``, with its ``count``.

    A URL that is null or lacks ``://`` gets an empty host and path, and is classified by the prior
    alone. URLs are never truncated. Duplicate rows get the same verdict, ids may be null, extra
    columns are ignored, and empty input produces empty output.
    """
    parsed_pages = pages.select("page_id", *_parse_host_and_path())
    with ScratchSpace(pages.sparkSession) as scratch:
        lexicon = scratch.store(lexicon.select("word", "count"))
        addresses = _tokenize_addresses(scratch, parsed_pages, lexicon)
        if labelled is None:
            has_unwanted_word = exists(
                "host_words", lambda word: word.isin(*unwanted_words)
            )
            examples = addresses.withColumn("blocked", has_unwanted_word)
        else:
            labels = (
                labelled.select("blocked", *_parse_host_and_path()).dropna().distinct()
            )
            examples = labels.join(
                _tokenize_addresses(scratch, labels, lexicon), "address"
            )
        scored = materialize(_with_log_odds(scratch, addresses, examples))

    host = col("host")
    matched_rule = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.host + rule.path)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(
            host_matches & col("path").startswith(rule.path), rule_struct
        ).otherwise(matched_rule)
    model_verdict = when(col("log_odds") > 0, "block").otherwise("allow")
    return join_lookup(parsed_pages, scored, "address").select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule.verdict, model_verdict).alias("verdict"),
        "log_odds",
        "host_words",
        "path_words",
    )


def build_lexicon(
    docs: DataFrame, extra_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Return each lowercased ``word``'s corpus ``count``, adding one for each of ``extra_words``."""
    doc_tokens = regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0)
    extra_tokens = explode(lit(list(extra_words)).cast("array<string>"))
    words = docs.select(explode(doc_tokens)).union(
        docs.sparkSession.range(1).select(extra_tokens)
    )
    return (
        words.toDF("word")
        .where(F.length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )


def segment_name(name: str, word_counts: dict[str, int], total_count: int) -> list[str]:
    """Return the most likely word segmentation of ``name``, given the counts of its known words."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            count = word_counts.get(name[start:end]) or _LETTER_ODDS ** (start - end)
            candidates.append((best[start][0] + log(count / (total_count + 1)), -start))
        score, neg_start = max(candidates)
        best.append((score, -neg_start))

    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _parse_host_and_path() -> list[Column]:
    """Return the URL's ``host`` and ``path``, and their hash as a fixed-size ``address`` key."""
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", i) for i in (1, 2)
    )
    address = unhex(sha1(concat(ascii_lower(host), path)))
    return [
        ascii_lower(host).alias("host"),
        path.alias("path"),
        address.alias("address"),
    ]


def _tokenize_addresses(
    scratch: ScratchSpace, parsed_urls: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the ``host_words`` and ``path_words`` of each distinct ``address``."""

    def extract_names(part: str) -> Column:
        names = regexp_extract_all(lower(part), lit(_NAME_PATTERN), 0)
        return transform(
            names, lambda name: struct(lit(part).alias("part"), name.alias("name"))
        )

    def collect_words(part: str) -> Column:
        part_words = when(col("part") == part, struct("place", "words"))
        return flatten(sort_array(collect_list(part_words)).words).alias(
            f"{part}_words"
        )

    exploded_names = posexplode_outer(
        concat(extract_names("host"), extract_names("path"))
    )
    address_names = scratch.store(
        parsed_urls.dropDuplicates(["address"])
        .select("address", exploded_names.alias("place", "mention"))
        .select("address", "place", "mention.*")
    )
    segmented = scratch.store(
        _segment_names(address_names.select("name").dropna().distinct(), lexicon)
    )
    by_address = join_lookup(address_names, segmented, "name", how="left").groupBy(
        "address"
    )
    return scratch.store(by_address.agg(collect_words("host"), collect_words("path")))


def _segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each ``name`` into ``words``, joining its substrings to the lexicon as the lattice."""
    total_count = lexicon.agg(F.sum("count")).first()[0] or 0
    name, length = col("name"), F.length("name")

    def substrings_from(start: Column) -> Column:
        sizes = sequence(lit(1), least(length - start + 1, lit(_MAX_WORD_LENGTH)))
        return transform(sizes, lambda size: substring(name, start, size))

    @udf("array<string>", useArrow=True)
    def segment_udf(name: str, word_counts: dict[str, int]) -> list[str]:
        return segment_name(name, word_counts, total_count)

    substrings = array_distinct(
        flatten(transform(sequence(lit(1), length), substrings_from))
    )
    lattice = join_lookup(
        names.withColumn("word", explode(substrings)), lexicon, "word", how="left"
    )
    known_words = collect_list(when(col("count") > 0, struct("word", "count")))
    with_counts = lattice.groupBy("name").agg(
        map_from_entries(known_words).alias("counts")
    )
    return with_counts.select("name", segment_udf("name", "counts").alias("words"))


def _with_log_odds(
    scratch: ScratchSpace, addresses: DataFrame, examples: DataFrame
) -> DataFrame:
    """Fit multinomial naive Bayes on the examples and add ``log_odds`` to each address.

    Examples are deduplicated by words and label, so a site is weighted by its variety rather than
    its size. The two Laplace pseudo-counts are split in proportion to class size; an equal split
    would make every rare word look like evidence for the minority class.
    """
    words = concat("host_words", "path_words")
    blocked = col("blocked")
    examples = examples.select(words.alias("words"), blocked).distinct()
    n_blocked, n_allowed, blocked_share = examples.agg(
        count_if(blocked),
        count_if(~blocked),
        (F.sum(F.size("words") * blocked.cast("int")) + 1)
        / (F.sum(F.size("words")) + 2),
    ).first()
    share = blocked_share or 0.5
    weight = F.log(
        (count_if(blocked) / share + 2) / (count_if(~blocked) / (1 - share) + 2)
    )
    by_word = examples.select(blocked, explode("words").alias("word")).groupBy("word")
    weights = scratch.store(by_word.agg(weight.alias("weight")))

    address_words = addresses.select("address", explode_outer(words).alias("word"))
    log_odds = coalesce(F.sum("weight"), lit(0.0)) + log(
        (n_blocked + 1) / (n_allowed + 1)
    )
    by_address = join_lookup(address_words, weights, "word", how="left").groupBy(
        "address"
    )
    return addresses.join(by_address.agg(log_odds.alias("log_odds")), "address")
