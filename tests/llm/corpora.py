"""Small synthetic corpora and reference implementations shared by the brute-force tests."""

import random
import re
import string

from pyspark.sql.functions import col, when

from tests.support import make_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "block",
    "key",
    "doc",
    "data",
    "spans",
    "kept",
    "salt",
    "node",
    "count",
    "n_words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "nul\x00inside",
    "no break here",
    "😀 É ß",
]


def random_text(n_words, seed, vocabulary=2000):
    """Generate a text of random words with occasional line breaks."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    words = (
        str(word_id).translate(str.maketrans(string.digits, "aébcdefghö"))
        for word_id in word_ids
    )
    return "".join(word + rng.choice("        \n") for word in words).strip()


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = split_words(text)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def with_edge_case_rows(texts):
    """Assign ids to texts and append edge-case texts, a duplicate row, a duplicate id and two null ids."""
    records = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (9000, random_text(150, "repeated"))
    return [
        *records,
        duplicate_row,
        duplicate_row,
        (0, random_text(60, "twin")),
        (None, texts[0]),
        (None, None),
    ]


def documents(spark, records):
    """Build a multi-partition DataFrame of ids and texts, with extra columns to test name collisions."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"{name} string" for name in COLLIDING_COLUMN_NAMES),
        ]
    )
    padded_records = [
        (
            *record,
            *(["extra", None] * len(COLLIDING_COLUMN_NAMES))[
                : len(COLLIDING_COLUMN_NAMES)
            ],
        )
        for record in records
    ]
    return make_df(spark, schema, padded_records).repartition(3)


def make_skewed_df(spark, text, n_rows):
    """Build a 32-partition DataFrame where every other row is ``text`` with a null id; the rest are unique."""
    is_hot_key = col("id") % 2 == 0
    return spark.range(n_rows, numPartitions=32).select(
        when(~is_hot_key, col("id")).alias("doc_id"),
        when(is_hot_key, text).otherwise(col("id").cast("string")).alias("text"),
    )


def connected_component_ids(ids, has_edge):
    """Return the minimum non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]


def has_python_stage(df):
    """Return whether the physical plan passes rows through a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
