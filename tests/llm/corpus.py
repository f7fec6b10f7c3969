"""Small test corpora. All words, texts and IDs are synthetic."""

import random
import re
from itertools import product

from forgelake.sources.tables import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "ne", "pör", "shi", "dé", "gu", "wo"]
VOCABULARY = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]
FUNCTION_WORDS = ["the", "of", "and", "to", "in"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc_key",
    "size",
    "node",
    "token",
    "score",
    "kept",
    "bitmap",
    "n_lines",
    "col",
]


def generate_prose(seed, n_words=80):
    """Generate sentences of random vocabulary words mixed with function words."""
    rng = random.Random(seed)
    pools = rng.choices([VOCABULARY, FUNCTION_WORDS], [3, 1], k=n_words)
    return " ".join(
        rng.choice(pool) + "." * (n % 9 == 8) for n, pool in enumerate(pools)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` words replaced by random vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    *[None, "", " \t\r\n\v\f", "\n", "one", "ONE", "two words", "a a a a a a a a"],
    *["École ÉCOLE İ ß ΟΔΟΣ", "école école İ ß οδος", "no break here\x1cor\x85there"],
    *[
        "nul\x00inside word\x00",
        "🙂" * 12,
        "日本語のテキスト。" * 3,
        "x" * 70_000,
        "x" * 70_001,
    ],
    *["it's <|endoftext|> 3.14, isn't it?", "- one...\n- two…\n * three ... \r"],
    *[
        generate_prose(1),
        generate_prose(1).upper(),
        replace_random_words(generate_prose(1), 1, 1),
        generate_prose(2, 30_000),
    ],
]
EDGE_CASE_DOCUMENTS = list(enumerate(EDGE_CASE_TEXTS, start=-3))
# Add a duplicate row, an ID shared by two different texts, and rows with a null ID.
EDGE_CASE_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(2**40, generate_prose(3))] * 2,
    (1, generate_prose(4)),
    (None, generate_prose(1)),
    (None, None),
]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
