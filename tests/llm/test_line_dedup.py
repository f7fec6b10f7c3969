import math
import random
from collections import Counter

from forgelake.llm.line_dedup import (
    apply_keep_bitmaps,
    drop_repeated_lines,
    build_line_keep_bitmaps,
)
from forgelake.session import session_options
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_prose,
)
from tests.support.compare import to_multiset, collect_by_key

LINES = [
    "Accept all cookies",
    " ACCEPT all cookies\t\r",
    "nine char",
    "ten chars!",
    "",
    " ",
]
LINES += ["é" * 9, "é" * 10, "É" * 10, " ten chars!", "🙂" * 12]


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    ranked = [
        (doc_id, math.inf if doc_id is None else doc_id, text or "")
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, text in ranked:
        for line in text.split("\n"):
            min_ranks[normalize(line)] = min(rank, min_ranks.get(normalize(line), rank))
    for doc_id, rank, text in ranked:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_ranks[normalize(line)] == rank
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_line_dedup_matches_brute_force_across_partitions_and_batches(
    spark, small_batches
):
    rng = random.Random(1)
    line_pool = LINES + [LINES[0]] * 20 + [generate_prose(n, 5) for n in range(60)]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(150)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=100),
        (99, "\n".join([LINES[0]] * 30)),
    ]
    rows += [(120, texts[20]), (120, texts[21]), (None, texts[3])]
    docs_df = make_documents_df(spark, rows)
    options = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
    }
    with session_options(spark, options):
        bitmaps_df = build_line_keep_bitmaps(docs_df)
    deduped_df = apply_keep_bitmaps(docs_df, bitmaps_df, counts=True)
    assert to_multiset(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        brute_force(rows)
    )


def test_bitmap_is_run_length_encoded(spark):
    long_text = "\n".join([LINES[0]] * 20_000 + ["own"] * 30_000 + [LINES[1], "end"])
    bitmaps_df = build_line_keep_bitmaps(
        make_documents_df(spark, [(1, LINES[0]), (2, long_text)])
    )
    assert collect_by_key(bitmaps_df, "doc_key.id", "n_dropped", "keep_runs") == {
        2: (20_001, [0, 20_000, 30_000, 1])
    }


def test_preserves_extra_columns_with_conflicting_names(spark):
    docs_df = make_documents_df(spark, [(1, LINES[0]), (2, LINES[1]), (3, None)])
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "text", "n_lines", "bitmap") == {
        (LINES[0], "extra", "extra"): 1,
        ("", "extra", "extra"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).count() == 0
