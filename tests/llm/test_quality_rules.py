import random
import re
from collections import Counter

from forgelake.llm.quality_rules import (
    RULES,
    Rule,
    apply_quality_rules,
    drop_low_quality,
)
from forgelake.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_documents_df,
    generate_prose,
    split_on_whitespace,
)
from tests.support.compare import to_multiset, collect_by_key

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaA#  \n\r", k=rng.randrange(60))) for _ in range(300)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    assert to_multiset(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (n, *brute_force(text)) for n, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_prose(n, 10) for n in range(10)]
    failing_texts = {
        "too_short": generate_prose(1, 49),
        "repeated_phrases": f"{generate_prose(1, 40)} {generate_prose(1, 40)}",
        "word_length": generate_prose(1) + " " + "x" * 1000,
        "symbols": generate_prose(1).replace(" ", " | ", 25),
        "capitals": " ".join(
            w.upper() if len(w) > 4 else w for w in generate_prose(1).split()
        ),
        "stop_words": " ".join(VOCABULARY[:80]),
        "repeated_lines": generate_prose(1, 200) + "\nMore" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    result_df = apply_quality_rules(
        make_documents_df(
            spark, enumerate([*failing_texts.values(), generate_prose(1, 50)])
        )
    )
    expected = [*(([rule.name], False) for rule in RULES), ([], True)]
    assert collect_by_key(result_df, "doc_id", "failed_rules", "kept") == dict(
        enumerate(expected)
    )


def test_bounds_are_inclusive_and_exact(spark):
    docs_df = make_documents_df(
        spark, [(n, "# " * n + "a " * (100 - n)) for n in (6, 7, 29, 30)]
    )
    filtered_df = drop_low_quality(
        docs_df, [Rule("symbols", "n_symbols", "n_words", 0.07, 0.29)]
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id") == {(7,): 1, (29,): 1}


def test_plan_evaluates_rules_once_without_shuffle_or_python_udfs(
    spark, corpus_dir, plan_of
):
    docs_df = read_corpus_table(spark, corpus_dir())
    for result_df in (apply_quality_rules(docs_df), drop_low_quality(docs_df)):
        plan = plan_of(result_df)
        assert not re.search("Exchange|Python|Arrow|Generate", plan)
        assert plan.count("array_join") == 1
        assert result_df.count() == 0
