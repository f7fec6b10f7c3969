"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Requires no UDFs and no shuffle. Words are delimited by ASCII whitespace. Lines are delimited by
line feeds, and blank lines are ignored. Evaluating a text of n words takes O(n log n) time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    flatten,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from forgelake.llm.columns import ASCII_WHITESPACE, let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et il la le les ne pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()
# Listing the capitalized forms is far cheaper than lowercasing every word.
STOP_WORD_FORMS = (*STOP_WORDS, *map(str.capitalize, STOP_WORDS))


@dataclass(frozen=True)
class Rule:
    """A quality check that the count `measure`, optionally divided by `per`, is within bounds.

    Bounds are inclusive and compared with exact integer arithmetic. A ratio of 0/0 passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_met(self, counts: Column) -> Column:
        """Return whether a struct from `compute_text_counts` satisfies this rule."""
        denominator = counts[self.per] if self.per else lit(1)

        def compare_to(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator()
            return (
                counts[self.measure] * ratio.denominator - denominator * ratio.numerator
            )

        meets_minimum = (
            lit(True) if self.at_least is None else compare_to(self.at_least) >= 0
        )
        return (
            meets_minimum
            if self.at_most is None
            else meets_minimum & (compare_to(self.at_most) <= 0)
        )


RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.2),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.4),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id`, the counts used by the rules, `failed_rules` and `kept`.

    All counts are 0 for a null or empty text, so it fails only the absolute length rules. Rows are
    evaluated independently, so ids may be null or duplicated. Empty input gives an empty result.
    """
    evaluated = docs.select("doc_id", _evaluate_rules(rules).alias("verdict"))
    is_kept = size("verdict.failed_rules") == 0
    return evaluated.select(
        "doc_id", "verdict.counts.*", "verdict.failed_rules", is_kept.alias("kept")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, with all their columns."""
    return docs.where(size(_evaluate_rules(rules)["failed_rules"]).eqNullSafe(0))


def compute_text_counts(rules: Iterable[Rule]) -> Column:
    """Build a struct of the counts referenced by the rules, computed from the `text` column."""
    names = dict.fromkeys(
        name for rule in rules for name in (rule.measure, rule.per) if name
    )
    text = text_or_empty()

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]

        def count_lines_matching(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def count_lines_ending_with(pattern: str) -> Column:
            suffixes = transform(
                lines, lambda line: rtrim(line, lit(ASCII_WHITESPACE)).substr(-3, 3)
            )
            return size(
                F.filter(suffixes, lambda suffix: suffix.rlike(f"({pattern})$"))
            )

        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(*STOP_WORD_FORMS))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_sentence_ends": regexp_count(text, lit("[.!?]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_lines_matching(r"^\s*[-*•]\s"),
            "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
        }
        return struct(*(counts[name].cast("bigint").alias(name) for name in names))

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _evaluate_rules(rules: Sequence[Rule]) -> Column:
    def evaluate(counts: Column) -> Column:
        failed = array(*(when(~rule.is_met(counts), rule.name) for rule in rules))
        return struct(
            counts.alias("counts"), array_compact(failed).alias("failed_rules")
        )

    return let(compute_text_counts(rules), evaluate)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting (trigram, position) makes duplicates adjacent."""
    n_trigrams = size(words) - 2
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    trigrams = sort_array(arrays_zip(*shifted, sequence(lit(1), n_trigrams)))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            first, second, third = (
                sorted_trigrams[index][n] == sorted_trigrams[index - 1][n]
                for n in "012"
            )
            return third & second & first

        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[index - lag]["3"] + n
                    for lag in (0, 1)
                    for n in range(3)
                )
            )

        duplicate_indices = F.filter(sequence(lit(1), n_trigrams - 1), equals_previous)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(n_trigrams > 1, let(trigrams, count_covered_words)).otherwise(0)
