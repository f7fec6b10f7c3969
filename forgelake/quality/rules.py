"""Data test rule types, and evaluation of a rule set in a single pass over each model.

Every rule is evaluated the same way: filter candidate rows with `suspect`, count them per `subject`
value, and keep the values that violate the rule. Nulls only violate `NotNull`.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when

from forgelake.functions.measures import coalesce_zero
from forgelake.functions.text import sql_text
from forgelake.operators.frames import union_all
from forgelake.sources.tables import create_local_df


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a data test on a single model column."""

    model: str
    column: str

    name: ClassVar[str]
    # Maximum number of candidate rows a value can have without violating the rule.
    rows_allowed: ClassVar[int] = 0
    # Whether failures are counted as distinct values instead of rows.
    counts_values: ClassVar[bool] = False

    @abstractmethod
    def suspect(self) -> str:
        """Return the SQL predicate that selects rows that may violate the rule."""

    def subject(self) -> str:
        """Return the column used to group and report violations."""
        return self.column

    def columns(self) -> set[str]:
        """Return the columns that the rule reads."""
        return {self.column, self.subject()}


@dataclass(frozen=True)
class NotNull(Rule):
    """The column must not be null. Violations are identified by the `record_key` column."""

    record_key: str
    name = "not_null"

    def suspect(self) -> str:
        return f"{self.column} IS NULL"

    def subject(self) -> str:
        return self.record_key


@dataclass(frozen=True)
class Unique(Rule):
    """The column must not contain duplicate values."""

    name = "unique"
    rows_allowed = 1
    counts_values = True

    def suspect(self) -> str:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Every value must exactly match one of `values`."""

    values: tuple[str, ...]
    name = "accepted_values"
    counts_values = True

    def suspect(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(sql_text, self.values))})"


@dataclass(frozen=True)
class Relationship(Rule):
    """Foreign key check: every value must exist in the same-named column of the `parent` model."""

    parent: str
    name = "relationships"

    def suspect(self) -> str:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class MergedAfterCreated(Rule):
    """The merge timestamp must not be earlier than the timestamp in the `created` column."""

    created: str
    name = "merged_after_created"

    def suspect(self) -> str:
        return f"{self.column} < {self.created}"

    def columns(self) -> set[str]:
        return {self.column, self.created}


@dataclass(frozen=True)
class WeightedModel:
    """A model represented by the rows of the `source` model, weighted by their `copies` column.

    This lets both models be tested in one scan, and values counted for both are shuffled once.
    """

    source: str


Models = Mapping[str, DataFrame | WeightedModel]


class _Check(NamedTuple):
    """The aggregation needed to evaluate a rule. Multiple rules can share one check."""

    table: str
    suspect: str
    value: str
    rows_allowed: int
    parent: str | None


def get_required_models(rules: Sequence[Rule]) -> list[str]:
    """Return the names of the models that the rules depend on."""
    parents = [rule.parent for rule in rules if isinstance(rule, Relationship)]
    return list(dict.fromkeys([*(rule.model for rule in rules), *parents]))


def find_violations(models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule and violating `value` (as a string), with its row count in `rows`."""
    violations = _aggregate_violations(models, rules, by_value=True)
    return violations.select("model", "column_name", "rule", "value", "rows")


def build_test_report(models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its failure count. All rules run even if some fail."""
    failures = F.sum(when(col("counts_values"), 1).otherwise(col("rows"))).alias(
        "failures"
    )
    failure_counts = (
        _aggregate_violations(models, rules, by_value=False)
        .groupBy("rule_id")
        .agg(failures)
    )
    return (
        _build_rule_metadata(
            failure_counts.sparkSession, models, rules, [0] * len(rules)
        )
        .join(failure_counts, "rule_id", "left")
        .select(
            "model", "column_name", "rule", coalesce_zero("failures").alias("failures")
        )
        .withColumn("passed", col("failures") == 0)
    )


def _aggregate_violations(
    models: Models, rules: Sequence[Rule], by_value: bool
) -> DataFrame:
    """Aggregate each rule's violating values, using one scan per table and one shared shuffle.

    Unless `by_value` is set, rules that only need a row count are grouped under one null value.
    """

    def build_check(rule: Rule) -> _Check:
        model = models[rule.model]
        parent = getattr(rule, "parent", None)
        table = model.source if isinstance(model, WeightedModel) else rule.model
        value = rule.subject() if by_value or rule.counts_values or parent else "NULL"
        return _Check(
            table, rule.suspect(), f"string({value})", rule.rows_allowed, parent
        )

    checks = list(dict.fromkeys(map(build_check, rules)))
    checks_by_table: dict[str, dict[int, _Check]] = {}
    for check_id, check in enumerate(checks):
        checks_by_table.setdefault(check.table, {})[check_id] = check
    violations = (
        union_all(
            _find_candidate_violations(models[name], table_checks)
            for name, table_checks in checks_by_table.items()
        )
        .groupBy("check_id", "value", "rows_allowed")
        .agg(count("*").alias("rows"), F.sum("copies").alias("copies"))
        .where("copies > rows_allowed")
    )
    parent_keys = [
        models[check.parent].selectExpr(
            f"{check_id} AS check_id", f"{check.value} AS value"
        )
        for check_id, check in enumerate(checks)
        if check.parent
    ]
    if parent_keys:
        violations = violations.join(
            union_all(parent_keys).distinct(), ["check_id", "value"], "left_anti"
        )
    check_ids = [checks.index(build_check(rule)) for rule in rules]
    return (
        violations.join(
            broadcast(
                _build_rule_metadata(violations.sparkSession, models, rules, check_ids)
            ),
            "check_id",
        )
        .withColumn("rows", expr("if(is_repeated, copies, rows)"))
        .where("rows > rows_allowed")
    )


def _find_candidate_violations(
    df: DataFrame, checks: Mapping[int, _Check]
) -> DataFrame:
    """Return one row for each input row and check whose predicate it matches.

    Rows that match no check are dropped first, so the filter can be pushed down to the Parquet scan.
    """
    check_structs = [
        f"struct({check_id} AS check_id, {check.value} AS value, "
        f"{check.rows_allowed} AS rows_allowed, {check.suspect} AS suspect)"
        for check_id, check in checks.items()
    ]
    copies_expr = "copies" if "copies" in df.columns else "1L AS copies"
    return (
        df.where(" OR ".join(f"({check.suspect})" for check in checks.values()))
        .selectExpr(copies_expr, f"inline(array({', '.join(check_structs)}))")
        .where("suspect")
    )


def _build_rule_metadata(
    spark: SparkSession, models: Models, rules: Sequence[Rule], check_ids: Sequence[int]
) -> DataFrame:
    """Build a DataFrame with one row of metadata per rule."""
    return create_local_df(
        spark,
        [
            (
                rule_id,
                check_ids[rule_id],
                rule.model,
                rule.column,
                rule.name,
                rule.counts_values,
            )
            + (isinstance(models[rule.model], WeightedModel),)
            for rule_id, rule in enumerate(rules)
        ],
        "rule_id int, check_id int, model string, column_name string, rule string, "
        "counts_values boolean, is_repeated boolean",
    )
