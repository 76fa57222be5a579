"""Answer flags and weighted scorecards.

A scorecard replaces a set of answers with one integer: every rule adds a weight
when its column holds a listed value (or, for boolean columns, is true).  Any other
value, null included, adds 0, so a score is never null.  The whole card becomes one
Column expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_flag(c, truthy: str = "Yes") -> Column:
    """True exactly when the text equals ``truthy``; anything else, null included, is false."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(truthy)


def flag_weight(c, weight: int) -> Column:
    """``weight`` when the boolean is true; 0 when false or null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c, F.lit(weight)).otherwise(F.lit(0))


def category_weight(c, weights: dict[str, int]) -> Column:
    """Weight of the label in ``weights``; other labels and null give 0."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, weight in weights.items():
        expr = (F.when(c == label, F.lit(weight)) if expr is None
                else expr.when(c == label, F.lit(weight)))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


@dataclass(frozen=True)
class Rule:
    """One scorecard line: a boolean column's weight, or label weights of a text column."""
    column: str
    when_true: int | None = None
    labels: dict[str, int] = field(default_factory=dict)

    def weight(self, column: Column | None = None) -> Column:
        c = F.col(self.column) if column is None else column
        if self.when_true is not None:
            return flag_weight(c, self.when_true)
        return category_weight(c, self.labels)


@dataclass(frozen=True)
class Scorecard:
    rules: tuple[Rule, ...]

    @property
    def columns(self) -> list[str]:
        return [r.column for r in self.rules]

    @property
    def max_score(self) -> int:
        return sum(r.when_true if r.when_true is not None else max(r.labels.values(), default=0)
                   for r in self.rules)

    def score(self, columns: dict[str, Column] | None = None) -> Column:
        """The summed weights as a non-null INT column.

        ``columns`` optionally maps a rule's column name to the Column to read, for
        inputs that carry the answers under other names.
        """
        columns = columns or {}
        total = None
        for rule in self.rules:
            term = rule.weight(columns.get(rule.column))
            total = term if total is None else total + term
        return (F.lit(0) if total is None else total).cast("int")


# The risk scorecard: 5 points for each true flag; 10 for the top answer and 5 for
# the middle one of each graded question.
RISK_SCORECARD = Scorecard((
    Rule("family_history", when_true=5),
    Rule("treatment", when_true=5),
    Rule("growing_stress", labels={"Yes": 10, "Maybe": 5}),
    Rule("change_habits", labels={"Yes": 10, "Maybe": 5}),
    Rule("mental_health_history", labels={"Yes": 10, "Maybe": 5}),
    Rule("mood_swings", labels={"High": 10, "Medium": 5}),
    Rule("coping_struggles", when_true=5),
    Rule("work_interest", labels={"Yes": 10, "Maybe": 5}),
    Rule("social_weakness", labels={"Yes": 10, "Maybe": 5}),
    Rule("mental_health_interview", labels={"Yes": 10, "Maybe": 5}),
    Rule("care_options", labels={"Yes": 10, "Not sure": 5}),
))

# The flagship cohort: exact, case-sensitive equalities; a null never matches.
FLAGSHIP_COHORT = {"gender": "Female", "country": "United States"}


def cohort_filter(equals: dict[str, str], columns: dict[str, Column] | None = None) -> Column:
    """AND of exact equalities; a null makes it null, which a filter drops.

    Plain equalities (no null-to-false wrapping) let the Parquet reader skip row
    groups and pages through pushed-down filters.
    """
    columns = columns or {}
    cond = None
    for name, value in equals.items():
        term = columns.get(name, F.col(name)) == F.lit(value)
        cond = term if cond is None else cond & term
    return F.lit(True) if cond is None else cond


def scale_round(c, factor, places: int = 2) -> Column:
    """``c * factor`` rounded half-to-even to ``places`` decimals."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c * factor, places)
