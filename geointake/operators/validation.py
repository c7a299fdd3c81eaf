"""Rule-based validation and routing of a report batch.

A :class:`Validator` runs ordered enrichment steps, evaluates named rules
with three-valued logic, lets post-verdict steps see the verdict, and routes
each row to ``valid`` or ``invalid``.  Rules are Columns or SQL predicates,
so a data team can add its own without touching the routing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geointake.functions import rules as R
from geointake.operators.cleaning import normalize_text, sanitize_column_names

Step = Callable[[DataFrame], DataFrame]

VERDICT = "is_valid"
TARGET = "target"
VALID, INVALID = "valid", "invalid"

# What happens to a row whose verdict is NULL (no rule FALSE, some undecided):
# "drop" sends it nowhere; "quarantine" sends it to the invalid table.
NULL_POLICIES = ("drop", "quarantine")


class Validator:
    """Pre-steps, rules, verdict, post-steps and routing for one batch."""

    def __init__(
        self,
        column_rules: Mapping[str, str | Column] | None = None,
        row_rules: Mapping[str, str | Column] | None = None,
        pre_steps: Iterable[Step] = (),
        post_steps: Iterable[Step] = (),
        null_verdict: str = "drop",
    ):
        if null_verdict not in NULL_POLICIES:
            raise ValueError(f"null_verdict must be one of {NULL_POLICIES}")
        self.column_rules = dict(column_rules or {})
        self.row_rules = dict(row_rules or {})
        self.pre_steps = list(pre_steps)
        self.post_steps = list(post_steps)
        self.null_verdict = null_verdict

    @property
    def rules(self) -> dict[str, str | Column]:
        """All rules by name; a row rule named like a column rule gets ``_row`` after its name."""
        found = dict(self.column_rules)
        for name, rule in self.row_rules.items():
            while name in found:
                name += "_row"
            found[name] = rule
        return found

    def prepare(self, df: DataFrame) -> DataFrame:
        for step in self.pre_steps:
            df = step(df)
        return df

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Add the verdict column, then run the post-verdict steps."""
        df = df.withColumn(VERDICT, R.verdict(self.rules))
        for step in self.post_steps:
            df = step(df)
        return df

    def target(self) -> Column:
        v = F.col(VERDICT)
        if self.null_verdict == "quarantine":
            return F.when(v, F.lit(VALID)).otherwise(F.lit(INVALID))
        return F.when(v, F.lit(VALID)).when(~v, F.lit(INVALID))

    def route(self, df: DataFrame, keep_unrouted: bool = False) -> DataFrame:
        """Prepare, evaluate and add ``target``; unrouted rows are dropped unless asked."""
        evaluated = self.evaluate(self.prepare(df)).withColumn(TARGET, self.target())
        if not keep_unrouted:
            evaluated = evaluated.where(F.col(TARGET).isNotNull())
        return evaluated.drop(VERDICT)

    def rule_columns(self, df: DataFrame, suffix: str = "_ok") -> DataFrame:
        """Prepare the batch and add one column per rule plus the verdict."""
        prepared = self.prepare(df)
        cols = {f"{name}{suffix}": R.as_column(rule) for name, rule in self.rules.items()}
        return prepared.withColumns(cols).withColumn("verdict", R.verdict(self.rules))


def report_validator(
    null_verdict: str = "drop",
    sanitize: bool = True,
    extra_pre_steps: Iterable[Step] = (),
    post_steps: Iterable[Step] = (),
) -> Validator:
    """The storm-report preset: sanitize names, clean address and city, six rules."""
    pre: list[Step] = [sanitize_column_names] if sanitize else []
    pre.append(normalize_text)
    pre.extend(extra_pre_steps)
    return Validator(
        column_rules=R.report_column_rules(),
        row_rules=R.report_row_rules(),
        pre_steps=pre,
        post_steps=post_steps,
        null_verdict=null_verdict,
    )
