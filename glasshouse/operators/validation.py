"""Type and length validation of string columns, in a single scan with no shuffle.

A fast row-level pre-check passes the typical, valid row; only the remaining rows are validated cell by cell.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import strip_float_suffix
from glasshouse.functions.text import string_array
from glasshouse.layouts import FieldFormat
from glasshouse.operators.shapes import with_computed


@dataclass(frozen=True)
class FormatRules:
    """Type and length rules for a table's columns.

    Null and '' pass every rule, and formats for columns missing from the table are skipped. Messages
    identify a row by the column named in `row_label`. With `drops_float_suffix`, the '.0' that spreadsheets
    append to numbers is stripped before validation. `only_where` maps a column to a SQL predicate that
    selects the rows in which it is validated.
    """

    formats: Mapping[str, FieldFormat]
    row_label: str
    drops_float_suffix: bool = False
    only_where: Mapping[str, str] = field(default_factory=dict)

    def with_findings(self, df: DataFrame) -> DataFrame:
        """Add a `findings` array with the field, rule ('length' or 'type'), value and message of each violation."""
        invalid_cells = F.filter(
            self._cells(df),
            lambda cell: self._is_too_long(cell) | self._is_wrong_type(cell),
        )
        findings = F.flatten(F.transform(invalid_cells, self._findings_of))
        return df.withColumn(
            "findings", F.when(self._is_doubtful(df), findings).otherwise(F.array())
        )

    def findings(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per finding, with `keep_columns` as the leading columns."""
        # If pushed down as a plain filter, a predicate on this many computed columns takes exponential time to plan.
        flagged_df = with_computed(df, _doubtful=self._is_doubtful(df)).filter(
            "_doubtful"
        )
        return explode_findings(self.with_findings(flagged_df), *keep_columns)

    def _findings_of(self, cell: Column) -> Column:
        value = self._value(cell)

        def format_finding(rule: str, template: str, *args: Column) -> Column:
            message = F.format_string(
                f"%s[row %s]: {template}", cell["field"], self.row_label, *args
            )
            return build_finding(cell["field"], rule, value, message)

        too_long = format_finding(
            "length", "length %s > %s", F.length(value), cell["max_length"]
        )
        wrong_type = format_finding("type", "invalid (%s): '%s'", cell["kind"], value)
        return F.array_compact(
            F.array(
                F.when(self._is_too_long(cell), too_long),
                F.when(self._is_wrong_type(cell), wrong_type),
            )
        )

    def _texts(self, df: DataFrame) -> dict[str, str]:
        """Return the SQL expression for each validated column, keyed by column name."""
        names = (name for name in df.columns if name in self.formats)
        return {
            name: f"if({self.only_where.get(name, 'true')}, `{name}`, NULL)"
            for name in names
        }

    def _is_doubtful(self, df: DataFrame) -> Column:
        """Flag rows in which a cell exceeds its length in bytes or has characters outside its type's ASCII range."""
        exprs = self._texts(df)
        conditions = [
            f"octet_length({expr}) > {self.formats[name].max_length}"
            for name, expr in exprs.items()
        ]
        for kind, char_class in (("N", "0-9"), ("A", "A-Za-z")):
            concat_args = "".join(
                f", {expr}"
                for name, expr in exprs.items()
                if self.formats[name].kind == kind
            )
            conditions.append(
                rf"concat_ws(''{concat_args}) NOT RLIKE r'\A[{char_class}]*+\z'"
            )
        return F.expr(" OR ".join(conditions))

    def _cells(self, df: DataFrame) -> Column:
        exprs = self._texts(df)
        return F.arrays_zip(
            F.expr(f"array({', '.join(exprs.values())}) AS text"),
            string_array(exprs).alias("field"),
            string_array(self.formats[name].kind for name in exprs).alias("kind"),
            F.lit([self.formats[name].max_length for name in exprs]).alias(
                "max_length"
            ),
        )

    def _value(self, cell: Column) -> Column:
        return (
            strip_float_suffix(cell["text"])
            if self.drops_float_suffix
            else cell["text"]
        )

    def _is_too_long(self, cell: Column) -> Column:
        max_length = cell["max_length"]
        return (F.octet_length(cell["text"]) > max_length) & (
            F.length(self._value(cell)) > max_length
        )

    def _is_wrong_type(self, cell: Column) -> Column:
        kind, value = cell["kind"], self._value(cell)
        return ((kind == "N") & value.rlike(r"\P{Nd}")) | (
            (kind == "A") & value.rlike("[^A-Za-z]")
        )


def build_finding(
    field_name: Column, rule: str, value: Column, message: Column
) -> Column:
    return F.struct(
        field_name.alias("field"),
        F.lit(rule).alias("rule"),
        value.alias("value"),
        message.alias("message"),
    )


def count_findings(*rules: str) -> Column:
    """Count a row's `findings` for the given rules, or for all rules if none are given."""
    excluded = (
        reduce(F.array_remove, rules, F.col("findings.rule")) if rules else F.array()
    )
    return F.size("findings") - F.size(excluded)


def explode_findings(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `findings` into one row per finding, with `keep_columns` as the leading columns."""
    # With a non-outer `inline`, Catalyst would infer a filter that computes the findings a second time.
    return df.select(*keep_columns, F.inline_outer("findings")).filter(
        F.isnotnull("rule")
    )
