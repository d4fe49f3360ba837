"""Audits of how harmonisation rules and truncation affect location names in the feeds."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, inline

from caseline.functions.cells import as_text
from caseline.functions.names import (
    COUNTRY_RULES,
    NAME_LENGTH,
    PROVINCE_RULES,
    NameRule,
    truncate_name,
)
from caseline.model import LOCATION
from caseline.operators.harmonize import (
    apply_rules,
    nullify_placeholders,
    harmonize_names,
    harmonize_workbook_countries,
)
from caseline.operators.matching import match_within_one_edit
from caseline.operators.reports import NAME_CELLS


def _spellings(lines: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Count lines per distinct combination of raw names, so rules run once per combination."""
    line_counts = lines.groupBy(*name_cols).agg(count("*").alias("line_count"))
    name_exprs = (
        f"{as_text(column)} AS {alias}" for alias, column in zip(LOCATION, name_cols)
    )
    return line_counts.selectExpr("*", *name_exprs)


def build_name_mapping(lines: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Map every raw spelling of a location to its harmonised names."""
    harmonized = harmonize_names(_spellings(lines, NAME_CELLS), rules)
    return harmonized.select(*NAME_CELLS, *LOCATION, "line_count")


def count_rule_matches(lines: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Count matched lines, changed lines and distinct spellings per province and country rule.

    Within each rule set, a line counts only towards the rule that takes precedence.
    """
    rule_sets = (PROVINCE_RULES, COUNTRY_RULES)
    df = nullify_placeholders(_spellings(lines, NAME_CELLS[:2]))
    for rule_set in rule_sets:
        rule_input = df.withColumns(
            {"tested": col(rule_set.tested), "before": col("country")}
        )
        match_info = expr(
            "struct(rule_no, tested, before IS DISTINCT FROM country AS changed)"
        )
        df = apply_rules(rule_input, rules, rule_set, "rule_no")
        df = df.withColumn(f"{rule_set.name}_hit", match_info)
    matches = df.select(
        "line_count", inline(array(*(f"{s.name}_hit" for s in rule_sets)))
    )
    match_counts = (
        matches.filter("rule_no IS NOT NULL")
        .groupBy("rule_no")
        .agg(
            expr("sum(line_count) AS won_lines"),
            expr("sum(if(changed, line_count, 0)) AS changed_lines"),
            expr("count(DISTINCT tested) AS spellings"),
        )
    )
    audited_rules = [
        rule for rule in rules if rule.rule_set in {s.name for s in rule_sets}
    ]
    rule_table = pa.table(
        {
            "rule_no": pa.array([rule.rule_no for rule in audited_rules], pa.int64()),
            "rule_set": pa.array(
                [rule.rule_set for rule in audited_rules], pa.string()
            ),
        }
    )
    return (
        lines.sparkSession.createDataFrame(rule_table)
        .join(match_counts, "rule_no", "left")
        .fillna(0)
    )


def find_truncation_collisions(lines: DataFrame) -> DataFrame:
    """Find names truncated by the length limit; ``spellings > 1`` indicates a collision."""
    long_names = (
        lines.unpivot([], list(NAME_CELLS), "column_name", "name")
        .filter(f"length(name) >= {NAME_LENGTH}")
        .groupBy("column_name", truncate_name("name").alias("cut_name"))
        .agg(
            expr("count(DISTINCT name) AS spellings"),
            expr("max(length(name)) AS max_length"),
            expr("count(*) AS line_count"),
        )
    )
    return long_names.filter(f"max_length > {NAME_LENGTH}")


def find_unmatched_countries(
    totals: DataFrame, stored_reports: DataFrame, rules: Sequence[NameRule]
) -> DataFrame:
    """Find workbook countries missing from the reports and suggest any match at edit distance 1."""
    raw_names = (
        totals.select("country").distinct().withColumn("written", col("country"))
    )
    cleaned = harmonize_workbook_countries(raw_names, rules).withColumnRenamed(
        "country", "name"
    )
    known_names = (
        stored_reports.selectExpr("country AS name")
        .filter("name IS NOT NULL")
        .distinct()
    )
    unmatched = cleaned.join(known_names, "name", "left_anti")
    suggestions = match_within_one_edit(
        unmatched.select("name").distinct(), known_names
    )
    return unmatched.join(suggestions, "name", "left").selectExpr(
        "written AS country", "name AS cleaned_name", "suggestion", "distance"
    )
