"""Normalise location names and aggregate rows that share a key as a result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from caseline.functions.names import (
    COUNTRY_RULES,
    PROVINCE_RULES,
    NameRule,
    RuleSet,
    truncate_name,
    winning_rule,
)
from caseline.model import COUNTS, GEOGRAPHY, LOCATION
from caseline.operators.columns import compute_once

# Placeholder values in name columns: "none" (case-insensitive), and the pseudo province under
# which some countries report their recoveries.
PLACEHOLDER_NAME = "none"
PSEUDO_PROVINCE = "Recovered"


def _existing_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    return [column for column in candidates if column in df.columns]


def nullify_placeholders(df: DataFrame) -> DataFrame:
    """Replace placeholder names with null, preserving the rows and their counts."""
    cleaned_columns = {}
    for column in _existing_columns(df, LOCATION):
        # Check the length first to skip lower() for almost every name.
        condition = f"""octet_length({column}) = {len(PLACEHOLDER_NAME)}
            AND lower({column}) = '{PLACEHOLDER_NAME}'"""
        if column == "province":
            condition += f" OR province = '{PSEUDO_PROVINCE}'"
        cleaned_columns[column] = expr(f"if({condition}, NULL, {column})")
    return df.withColumns(cleaned_columns)


def apply_rules(
    df: DataFrame,
    rules: Sequence[NameRule],
    rule_set: RuleSet,
    rule_column: str | None = None,
) -> DataFrame:
    """Apply a rule set to its target column; ``rule_column`` records the applied rule's number."""
    rule_field_sql = partial(
        winning_rule, rules, rule_set, rule_set.tested, "_lower_name"
    )
    updates = {
        rule_set.target: expr(
            f"coalesce({rule_field_sql('new_name')}, {rule_set.target})"
        )
    }
    if rule_column:
        updates[rule_column] = expr(f"bigint({rule_field_sql('rule_no')})")
    lowercased_df = df.withColumn("_lower_name", lower(rule_set.tested))
    return lowercased_df.withColumns(updates).drop("_lower_name")


def harmonize_names(df: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Normalise the country, province and, if present, district names.

    Placeholders are nullified first. Province rules may then override the country, after which
    country rules normalise it. Names are truncated last, but before any grouping, so that names
    which collide after truncation are aggregated into one row.
    """
    df = apply_rules(nullify_placeholders(df), rules, PROVINCE_RULES)
    df = apply_rules(df, rules, COUNTRY_RULES)
    return df.withColumns(
        {column: truncate_name(column) for column in _existing_columns(df, LOCATION)}
    )


def harmonize_workbook_countries(df: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Normalise workbook country names, which use underscores for spaces, to match the reports."""
    cleaned_df = df.withColumn("country", expr("replace(country, '_', ' ')"))
    return compute_once(
        apply_rules(cleaned_df, rules, COUNTRY_RULES), country="country"
    )


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Aggregate to one row per key, summing counts (null as 0) and taking the maximum of each code
    and coordinate independently. ``count_as`` names an optional source row count column.
    """
    aggregates = [
        f"max({column}) AS {column}" for column in _existing_columns(df, GEOGRAPHY)
    ]
    aggregates += [
        f"coalesce(sum({column}), 0) AS {column}"
        for column in _existing_columns(df, COUNTS)
    ]
    if count_as:
        aggregates.append(f"count(*) AS {count_as}")
    return df.groupBy(*key).agg(*map(expr, aggregates))
