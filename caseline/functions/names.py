"""Location name normalization rules, compiled into a single flat CASE expression."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring

from caseline.functions.literals import literal

# Stored names are truncated to this length to fit a 100-character database column.
NAME_LENGTH = 99


class NameRule(NamedTuple):
    """A rule that sets the target column to ``new_name`` when a name matches ``match_text``."""

    rule_no: int
    rule_set: str
    match_mode: str
    match_text: str
    new_name: str

    def matches(self, name: str, lower_name: str) -> str:
        """Build the SQL predicate that matches a name against this rule. Nulls never match."""
        match_literal = literal(self.match_text)
        if self.match_mode == "equals":
            return f"{name} = {match_literal}"
        if self.match_mode == "contains":
            return f"contains({name}, {match_literal})"
        if self.match_mode == "contains_any_case":
            return f"contains({lower_name}, lower({match_literal}))"
        raise ValueError(
            f"Name rule {self.rule_no} has the unknown mode {self.match_mode!r}."
        )


class RuleSet(NamedTuple):
    """The source column, target column and match precedence for a set of rules."""

    name: str
    tested: str
    target: str
    last_match_wins: bool = False


PROVINCE_RULES = RuleSet(
    "province", tested="province", target="country", last_match_wins=True
)
COUNTRY_RULES = RuleSet("country", tested="country", target="country")
STATE_RULES = RuleSet("state", tested="federal_state", target="federal_state")

# Standard rules as (set, mode, text, new name): country overrides by province, country spelling
# variants, and English names for German states. The substring rules intentionally merge the two
# Congos, and Dominica with the Dominican Republic, for consistency with the historical data.
_STANDARD_RULES = (
    ("province", "contains", "Hong Kong", "China"),
    ("province", "contains", "Macau", "China"),
    ("province", "contains", "Taiwan", "Taiwan"),
    ("province", "contains", "Grand Princess", "Cruise Ship"),
    ("province", "contains", "Diamond Princess", "Cruise Ship"),
    ("country", "contains_any_case", "Gambia", "Gambia"),
    ("country", "contains_any_case", "Congo", "Congo"),
    ("country", "contains_any_case", "China", "China"),
    ("country", "contains_any_case", "Czech", "Czechia"),
    ("country", "contains_any_case", "Dominica", "Dominican Republic"),
    ("country", "equals", "UK", "United Kingdom"),
    ("country", "contains_any_case", "Bahamas", "Bahamas"),
    ("country", "equals", "US", "United States"),
    ("country", "contains_any_case", "Korea, South", "South Korea"),
    ("country", "contains_any_case", "Taiwan", "Taiwan"),
    ("country", "contains_any_case", "Iran", "Iran"),
    ("country", "contains_any_case", "Viet nam", "Vietnam"),
    ("country", "contains_any_case", "Russia", "Russia"),
    ("country", "contains_any_case", "Republic of Korea", "South Korea"),
    ("country", "contains_any_case", "Diamond Princess", "Cruise Ship"),
    ("country", "contains_any_case", "Grand Princess", "Cruise Ship"),
    ("state", "equals", "Bayern", "Bavaria"),
    ("state", "equals", "Hessen", "Hesse"),
    ("state", "equals", "Niedersachsen", "Lower Saxony"),
    ("state", "equals", "Mecklenburg-Vorpommern", "Mecklenburg-Western Pomerania"),
    ("state", "equals", "Nordrhein-Westfalen", "North Rhine-Westphalia"),
    ("state", "equals", "Rheinland-Pfalz", "Rhineland-Palatinate"),
    ("state", "equals", "Sachsen", "Saxony"),
    ("state", "equals", "Sachsen-Anhalt", "Saxony-Anhalt"),
    ("state", "equals", "Thüringen", "Thuringia"),
)
STANDARD_RULES = tuple(
    NameRule(rule_no, *rule) for rule_no, rule in enumerate(_STANDARD_RULES, start=1)
)


def winning_rule(
    rules: Iterable[NameRule], rule_set: RuleSet, name: str, lower_name: str, field: str
) -> str:
    """Build SQL for ``field`` of the set's highest-precedence rule matching ``name``, or null."""
    rules_in_set = (rule for rule in rules if rule.rule_set == rule_set.name)
    branches = [
        f"WHEN {rule.matches(name, lower_name)} THEN {literal(getattr(rule, field))}"
        for rule in sorted(rules_in_set, reverse=rule_set.last_match_wins)
    ]
    return f"CASE {' '.join(branches)} END" if branches else "NULL"


def truncate_name(name: Column | str) -> Column:
    """Truncate a name to its stored length of 99 code points."""
    return substring(name, 1, NAME_LENGTH)


def blank_as_null(name: Column | str) -> Column:
    """Convert an empty name to null. The stored tables use both for a missing name."""
    return nullif(name, lit(""))
