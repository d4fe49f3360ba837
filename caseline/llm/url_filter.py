"""Allow or block pages by URL, applying a few explicit rules and then a blocklist of any size.

The blocklist is compiled into a Bloom filter cascade over all lookup keys of the input pages. The
cascade is exact for those pages and is evaluated as a projection, so hot hosts cannot cause skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from caseline.llm.bloom_cascade import BloomCascade
from caseline.llm.frames import let, unique_column_name, with_struct_fields
from caseline.session import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Maximum number of labels in a domain name.
_MAX_LABELS = 127


class UrlRule(NamedTuple):
    """Allow or block rule for a lower-case host and its subdomains, under the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``example.org/news/``."""
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_cascade_keys: int = 2_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns based on ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked if it is ``listed``, meaning the blocklist's ``key`` column contains its host, a parent
    domain or its host plus path. Blocklist lookups ignore the host's user info, port and trailing
    dot. Null and empty blocklist keys are skipped.

    Each cascade holds about ``max_cascade_keys`` keys, at most 16 MB for any corpus. A larger
    blocklist is hash-partitioned, and each partition requires a pass over the pages.
    """
    # Use a generator so Spark does not re-parse the URL for every reference to its fields.
    parsed_df = with_struct_fields(
        pages, explode(array(_parse_url(coalesce("url", lit("")))))
    )
    flagged_df = _with_blocklist_flag(
        parsed_df, blocklist.select("key").filter("key <> ''"), max_cascade_keys
    )

    host, path = col("host"), col("path")
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    verdict = verdict.when(col("listed"), BLOCK).otherwise(ALLOW)
    return flagged_df.withColumns({"rule": rule_name, "verdict": verdict})


def _parse_url(url: Column) -> Column:
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    return struct(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def _blocklist_keys(host: Column, path: Column) -> Column:
    """Return a page's blocklist lookup keys: its host, parent domains and host plus path."""

    def build_keys(hostname: Column) -> Column:
        num_labels = least(size(split(hostname, r"\.")), lit(_MAX_LABELS))
        domains = transform(
            sequence(lit(1), num_labels),
            lambda count: call_function("substring_index", hostname, lit("."), -count),
        )
        return array_append(domains, concat(hostname, path))

    return let(
        regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", ""), build_keys
    )


def _with_blocklist_flag(
    parsed_df: DataFrame, blocklist: DataFrame, max_keys: int
) -> DataFrame:
    keys = _blocklist_keys(col("host"), col("path"))
    flag_column = unique_column_name(parsed_df, "so_far")
    all_keys_df = parsed_df.select(explode(keys).alias("key"))
    num_partitions = blocklist.count() // max_keys + 1
    flagged_df = parsed_df.withColumn(flag_column, lit(False))
    for partition_id in range(num_partitions):
        if partition_id:
            flagged_df = materialize(flagged_df, "blocklist-pass")
        partition_df = blocklist.filter(
            pmod(xxhash64("key"), lit(num_partitions)) == partition_id
        )
        cascade = BloomCascade.of(partition_df, all_keys_df)
        flagged_df = flagged_df.withColumn(
            flag_column, col(flag_column) | exists(keys, cascade.contains)
        )
    return flagged_df.withColumn("listed", col(flag_column)).drop(flag_column)
