"""Link each district's records across the daily report schema change that added a district column.

Early reports stored the district in the province column, as "<district>, <province>".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from caseline.functions.names import truncate_name
from caseline.model import COUNTS, LOCATION, STORED_REPORTS
from caseline.operators.gates import normalize_merge_keys
from caseline.session import materialize
from caseline.sinks.warehouse import Warehouse


def link_districts(stored_reports: DataFrame, target: Warehouse) -> DataFrame:
    """Write and return ``linked_reports``: one row per location and day, with ``moved_rows``.

    A row whose province matches a location's legacy name is remapped to that location. Legacy names
    that match several locations in a country are skipped and listed in ``ambiguous_district_names``.
    """
    normalized = normalize_merge_keys(
        stored_reports.filter("country IS NOT NULL"), STORED_REPORTS
    )
    legacy_name = truncate_name(concat("district", lit(", "), "province")).alias(
        "old_name"
    )
    name_lookup = (
        normalized.select(*LOCATION)
        .dropna()
        .distinct()
        .groupBy("country", legacy_name)
        .agg(
            expr("count(*) AS locations"),
            expr("min(struct(province, district)) AS home"),
        )
    )
    name_lookup = materialize(name_lookup, "old-district-names")
    target.rebuild(
        "ambiguous_district_names", name_lookup.filter("locations > 1").drop("home")
    )

    # Pre-aggregate to one row per name and day so duplicate keys cannot skew the join.
    sum_exprs = [F.sum(column).alias(column) for column in COUNTS]
    daily = normalized.groupBy(*STORED_REPORTS.key).agg(
        *sum_exprs, expr("count(*) AS copies")
    )
    remapped = (
        daily.filter("district IS NULL")
        .withColumn("old_name", col("province"))
        .join(name_lookup.filter("locations = 1"), ["country", "old_name"], "left")
        .selectExpr(
            "country",
            "coalesce(home.province, province) AS province",
            "home.district",
            "obs_date",
            *COUNTS,
            "if(home IS NULL, 0, copies) AS moved_rows",
        )
    )
    unchanged = daily.filter("district IS NOT NULL").selectExpr(
        "* EXCEPT (copies)", "0 AS moved_rows"
    )
    linked = (
        remapped.unionByName(unchanged)
        .groupBy(*STORED_REPORTS.key)
        .agg(*sum_exprs, F.sum("moved_rows").alias("moved_rows"))
    )
    return target.rebuild("linked_reports", linked)
