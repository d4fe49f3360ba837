"""Tests for upserts, pre-write data quality checks and the target table."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from caseline import files
from caseline.model import TableSpec, partition_by_date, partition_by_hash
from caseline.operators.gates import DataQualityError
from caseline.operators.merge import upsert
from caseline.plans.loads import load_batch
from caseline.sinks.table import IncompleteWriteError
from caseline.sinks.warehouse import Warehouse
from tests.support.builders import make_df, write_table
from tests.support.compare import assert_same_rows, get_file_mtimes, collect_rows

MARCH = date(2020, 3, 2)
APRIL = date(2020, 4, 6)
MAY = date(2020, 5, 4)
SPEC = TableSpec(
    "figures",
    "country string, province string, obs_date date, lat double, infections bigint",
    key=("country", "province", "obs_date"),
    optional_key=("province",),
)


def make_counts_df(spark, rows):
    return make_df(spark, SPEC.schema, rows)


@pytest.mark.parametrize(
    ("insert_only", "latitudes"),
    [
        ((), [2.0, 2.0, 2.0, None, 2.0, 1.0, 3.0]),
        (("lat",), [1.0, 1.0, 5.0, 1.0, None, 1.0, 3.0]),
    ],
)
def test_upsert_updates_all_matched_rows_and_inserts_unmatched(
    spark, insert_only, latitudes
):
    def make_italy_rows(*rows):
        return [("Italy", province, MARCH, *values) for province, *values in rows]

    null_key_rows = [(None, None, MARCH, None, 1)] * 2
    stored = make_italy_rows(
        ("A", 1.0, 10), (None, 1.0, 10), ("", 5.0, 9), ("B", 1.0, 10)
    )
    stored += make_italy_rows(("C", None, 10), ("D", 1.0, 10)) + null_key_rows
    batch = make_italy_rows(
        ("A", 2.0, 8), ("", 2.0, 12), ("B", None, None), ("C", 2.0, 11), ("E", 3.0, 3)
    )
    spec = replace(SPEC, insert_only=insert_only)

    merged_df = upsert(
        make_counts_df(spark, stored), make_counts_df(spark, batch), spec
    )

    provinces = ["A", None, "", "B", "C", "D", "E"]
    infections = [8, 12, 12, None, 11, 10, 3]
    expected = make_italy_rows(*zip(provinces, latitudes, infections)) + null_key_rows
    assert_same_rows(collect_rows(merged_df), expected)
    assert_same_rows(
        collect_rows(upsert(merged_df, make_counts_df(spark, batch), spec)), expected
    )


@pytest.mark.parametrize(
    "batch",
    [
        [("Italy", "A", MARCH, None, 1)] * 2,
        [("Italy", None, MARCH, None, 1), ("Italy", "", MARCH, None, 2)],
        [(None, "A", MARCH, None, 1)],
    ],
    ids=["repeated row", "null beside empty name", "no country"],
)
def test_invalid_batch_fails_load_before_any_write(spark, warehouse, batch):
    batch_df = make_counts_df(spark, batch)
    with pytest.raises(DataQualityError, match="figures"):
        load_batch(warehouse, SPEC, batch_df, "1", {"refused": batch_df})
    assert not Path(warehouse.folder).exists()


def test_load_rewrites_only_affected_partitions_and_overwrites_staging(
    spark, warehouse, tmp_path
):
    write_table(tmp_path, SPEC, [("Italy", None, MARCH, None, 1)])
    load_batch(
        warehouse,
        SPEC,
        make_counts_df(spark, [("Italy", None, APRIL, None, 2)]),
        "1",
        {},
    )
    table = warehouse.table(SPEC)
    march_mtimes = get_file_mtimes(f"{table.folder}/week={MARCH}")

    batch = [("Italy", None, APRIL, None, 3), ("Italy", None, MAY, None, 4)]
    merged_df = load_batch(warehouse, SPEC, make_counts_df(spark, batch), "2", {})

    assert_same_rows(collect_rows(merged_df), [("Italy", None, MARCH, None, 1), *batch])
    assert (
        march_mtimes and get_file_mtimes(f"{table.folder}/week={MARCH}") == march_mtimes
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{table.work_folder}/staging")), batch
    )


def test_unchanged_rows_do_not_trigger_partition_rewrite(spark, warehouse, tmp_path):
    unchanged_row = ("Italy", None, MARCH, None, 1)
    conflicting_row = ("Italy", None, APRIL, None, 2)
    write_table(
        tmp_path,
        SPEC,
        [unchanged_row, unchanged_row, conflicting_row, ("Italy", "", APRIL, 9.0, 2)],
    )
    load_batch(warehouse, SPEC, make_counts_df(spark, []), "1", {})
    folder = warehouse.table(SPEC).folder
    march_mtimes = get_file_mtimes(f"{folder}/week={MARCH}")

    merged_df = load_batch(
        warehouse,
        SPEC,
        make_counts_df(spark, [unchanged_row, conflicting_row]),
        "2",
        {},
    )
    assert_same_rows(
        collect_rows(merged_df),
        [unchanged_row, unchanged_row, conflicting_row, ("Italy", "", APRIL, None, 2)],
    )
    assert march_mtimes and get_file_mtimes(f"{folder}/week={MARCH}") == march_mtimes

    mtimes_before_rerun = get_file_mtimes(folder)
    load_batch(
        warehouse,
        SPEC,
        make_counts_df(spark, [unchanged_row, conflicting_row]),
        "3",
        {},
    )
    assert get_file_mtimes(folder) == mtimes_before_rerun


@pytest.mark.parametrize("first_write", [True, False])
@pytest.mark.parametrize(
    "stop_at", [f"old/week={APRIL}", f"figures.parquet/week={APRIL}"]
)
def test_interrupted_partition_replacement_loses_no_rows(
    spark, warehouse, tmp_path, monkeypatch, first_write, stop_at
):
    unaffected_rows = [("Spain", None, day, None, 1) for day in (MARCH, APRIL)]
    updated_rows = [("Italy", None, day, None, 2) for day in (MARCH, APRIL)]
    write_table(tmp_path, SPEC, [*unaffected_rows, ("Italy", None, MARCH, None, 1)])
    table = warehouse.table(SPEC)
    original_move = files.move
    if not first_write:
        table.upsert(make_counts_df(spark, []))

    def failing_move(session, source, destination):
        if destination.endswith(f"{APRIL}" if first_write else stop_at):
            raise InterruptedError
        original_move(session, source, destination)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        table.upsert(make_counts_df(spark, updated_rows))
    with pytest.raises(IncompleteWriteError):
        table.read()

    unrelated_row = ("Italy", None, MAY, None, 3)
    table.upsert(make_counts_df(spark, [unrelated_row]))
    assert_same_rows(
        collect_rows(table.read()), [*unaffected_rows, *updated_rows, unrelated_row]
    )


def test_table_restored_without_work_folder_keeps_existing_rows(
    spark, warehouse, tmp_path
):
    existing_row = ("Chad", None, MARCH, None, 1)
    new_row = ("Italy", None, MARCH, None, 2)
    load_batch(warehouse, SPEC, make_counts_df(spark, [existing_row]), "1", {})
    shutil.copytree(warehouse.path("tables"), tmp_path / "restored/tables")
    restored_warehouse = Warehouse(spark, str(tmp_path / "restored"))

    assert collect_rows(restored_warehouse.table(SPEC).read()) == [existing_row]
    merged_df = load_batch(
        restored_warehouse, SPEC, make_counts_df(spark, [new_row]), "2", {}
    )
    assert_same_rows(collect_rows(merged_df), [existing_row, new_row])
    with pytest.raises(ValueError, match="not laid out"):
        restored_warehouse.table(
            replace(SPEC, partitioning=partition_by_date("obs_date"))
        ).upsert(merged_df)


def test_table_keeps_initial_bucket_count(spark, warehouse):
    spec = replace(SPEC, partitioning=partition_by_hash("country"))
    for num_buckets in (3, 5):
        table = replace(warehouse, buckets=num_buckets).table(spec)
        rows = [(f"Land {i}", None, MARCH, None, num_buckets) for i in range(30)]
        table.upsert(make_counts_df(spark, rows))
        assert_same_rows(collect_rows(table.read()), rows)
        assert len(list(Path(table.folder).glob("bucket=*"))) == 3


def test_empty_batch_creates_empty_table_and_preserves_existing_rows(spark, warehouse):
    row = ("Italy", None, MARCH, None, 1)
    assert (
        collect_rows(load_batch(warehouse, SPEC, make_counts_df(spark, []), "1", {}))
        == []
    )
    assert collect_rows(
        load_batch(warehouse, SPEC, make_counts_df(spark, [row]), "2", {})
    ) == [row]
    assert collect_rows(
        load_batch(warehouse, SPEC, make_counts_df(spark, []), "3", {})
    ) == [row]
