"""Validation, keyed merges and streaming jobs: results, restarts and reruns."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows
from fleetlens.operators.upsert import current, merge_stream, write_batch
from fleetlens.plans import curation
from fleetlens.schemas import TABLES
from fleetlens.sources.logbook import read_logbook, table_stream
from fleetlens.streaming import jobs


def split_into_files(src: str, table: str, dst: str, parts: int, take: slice = slice(None)) -> list[str]:
    """Write consecutive slices of a table as ``dst/<table>-NNN.parquet``."""
    data = pq.read_table(f"{src}/{table}.parquet")
    size = -(-data.num_rows // parts)
    names = []
    for i in range(parts)[take]:
        name = f"{dst}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), name)
        names.append(name)
    return names


def static_copy(src: str, dst: str, skip: tuple[str, ...]) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in TABLES:
        if name not in skip:
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")


@pytest.mark.parametrize("job,sql", [
    (curation.catch_lines_validate, curation.CATCH_LINES_VALIDATE_SQL),
    (curation.landing_lines_validate, curation.LANDING_LINES_VALIDATE_SQL),
    (curation.trip_validate, curation.TRIP_VALIDATE_SQL),
])
def test_validation_verdicts_and_tables(spark, odd, tmp_path, job, sql):
    out = str(tmp_path / "checked")
    got = job(read_logbook(spark, odd), out).collect()
    assert_same_rows([(*r[:-1], tuple(r[-1])) for r in got], [(*r[:-1], tuple(r[-1])) for r in duck_rows(odd, sql)])
    curated = spark.read.parquet(f"{out}/curated")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    valid = sum(1 for r in got if r.is_valid)
    assert curated.count() == valid and quarantine.count() == len(got) - valid
    assert quarantine.where("size(reasons) = 0").count() == 0


def test_catch_upsert_resumes_and_reruns_without_change(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    split_into_files(odd, "fish_catch", src, 4, slice(0, 2))
    out = str(tmp_path / "merge")
    curation.upsert_table(spark, src, "fish_catch", out)
    # the job stops here; the remaining files arrive and it resumes
    split_into_files(odd, "fish_catch", src, 4, slice(2, 4))
    merged = curation.upsert_table(spark, src, "fish_catch", out)
    expected = duck_rows(odd, curation.CATCH_LINES_UPSERT_SQL)
    assert_same_rows(merged.collect(), expected)
    # a full rerun from a fresh checkpoint into the same target changes nothing
    again = merge_stream(table_stream(spark, src, "fish_catch", 2), ["ID"], f"{out}/target", str(tmp_path / "fresh"))
    assert_same_rows(again.collect(), expected)


def test_a_later_delivery_by_a_new_stream_changes_only_its_keys(spark, odd, tmp_path):
    lines = pq.read_table(f"{odd}/fish_catch.parquet")
    lines = lines.filter(pc.is_in(lines["ID"], pc.unique(lines["ID"])[:5])).to_pandas().drop_duplicates("ID")
    first, later = lines.iloc[:4], lines.iloc[[2, 4]].assign(Weight=Decimal("77.000"))
    schema = pq.read_schema(f"{odd}/fish_catch.parquet")
    target = str(tmp_path / "target")
    for number, rows in enumerate((first.iloc[:2], first.iloc[2:], later)):
        folder = tmp_path / f"delivery{number}"
        folder.mkdir()
        pq.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False), folder / "fish_catch.parquet")
        files = table_stream(spark, str(folder), "fish_catch")
        merged = merge_stream(files, ["ID"], target, str(tmp_path / f"stream{number}"), compact_after=1)
    got = {r.ID: r.Weight for r in merged.collect()}
    expected = dict(zip(lines["ID"], lines["Weight"])) | dict.fromkeys(later["ID"], Decimal("77.000"))
    assert got == expected
    # the same delivery written again, as after a failure, replaces itself
    batch = merged.limit(2).withColumn("Weight", F.lit(1).cast("decimal(18,3)"))
    for _ in range(2):
        write_batch(batch, target, ["ID"], "retried-0")
    after = current(spark, target, ["ID"], merged.schema)
    assert after.count() == 5 and after.where("Weight = 1").count() == 2


@pytest.mark.parametrize("table", ["trip", "unloading_data"])
def test_other_upserts(spark, odd, tmp_path, table):
    src = str(tmp_path / "src")
    os.makedirs(src)
    split_into_files(odd, table, src, 3)
    merged = curation.upsert_table(spark, src, table, str(tmp_path / "merge"))
    sql = curation.TRIP_UPSERT_SQL if table == "trip" else curation.LANDING_LINES_UPSERT_SQL
    assert_same_rows(merged.collect(), duck_rows(odd, sql))


def test_table_load_copies_every_row(spark, odd, tmp_path):
    got = curation.logbook_table_load(spark, str(tmp_path / "loaded"), path=odd).collect()
    assert_same_rows(got, duck_rows(odd, curation.LOGBOOK_TABLE_LOAD_SQL))
    assert spark.read.parquet(str(tmp_path / "loaded" / "fish_catch")).schema == read_logbook(spark, odd).fish_catch.schema


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_stream_totals_survive_a_stop(spark, odd, tmp_path, files_per_batch):
    src = str(tmp_path / "src")
    os.makedirs(src)
    out = str(tmp_path / "totals")
    split_into_files(odd, "fish_catch", src, 6, slice(0, 3))
    jobs.catch_stream_totals(spark, src, out, files_per_batch)
    split_into_files(odd, "fish_catch", src, 6, slice(3, 6))
    got = jobs.catch_stream_totals(spark, src, out, files_per_batch).collect()
    assert_same_rows(got, duck_rows(odd, jobs.CATCH_STREAM_TOTALS_SQL))


def test_stream_species_daily_and_port_totals(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    static_copy(odd, src, ("fish_catch", "unloading_data"))
    split_into_files(odd, "fish_catch", src, 4)
    split_into_files(odd, "unloading_data", src, 4)
    daily = jobs.catch_stream_species_daily(spark, src, str(tmp_path / "daily"), 1).collect()
    assert_same_rows(daily, duck_rows(odd, jobs.CATCH_STREAM_SPECIES_DAILY_SQL))
    ports = jobs.landing_stream_port_totals(spark, src, str(tmp_path / "ports"), files_per_batch=2).collect()
    assert_same_rows(ports, duck_rows(odd, jobs.LANDING_STREAM_PORT_TOTALS_SQL))
