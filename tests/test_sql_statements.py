"""Queries that plain SQL can state, compared with that SQL run in DuckDB."""

from __future__ import annotations

import importlib.resources

import duckdb
import pytest

from crease.plans import from_files

CASES = {
    "latest_file_versions.sql": from_files.current_files,
    "match_ids_from_paths.sql": from_files.match_id_from_path,
}


def sql_text(name: str) -> str:
    return importlib.resources.files("crease.sources").joinpath(name).read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW match_files AS SELECT * FROM read_parquet('{root}/match_files.parquet')")
    expected = sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v for v in r) for r in con.execute(sql_text(name)).fetchall())
    got = sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in CASES[name](spark, root).collect())
    assert got == expected
