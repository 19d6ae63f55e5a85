"""Physical plan checks: the jobs stay on the JVM, avoid pairwise joins and
keep the partial steps that make them scale."""

from __future__ import annotations

import pytest

from crease.plans import from_files

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_matches", "flatten_deliveries", "top_batters", "top_batters_trend", "best_economy", "margin_density",
     "margin_histogram", "match_correlations", "extract_links", "pending_archives", "quarantine_documents"],
)
def test_no_python_and_no_pairwise_join(spark, data_dir, name):
    df = getattr(from_files, name)(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in PAIRWISE), text


def test_latest_version_limits_rows_before_the_shuffle(spark, data_dir):
    text = plan(from_files.current_files(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ball_reports_combine_per_match_before_joining(spark, data_dir):
    text = optimized(from_files.top_batters(spark, f"{data_dir}/sf0.001"))
    join_at = text.index("Join Inner")
    assert "Aggregate [match_id" in text[join_at:]


def test_ball_reports_read_only_the_columns_they_use(spark, data_dir):
    text = plan(from_files.top_batters(spark, f"{data_dir}/sf0.001"))
    schemas = [line[line.index("ReadSchema"):] for line in text.splitlines() if "ReadSchema" in line]
    assert any(s.startswith("ReadSchema: struct<match_id:string,batter:string,runs_batter:int>") for s in schemas)


def test_match_rows_read_only_the_header(spark, data_dir):
    from crease.operators import flatten

    docs = from_files.documents(spark, f"{data_dir}/sf0.001")
    text = plan(flatten.flatten_matches(docs))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "info" in scan and "innings" not in scan


@pytest.mark.parametrize("name", ["margin_histogram", "margin_density", "overs_histogram", "overs_density"])
def test_chart_statistics_read_only_the_counted_values(spark, data_dir, name):
    read = getattr(from_files, name)(spark, f"{data_dir}/sf0.001").inputFiles()
    assert read and all("/values-" in file for file in read)


def test_numbering_sorts_only_keys_of_unnumbered_matches(spark, data_dir, monkeypatch):
    from crease.operators import clean

    ranked = []
    number = clean.number_within_groups
    monkeypatch.setattr(clean, "number_within_groups", lambda df, *args, **options: ranked.append(df) or number(df, *args, **options))
    kept = clean.filled_rows(from_files.routed(spark, f"{data_dir}/sf0.01"))
    clean.fill_numbers(kept)
    assert set(ranked[0].columns) == {"_row", "format", "season", "event_name", "match_id", "path"}
    assert 0 < ranked[0].count() == kept.where("number is null").count() < kept.count()


def test_archive_expansion_is_the_python_step(spark, data_dir):
    assert "MapInPandas" in plan(from_files.unzip_archives(spark, f"{data_dir}/sf0.001"))
