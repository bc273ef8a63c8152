"""Tests for common-line removal and the sorted runs that store line counts. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from skyweave.llm import queries, queries_sql
from skyweave.llm.line_runs import LineRuns, Run
from skyweave.llm.lines import drop_common_lines, hash_lines, without_common_lines
from skyweave.sources import files
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    with_edge_case_rows,
)


def key_of(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(string.whitespace)
    )


def reference_remove_boilerplate(rows, min_documents):
    doc_freq = Counter(
        key
        for _, text in rows
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_freq[key_of(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_drop_common_lines_matches_reference_on_edge_cases_and_long_text(spark, capsys):
    rng = random.Random(3)
    lines = [f"Line {n} É" for n in range(150)] + [
        "line 1 É",
        "\t\vLINE 2 É \r",
        "line 3 é",
        "\xa0Line 4 É",
        "",
        " ",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(90)]
    long_text = "\n".join(f"menu\nown line {n}" for n in range(60_000))
    rows = with_edge_case_rows(
        [*texts, "MENU", "menu\n", "menu\nmenu", "once\n" * 50, long_text]
    )
    cleaned_df = drop_common_lines(
        documents(spark, rows).selectExpr("*", "'x' AS n_lines", "'x' AS dropped"), 4, 5
    )
    actual = cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sort_rows(actual) == sort_rows(reference_remove_boilerplate(rows, 4))
    assert cleaned_df.columns[5:] == [
        *CONFLICTING_COLUMN_NAMES,
        "dropped",
        "n_lines",
        "n_dropped",
    ]
    cleaned_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_runs_are_sorted_compact_by_level_and_survive_crashes_and_replays(
    spark, tmp_path, monkeypatch, capsys
):
    def make_batch(batch_id):
        return documents(
            spark,
            [(1, f"footer\nslow\nown {batch_id}"), (2, "footer"), (3, "footer")],
            partitions=1,
        )

    def open_store():
        return LineRuns(
            spark, str(tmp_path), min_documents=3, n_buckets=2, runs_per_level=2
        )

    def fail_on_compaction(session, source, target, rename=files.rename_new):
        if "level-1" in target:
            raise InterruptedError
        rename(session, source, target)

    open_store().add(hash_lines(make_batch(0)), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename_new", fail_on_compaction)
        open_store().add(hash_lines(make_batch(1)), 1)
    for batch_id in (1, 2, 0, 3, 4):
        open_store().add(hash_lines(make_batch(batch_id)), batch_id)

    store = open_store()
    assert store.runs() == [Run(2, 0, 3), Run(0, 4, 4)]
    buckets = [
        pq.read_table(path) for path in (tmp_path / Run(2, 0, 3).name).glob("*.parquet")
    ]
    assert len(buckets) == 2 and all(
        bucket == bucket.sort_by("high") for bucket in buckets
    )
    # The footer reached min_documents in the first batch, so the anti-join excluded it from all later runs.
    assert sorted(
        n for bucket in buckets for n in bucket["n_documents"].to_pylist()
    ) == [1, 1, 1, 1, 3, 4]
    assert sort_rows(
        without_common_lines(make_batch(9), store).select("text").collect()
    ) == [("",), ("",), ("own 9",)]

    store.uncommon_counts(hash_lines(make_batch(5))).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan.partition("LocalTableScan")[2]
    with pytest.raises(FileExistsError, match="settings"):
        LineRuns(spark, str(tmp_path), min_documents=3, n_buckets=4, runs_per_level=2)


def test_empty_table_and_empty_store_return_no_rows(spark, tmp_path):
    assert drop_common_lines(documents(spark, []), n_batches=2).isEmpty()
    assert LineRuns(spark, str(tmp_path), 1, 2).common().isEmpty()


def test_common_line_report_matches_reference_sql(spark, tiny_tables):
    report = queries.common_line_report(spark, tiny_tables).toArrow()
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{tiny_tables}/documents.parquet'")
        assert_same_rows(
            report, conn.sql(queries_sql.COMMON_LINE_REPORT).to_arrow_table()
        )
    assert any(report["n_dropped"].to_pylist())
