"""Match reports against their SQL, from the table and from plain files delivered twice."""

import duckdb

from fieldflow.plans import match_reports
from fieldflow.sources.keyed import KeyedTable
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_scans import _folders


def test_matches_sql(spark):
    for folder in _folders():
        assert_same_rows(match_reports.match_report_from_text(spark, folder).collect(),
                         duckdb_rows(folder, match_reports.MATCH_REPORT_SQL))


def test_files_delivered_again(spark, sf0001, scratch):
    lines = duckdb.sql(f"select path, line from '{sf0001}/league_lines.parquet' order by path, line_no").fetchall()
    paths = sorted({path for path, _ in lines})[:2]
    # A line made up for the test that can't be read.
    lines.append((paths[0], "4,broken"))
    files = []
    for k, path in enumerate(paths):
        files.append(f"{scratch}/match{k}.csv")
        with open(files[-1], "w", newline="") as out:
            out.write("".join(f"{line}\n" for p, line in lines if p == path))
    store = f"{scratch}/reports"
    match_reports.add_match_files(spark, files[:1], sf0001, store)
    match_reports.add_match_files(spark, files, sf0001, store)
    found = [(paths[int(r.path.split("match")[-1][:-4])], *r[1:])
             for r in match_reports.match_reports(spark, store).collect()]
    expected = [r for r in duckdb_rows(sf0001, match_reports.MATCH_REPORT_SQL) if r[0] in paths]
    assert_same_rows(found, expected)
    bad = KeyedTable(spark, f"{store}/quarantine", ["path", "line_no"]).read().collect()
    assert [r.line for r in bad].count("4,broken") == 1 and len({(r.path, r.line_no) for r in bad}) == len(bad)
    match_reports.write_match_reports(spark, store, f"{scratch}/report")
    assert spark.read.csv(f"{scratch}/report/v*").count() == len(expected)
