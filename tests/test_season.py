"""The season table against its SQL, from tables and from plain files that arrive one by one."""

import duckdb

from fieldflow.plans import season
from fieldflow.sources.keyed import KeyedTable
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_scans import _folders


def test_matches_sql(spark):
    for folder in _folders():
        assert_same_rows(season.player_season_table(spark, folder).collect(),
                         duckdb_rows(folder, season.PLAYER_SEASON_TABLE_SQL))


def test_files_arrive_one_by_one(spark, sf001, scratch):
    lines = duckdb.sql(f"select path, line from '{sf001}/league_lines.parquet' order by path, line_no").fetchall()
    paths = sorted({path for path, _ in lines})
    files = []
    for k, path in enumerate(paths):
        files.append(f"{scratch}/match{k}.csv")
        with open(files[-1], "w", newline="") as out:
            out.write("".join(f"{line}\n" for p, line in lines if p == path))
    store = f"{scratch}/season"
    season.add_recording_files(spark, files[1], sf001, store)
    season.add_recording_files(spark, [files[0], files[1]], sf001, store)
    # A run that stopped before the match was recorded leaves its quarantine behind.
    season.add_recording_files(spark, files[2:], sf001, store)
    season.add_recording_files(spark, files, sf001, store)
    found = [(*r[:4], paths[int(r.best_path.split("match")[-1][:-4])], *r[5:])
             for r in season.season_table(spark, store).collect()]
    assert_same_rows(found, duckdb_rows(sf001, season.PLAYER_SEASON_TABLE_SQL))
    bad = KeyedTable(spark, f"{store}/quarantine", ["path", "line_no"]).read()
    assert bad.count() == season.sample_quarantine(spark.read.parquet(f"{sf001}/league_lines.parquet")).count() > 0
    season.write_season_table(spark, store, f"{scratch}/report")
    assert spark.read.csv(f"{scratch}/report/v*").count() == len(found)
