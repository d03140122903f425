import csv
import datetime as dt
import io
import re

import duckdb
import pytest

from conftest import data_dir
from matchfold.sources.landing import (column_types, decode_files, file_lines, load_manifest, stage_files,
                                       stage_frames)

NULLS = {"", "NA", "N/A", "NULL", "None", "nan"}


def python_decode(content: bytes) -> tuple[str, str]:
    try:
        return "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def python_lines(text: str) -> list[str]:
    parts = re.split(r"\r?\n", text)
    return parts[:-1] if text.endswith("\n") else parts


def python_types(text: str) -> list[tuple[int, str, str]]:
    lines = python_lines(text)
    rows = list(csv.reader(io.StringIO("\n".join(lines))))
    header, body = rows[0], [r for r, line in zip(rows[1:], lines[1:]) if line != ""]
    out = []
    for i, name in enumerate(header):
        cells = [r[i] if i < len(r) else None for r in body]
        cells = [c for c in cells if c is not None and c not in NULLS]
        if not cells:
            t = "double"
        elif all(re.fullmatch(r"[+-]?[0-9]+", c) for c in cells):
            t = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", c) for c in cells):
            t = "double"
        elif all(c.lower() in ("true", "false") for c in cells):
            t = "boolean"
        else:
            t = "string"
        out.append((i + 1, name, t))
    return out


def made_up_files(spark):
    # Invented CSV files for the test: one UTF-8 and one Latin-1 file with the same accented name.
    utf8 = ("player,team_country,goals,rating,on_loan,joined\r\n"
            'Ana Vix,Vígalna,1,7.5,true,2026-06-01\r\n"Bo ""B"" Lu","Côte d\'Urgal, North",NA,7D,FALSE,\r\n'
            ",,,,,\r\n").encode("utf-8")
    latin = ("team,fifa_rank,notes\nVígalna,12,\nDrafén,N/A,\n").encode("latin-1")
    rows = [("p00/players_0001.csv", dt.datetime(2026, 6, 1), bytearray(utf8)),
            ("p00/teams_0002.csv", dt.datetime(2026, 6, 2), bytearray(latin))]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content binary")


def test_blank_columns_leave_large_integers_alone(spark):
    # Invented CSV files for the test; the second has no value in its last column.
    rows = [(f"p00/players_{i}.csv", dt.datetime(2026, 6, 1), bytearray(text)) for i, text in
            enumerate([b"player,code\nAna,9007199254740993\n", b"player,code\nBo,\n"])]
    load = stage_frames(spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content binary"))
    assert {(r.player, r.code) for r in load.tables["players"].collect()} == {("Ana", 9007199254740993), ("Bo", None)}


def test_made_up_files(spark):
    files = made_up_files(spark)
    enc = {r.file_name: r.encoding for r in decode_files(files).collect()}
    assert enc == {"p00/players_0001.csv": "utf-8", "p00/teams_0002.csv": "latin-1"}
    lines = sorted((r.file_name, r.line, r.text) for r in file_lines(files).collect())
    assert ("p00/teams_0002.csv", 1, "Vígalna,12,") in lines
    assert ("p00/players_0001.csv", 1, "Ana Vix,Vígalna,1,7.5,true,2026-06-01") in lines
    types = {(r.file_name, r.column_name): r.spark_type for r in column_types(files).collect()}
    assert types[("p00/players_0001.csv", "goals")] == "bigint"
    assert types[("p00/players_0001.csv", "rating")] == "string"
    assert types[("p00/players_0001.csv", "on_loan")] == "boolean"
    assert types[("p00/players_0001.csv", "joined")] == "string"
    assert types[("p00/teams_0002.csv", "notes")] == "double"
    load = stage_frames(files)
    players = sorted(load.tables["players"].collect(), key=lambda r: r.line)
    assert players[1].player == 'Bo "B" Lu' and players[1].team_country == "Côte d'Urgal, North"
    assert players[1].goals is None and players[1].on_loan is False
    teams = {r.team: r.fifa_rank for r in load.tables["teams"].collect()}
    assert teams == {"Vígalna": 12, "Drafén": None}
    report = {r.file_name: (r.kind, r.rows, r.columns) for r in load.report.collect()}
    assert report == {"p00/players_0001.csv": ("players", 3, 6), "p00/teams_0002.csv": ("teams", 2, 3)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_files_against_python(spark, scale):
    root = data_dir(scale)
    raw = duckdb.sql(f"SELECT file_name, content FROM '{root}/landing_files.parquet'").fetchall()
    files = spark.read.parquet(f"{root}/landing_files.parquet")
    want_types, want_lines = set(), set()
    for name, content in raw:
        _, text = python_decode(bytes(content))
        want_types |= {(name, *t) for t in python_types(text)}
        body = python_lines(text)[1:]
        want_lines |= {(name, i + 1, line) for i, line in enumerate(body)}
    got_types = {(r.file_name, r.position, r.column_name, r.spark_type) for r in column_types(files).collect()}
    assert got_types == want_types
    got_lines = {(r.file_name, r.line, r.text) for r in file_lines(files).collect()}
    assert got_lines == want_lines


def test_staging_twice_gives_the_same_tables(spark, tmp_path):
    files = made_up_files(spark)
    first = stage_files(files, str(tmp_path / "stage"))
    a = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in first.tables.items()}
    second = stage_files(files, str(tmp_path / "stage"))
    b = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in second.tables.items()}
    assert a == b


def test_manifest_loads_what_exists_and_reports_the_rest(spark, tmp_path):
    files = made_up_files(spark)
    manifest = spark.createDataFrame([("p00/teams_0002.csv",), ("p00/Teams_0002.csv",), ("x/none.csv",)],
                                     "file_name string")
    got = {r.file_name: (r.status, r.rows) for r in load_manifest(manifest, files, str(tmp_path)).collect()}
    assert got == {"p00/teams_0002.csv": ("loaded", 2), "p00/Teams_0002.csv": ("missing", None),
                   "x/none.csv": ("missing", None)}
    assert [r.team for r in spark.read.parquet(str(tmp_path / "stg_teams")).orderBy("line").collect()] == ["Vígalna", "Drafén"]
    assert not (tmp_path / "stg_players").exists()


def test_raw_files_from_storage_stage_like_the_landing_table(spark, tmp_path):
    files = made_up_files(spark)
    for r in files.collect():
        target = tmp_path / "in" / r.file_name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r.content))
    from matchfold.sources.landing import read_raw_files
    raw = read_raw_files(spark, str(tmp_path / "in"))
    assert sorted(r.file_name for r in raw.collect()) == ["p00/players_0001.csv", "p00/teams_0002.csv"]
    want = sorted(map(tuple, stage_frames(files).tables["teams"].collect()))
    assert sorted(map(tuple, stage_frames(raw).tables["teams"].collect())) == want


def files_of(spark, texts):
    rows = [(name, dt.datetime(2026, 6, 1), bytearray(text.encode())) for name, text in texts.items()]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content binary")


def test_quoted_cells_hold_line_breaks(spark):
    # Invented CSV text for the test.
    text = ('player,"long\r\nheader",goals\r\n"Ana\nVix","a ""b""\r\n\r\nc",1\r\n\r\nBo 5" Lu,"x,\ny"z,2\nplain,"never closed,3\nCy,,4')
    load = stage_frames(files_of(spark, {"p00/players_0001.csv": text}))
    rows = load.tables["players"].orderBy("line").collect()
    assert [tuple(r)[2:] for r in rows] == [("Ana\nVix", 'a "b"\r\n\r\nc', 1), ('Bo 5" Lu', "x,\ny", 2), ("plain", '"never closed', 3), ("Cy", None, 4)]
    assert [(r["rows"], r["columns"]) for r in load.report.collect()] == [(4, 3)]


def test_a_kind_without_files_loses_its_old_rows(spark, tmp_path):
    both = files_of(spark, {"players_1.csv": "player\nAna\n", "teams_1.csv": "team\nX\n"})
    stage_files(both, str(tmp_path))
    stage_files(both.where("file_name like 'teams%'"), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "stg_players")).count() == 0
    assert spark.read.parquet(str(tmp_path / "stg_teams")).count() == 1
