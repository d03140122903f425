import csv
import datetime as dt
import io

import pytest

from conftest import data_dir
from matchfold.plans.received import ReceivedFiles, country_totals, load_warehouse_from_files
from matchfold.sources.tables import CONTRACTS

NULLS = {"", "NA", "N/A", "NULL", "None", "nan"}
# Invented files for the test: quoted line breaks, a file without counters, odd goals, an unlisted country.
FILES = {
    "p0/teams_1.csv": "team,fifa_rank,confederation\nVigalna,12,EU\n,5,EU\n\"Nova\nTerra\",x,\n",
    "p0/matches_1.csv": "team1,team2,score1,score2,date,stage\nVig.,Zed,1,0,2020-01-01,Final\nVig.,Zed,1,0,2020-01-01,Final\nZed,Zed,,2,2020-02-30,\nNA,Vigalna,1,1,,\n",
    "p0/players_1.csv": "player,team_country,position,club,goals,assists\nAna,Vig.,MF,\"A, B\",2,\nAna,Vigalna,MF,\"A, B\",+3,1\nAna,Vigalna,MF,,7D,1\nBo,Elsewhere,GK,C,9,0\n",
    "p0/players_2.csv": "club,player,team_country\nC,Cy,Zed\n",
}


def landing(spark, files):
    rows = [(name, dt.datetime(2026, 6, 1), bytearray(text.encode())) for name, text in files.items()]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content binary")


def stored(warehouse):
    clocks = {"stat_date"}
    return {t: sorted((tuple(r[c] for c in CONTRACTS[t].columns if c not in clocks) for r in warehouse.read(t).collect()), key=repr)
            for t in ("dim_country", "dim_player", "fact_matches", "fact_player_stats")}


def test_tables_from_made_up_files(spark, tmp_path):
    aliases = spark.createDataFrame([("Vig.", "Vigalna")], "raw_name string, canonical_name string")
    load = ReceivedFiles(landing(spark, FILES), aliases, str(tmp_path))
    warehouse = load.load()
    assert sorted(map(tuple, country_totals(warehouse).collect())) == [("Nova\nTerra", 0, 0, 0), ("Vigalna", 2, 5, 3), ("Zed", 1, 0, 3)]
    first = stored(warehouse)
    assert [r[1:] for r in first["dim_country"]] == [("Nova\nTerra", None, None), ("Vigalna", "EU", 12), ("Zed", None, None)]
    bo = [r for r in first["dim_player"] if r[1] == "Bo"]
    assert [r[2:5] for r in bo] == [(None, "GK", "C")]
    figures = {(r[3], r[4], r[5], r[6]) for r in first["fact_player_stats"]}
    # Counters that a file lacks are 0; blank cells and other text stay null.
    assert figures == {(2, None, 0, 0), (3, 1, 0, 0), (None, 1, 0, 0), (9, 0, 0, 0), (0, 0, 0, 0)}
    assert {r.table_name: r.rows for r in spark.read.parquet(str(tmp_path / "load_audit")).collect()} == {
        "dim_country": 3, "dim_player": 4, "fact_matches": 4, "fact_player_stats": 5}
    load.load()
    assert stored(warehouse) == first


def test_kinds_without_files_give_empty_tables(spark, tmp_path):
    aliases = spark.createDataFrame([], "raw_name string, canonical_name string")
    only = {k: v for k, v in FILES.items() if "teams" in k}
    assert sorted(map(tuple, country_totals(ReceivedFiles(landing(spark, only), aliases, str(tmp_path)).load()).collect())) == [
        ("Nova\nTerra", 0, 0, 0), ("Vigalna", 0, 0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_files_against_plain_counting(spark, scale):
    root = data_dir(scale)
    alias = {r.raw_name: r.canonical_name for r in spark.read.parquet(f"{root}/team_aliases.parquet").collect()}
    name = lambda raw: None if raw is None else alias.get(raw) or raw
    rows = {"players": [], "teams": [], "matches": []}
    for r in spark.read.parquet(f"{root}/landing_files.parquet").collect():
        try:
            text = bytes(r.content).decode("utf-8")
        except UnicodeDecodeError:
            text = bytes(r.content).decode("latin-1")
        for row in csv.DictReader(io.StringIO(text, newline="")):
            rows[r.file_name.split("/")[-1].split("_")[0]].append({k: None if v is None or v in NULLS else v for k, v in row.items()})
    countries = {name(r["team"]) for r in rows["teams"]} | {name(r[t]) for r in rows["matches"] for t in ("team1", "team2")}
    want = []
    for country in countries - {None}:
        squad = [r for r in rows["players"] if name(r["team_country"]) == country]
        want.append((country, len({(r["player"], r["position"], r["club"]) for r in squad}),
                     sum(int(r["goals"]) for r in squad if r["goals"] and r["goals"].lstrip("+-").isdigit()),
                     sum(country in (name(r["team1"]), name(r["team2"])) for r in rows["matches"])))
    assert sorted(map(tuple, load_warehouse_from_files(spark, root).collect())) == sorted(want)
