import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from conftest import data_dir
from matchfold.plans import elo, reports
from matchfold.plans.warehouse import LATEST_SNAPSHOTS_CTE


def test_distinct_player_estimates_are_close(spark):
    root = data_dir("sf0.1")
    got = {r.competition: r.players_estimate for r in reports.approx_distinct_players(spark, root).collect()}
    exact = dict(duckdb.sql(f"SELECT competition, count(DISTINCT (player, team_country)) FROM "
                            f"'{root}/player_stats.parquet' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for comp, n in exact.items():
        limit = 0.05 if n >= 1000 else 0.10
        assert abs(got[comp] - n) <= limit * n, (comp, got[comp], n)


def test_goal_quantiles_are_values_of_near_rank(spark):
    root = data_dir("sf0.01")
    got = {r.competition: r for r in reports.approx_goal_quantiles(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW player_stats AS SELECT * FROM '{root}/player_stats.parquet'")
    values = {}
    for comp, goals in con.execute(f"WITH {LATEST_SNAPSHOTS_CTE} SELECT competition, goals FROM snap "
                                   "WHERE goals IS NOT NULL").fetchall():
        values.setdefault(comp, []).append(goals)
    assert set(got) == set(values)
    for comp, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[comp].n == n
        for q, est in ((0.5, got[comp].median_goals), (0.9, got[comp].p90_goals)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (comp, est)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (comp, q, est)


def test_deep_dive_selection(spark):
    root = data_dir("sf0.01")
    all_rows = reports.team_deep_dive(spark, root)
    some = [r.country_name for r in all_rows.limit(2).collect()]
    f = reports.Feeds(spark, root)
    chosen = reports.deep_dive(f.squad_stats, f.team_aliases, "GC", 2026, some)
    assert sorted(r.country_name for r in chosen.collect()) == sorted(some)
    gauge = reports.possession(f.squad_stats, f.team_aliases, "GC", 2026, some).first()
    assert gauge.countries == len(some)


def test_elo_ratings_follow_the_recurrence(spark):
    # Made-up results for the test: three teams, one pool.
    rows = [("X", 2001, "Group Stage", "A", 2, 0, "B", None, None, None, "2001-06-01", None),
            ("X", 2001, "Group Stage", "B", 1, 1, "C", None, None, None, "2001-06-02", None),
            ("X", 2001, "Final", "A", 0, 3, "C", None, None, None, "2001-06-09", None),
            ("X", 2001, "Final", "A", 0, 3, "C", None, None, None, "2001-06-09", None)]
    cols = ("competition string, year long, stage string, team1 string, score1 long, score2 long, team2 string, "
            "venue string, city string, country string, date string, notes string")
    matches = spark.createDataFrame(rows, cols)
    aliases = spark.createDataFrame([], "raw_name string, canonical_name string")
    out = sorted(elo.elo_ratings(matches, aliases).collect(), key=lambda r: (r.match_order, r.team))
    assert len(out) == 6  # the repeated row counts once
    ratings = {}
    for i in range(0, 6, 2):
        a, b = out[i], out[i + 1]
        assert a.match_order == b.match_order
        for r in (a, b):
            assert r.rating_before == ratings.get(r.team, elo.START_RATING)
        assert abs((a.rating_after - a.rating_before) + (b.rating_after - b.rating_before)) < 1e-9
        e = 1 / (1 + 10 ** ((b.rating_before - a.rating_before) / 400))
        w = 1.0 if a.goals_for > a.goals_against else 0.5 if a.goals_for == a.goals_against else 0.0
        g = elo.goal_factor(abs(a.goals_for - a.goals_against))
        assert abs(a.rating_after - (a.rating_before + elo.K_FACTOR * g * (w - e))) < 1e-9
        ratings[a.team], ratings[b.team] = a.rating_after, b.rating_after
    assert ratings["C"] > ratings["B"]


def test_kickoff_ratings_use_the_latest_pool_rating(spark):
    # Made-up results and fixtures for the test.
    cols = ("competition string, year long, stage string, team1 string, score1 long, score2 long, team2 string, "
            "venue string, city string, country string, date string, notes string")
    matches = spark.createDataFrame([("X", 2001, "Group Stage", "A", 2, 0, "B", None, None, None, "2001-06-01", None)],
                                    cols)
    fixtures = spark.createDataFrame([("X", 2026, "Group Stage", "A", "B", "2026-06-11"),
                                      ("X", 2026, "Group Stage", "A", "New", "2026-06-15"),
                                      ("X", 2026, "Final", "W1", "W2", "2026-07-19")],
                                     "competition string, year long, stage string, team1 string, team2 string, date string")
    aliases = spark.createDataFrame([], "raw_name string, canonical_name string")
    ratings = elo.elo_ratings(matches, aliases)
    got = {(r.team1, r.team2): r for r in elo.kickoff_ratings(fixtures, ratings, aliases).collect()}
    assert set(got) == {("A", "B"), ("A", "New")}
    assert got[("A", "B")].rating1 > elo.START_RATING > got[("A", "B")].rating2
    assert got[("A", "New")].rating2 == elo.START_RATING
    assert 0.5 < got[("A", "B")].expected1 < 1.0


def test_career_totals_count_an_edition_once(spark):
    # Made-up snapshots: the club is missing in one, and the country is spelled in two ways.
    t = dt.datetime(2026, 6, 1)
    rows = [("Ana", "Vigalna", "FW", None, 3, 1, 2, "GC", 2022, 1, t), ("Ana", "VIGALNA", "FW", "North", 5, 1, 3, "GC", 2022, 2, t),
            ("Ana", "Vigalna", "FW", "South", 2, None, 1, "GC", 2026, 1, t)]
    stats = spark.createDataFrame(rows, "player string, team_country string, position string, club string, goals bigint, assists bigint, "
                                        "games bigint, competition string, year bigint, matchday bigint, ingested_at timestamp_ntz")
    aliases = spark.createDataFrame([("VIGALNA", "Vigalna")], "raw_name string, canonical_name string")
    assert [tuple(r) for r in reports.career_totals(stats, aliases).collect()] == [("Ana", "Vigalna", 2, 7, 1, 4)]
