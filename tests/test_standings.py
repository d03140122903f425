import datetime as dt
import itertools
import random

import pandas as pd
import pytest

from conftest import data_dir
from matchfold.plans import standings
from matchfold.plans.standings import GROUP_TABLES_SQL, qualification_odds, top_two_chances
from matchfold.streaming.standings import stream_live_standings
from oracle import assert_same, duck

AT = lambda minute: dt.datetime(2026, 6, 12, 20, 0) + dt.timedelta(minutes=minute)
REPORT = "report_id bigint, competition string, year bigint, team1 string, team2 string, score1 bigint, score2 bigint, status string, reported_at timestamp_ntz"
# Invented reports for the test: half time, a corrected result, sides turned round, a missing score, a match nobody scheduled.
REPORTS = [
    (1, "GC", 2026, "A", "B", 1, 0, "half-time", AT(45)), (2, "GC", 2026, "A", "B", 1, 0, "full-time", AT(90)),
    (5, "GC", 2026, "B", "a", 2, 1, "full-time", AT(200)), (3, "GC", 2026, "A", "B", 1, 1, "full-time", AT(200)),
    (6, "GC", 2026, "A", "C", 2, 0, "full-time", AT(95)), (7, "GC", 2026, "A", "C", None, 0, "full-time", AT(99)),
    (8, "GC", 2026, "C", "C", 9, 0, "full-time", AT(99)), (9, "GC", 2026, "A", "D", 5, 0, "full-time", AT(99)),
    (10, "XX", 2026, "A", "B", 5, 0, "full-time", AT(99)),
]
# Won, drawn or lost by the last report: B-A 2:1, A-C 2:0, B-C open.
TABLE = [("GC", 2026, "G1", "A", 2, 2, 3, 3, 2, 1), ("GC", 2026, "G1", "B", 2, 1, 3, 2, 1, 2), ("GC", 2026, "G1", "C", 2, 1, 0, 0, 2, 3),
         ("ZZ", 2026, None, "E", 1, 0, 0, 0, 0, 1), ("ZZ", 2026, None, "F", 1, 0, 0, 0, 0, 1)]


def made_up_schedule(spark):
    pairs = [("GC", "G1", "A", "B", "Group Stage"), ("GC", "G1", "B", "C", "Group Stage"), ("GC", "G1", "C", "a", "Group Stage"),
             ("GC", "G1", "C", "A", "Group Stage"), ("GC", None, "W1", "W2", "Final"), ("ZZ", None, "E", "F", "Group Stage")]
    fixtures = spark.createDataFrame([(c, 2026, g, a, b, s) for c, g, a, b, s in pairs], "competition string, year bigint, group string, team1 string, team2 string, stage string")
    return fixtures, spark.createDataFrame([("a", "A")], "raw_name string, canonical_name string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feeds_match_sql(spark, scale):
    assert_same(stream_live_standings(spark, data_dir(scale)), duck(data_dir(scale)), GROUP_TABLES_SQL)


def enumerated(matches):
    """Every outcome of the open matches and every order of level teams, one by one."""
    teams = sorted({t for a, b, *_ in matches for t in (a, b)})
    open_matches, chance = [m for m in matches if m[2] is None], dict.fromkeys(teams, 0.0)
    for wins in itertools.product([True, False], repeat=len(open_matches)):
        weight, results = 1.0, [m[:4] for m in matches if m[2] is not None]
        for won, (a, b, _, _, p) in zip(wins, open_matches):
            weight *= p if won else 1 - p
            results.append((a, b, int(won), int(not won)))
        rows = {t: [0, 0, 0] for t in teams}
        for a, b, x, y in results:
            for team, own, other in ((a, x, y), (b, y, x)):
                rows[team] = [rows[team][0] + (3 if own > other else own == other), rows[team][1] + own - other, rows[team][2] + own]
        orders = [o for o in itertools.permutations(teams) if all(rows[p] >= rows[q] for p, q in zip(o, o[1:]))]
        for order in orders:
            for team in order[:2]:
                chance[team] += weight / len(orders)
    return chance


@pytest.mark.parametrize("counted", [14, 0])
def test_chances_against_every_outcome(monkeypatch, counted):
    monkeypatch.setattr(standings, "COUNTED_MATCHES", counted)
    pick = random.Random(4)
    for _ in range(12):
        matches = [(a, b, *pick.choice([(None, None), (None, None), (1, 0), (2, 2), (0, 3)]), pick.choice([0.5, 0.8, 0.13]))
                   for a, b in itertools.combinations("ABCDE"[:pick.choice([2, 3, 4, 5])], 2)]
        got = top_two_chances(pd.DataFrame(matches, columns=["team_a", "team_b", "goals_a", "goals_b", "chance"])).set_index("team")
        want = enumerated(matches)
        assert all(abs(got.top_two_chance[t] - want[t]) < (1e-9 if counted else 0.015) for t in want)
        assert all(got.remaining[t] == sum(m[2] is None and t in m[:2] for m in matches) for t in want)


def test_odds_of_the_feeds(spark):
    rows = qualification_odds(spark, data_dir("odd")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.competition, r.year, r.group_name), []).append(r.top_two_chance)
    assert groups and all(abs(sum(chances) - 2) < 1e-6 for chances in groups.values())
