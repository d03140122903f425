import datetime as dt

import pytest

from conftest import data_dir
from matchfold.plans.players import (IDENTIFIED_PLAYERS_SQL, PLAYER_HISTORY_SQL, build_player_history, identified_figures,
                                     identify_snapshot_players, player_history)
from oracle import assert_same, duck

DAY = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
BORN = dt.date(1999, 5, 5)
REGISTRATION = "registration_id bigint, person_id bigint, player string, birth_date date, team_country string, position string, club string, registered_at timestamp_ntz"
# Invented people for the test: 1 leaves for X and returns to A, 2 is a namesake of 1 at A, 3 has no club.
REGISTRATIONS = [
    (1, 1, "Ana", BORN, "Vig.", "MF", "A", DAY(0)), (2, 1, "Ana", BORN, "Vigalna", "MF", "A", DAY(10)), (3, 1, "Ana", BORN, "Vigalna", "MF", "X", DAY(20)),
    (9, 1, "Ana", BORN, "Vigalna", "MF", "A", DAY(30)), (8, 1, "Ana", BORN, "Vigalna", "MF", "other", DAY(30)),
    (4, 2, "Ana", None, "Vigalna", "GK", "A", DAY(5)), (5, 2, "Ana", None, "Vigalna", "GK", "B", DAY(15)),
    (6, 3, "Bo", None, "Zed", None, None, DAY(0)), (7, 3, "Bo", None, "Zed", None, None, DAY(1)), (7, 3, "Bo", None, "Zed", None, None, DAY(1)),
]
ALIASES = [("Vig.", "Vigalna")]


def frames(spark, registrations):
    return spark.createDataFrame(registrations, REGISTRATION), spark.createDataFrame(ALIASES, "raw_name string, canonical_name string")


def test_history_of_made_up_people(spark):
    want = [(1, "Ana", BORN, "Vigalna", "MF", "A", DAY(0), DAY(20), False), (1, "Ana", BORN, "Vigalna", "MF", "X", DAY(20), DAY(30), False),
            (1, "Ana", BORN, "Vigalna", "MF", "A", DAY(30), None, True), (2, "Ana", None, "Vigalna", "GK", "A", DAY(5), DAY(15), False),
            (2, "Ana", None, "Vigalna", "GK", "B", DAY(15), None, True), (3, "Bo", None, "Zed", None, None, DAY(0), None, True)]
    for rows in (REGISTRATIONS, REGISTRATIONS[::-1] + REGISTRATIONS[:3]):
        got = player_history(*frames(spark, rows)).collect()
        assert sorted(map(tuple, got), key=lambda r: (r[0], r[6])) == want


def test_figures_find_the_person_registered_at_that_time(spark):
    registrations, aliases = frames(spark, REGISTRATIONS)
    figures = [("Ana", "Vig.", "A", DAY(0)), ("Ana", "Vigalna", "A", DAY(5)), ("Ana", "Vigalna", "A", DAY(15)), ("Ana", "Vigalna", "A", DAY(20)),
               ("Ana", "Vigalna", "X", DAY(20)), ("Ana", "Vigalna", "A", DAY(400)), ("Bo", "Zed", None, DAY(3)), ("Bo", "Zed", "A", DAY(3)),
               ("Ana", "Zed", "A", DAY(6)), ("Ana", "Vigalna", "A", DAY(5))]
    frame = spark.createDataFrame([(*f, i) for i, f in enumerate(figures)], "player string, team_country string, club string, as_of timestamp_ntz, n int")
    got = {r.n: (r.candidates, r.person_id) for r in identified_figures(frame, player_history(registrations, aliases), aliases).collect()}
    assert got == {0: (1, 1), 1: (2, None), 2: (1, 1), 3: (0, None), 4: (1, 1), 5: (1, 1), 6: (1, 3), 7: (0, None), 8: (0, None), 9: (2, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feeds_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(build_player_history(spark, root), duck(root), PLAYER_HISTORY_SQL)
    assert_same(identify_snapshot_players(spark, root), duck(root), IDENTIFIED_PLAYERS_SQL)
