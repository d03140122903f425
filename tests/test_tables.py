import datetime as dt
from decimal import Decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchfold.operators.keys import ContractViolation
from matchfold.sources.feeds import read_if_present
from matchfold.sources.tables import CONTRACTS, Warehouse, dependants_of


def _prediction_rows(spark, version, value, countries=(1, 2, 3)):
    """Made-up prediction rows for the test."""
    rows = [(i * 10 + s, c, 7, stage, Decimal(str(value)), version, dt.datetime(2026, 6, 1))
            for i, c in enumerate(countries) for s, stage in enumerate(["champion", "finalist"])]
    return spark.createDataFrame(rows, CONTRACTS["predictions"].schema)


def test_dependants_are_transitive():
    assert dependants_of("dim_country") == ["dim_player", "fact_matches", "fact_team_stats", "predictions",
                                            "fact_player_stats"]
    assert dependants_of("fact_matches") == []


def test_replace_slice_keeps_other_versions_and_clears_on_empty(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert w.replace_slice(_prediction_rows(spark, "v1", 0.5), "v1", 7) == 6
    assert w.replace_slice(_prediction_rows(spark, "v2", 0.5), "v2", 7) == 6
    w.replace_slice(_prediction_rows(spark, "v1", 0.25), "v1", 7)
    w.replace_slice(_prediction_rows(spark, "v1", 0.25), "v1", 7)
    got = {(r.model_version, float(r.win_probability)): r.n for r in
           w.read("predictions").groupBy("model_version", "win_probability").agg(F.count("*").alias("n")).collect()}
    assert got == {("v1", 0.25): 6, ("v2", 0.5): 6}
    assert w.replace_slice(_prediction_rows(spark, "v1", 0.25).where(F.lit(False)), "v1", 7) == 0
    left = w.read("predictions").groupBy("model_version").count().collect()
    assert [(r.model_version, r["count"]) for r in left] == [("v2", 6)]


def test_replace_cascades_and_append_continues_keys(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    countries = spark.createDataFrame([(1, "A", None, None), (2, "B", "X", 3)], CONTRACTS["dim_country"].schema)
    w.replace("dim_country", countries)
    matches = spark.createDataFrame([(1, None, 1, 2, 1, 0, "Final", None, None, None)],
                                    CONTRACTS["fact_matches"].schema)
    w.replace("fact_matches", matches)
    batch = spark.createDataFrame([(None, 2, 1, 3, 3, "Final", "V", None, "n"), (None, 1, 2, 0, 0, "Final", None,
                                                                               None, None)],
                                  "edition_id long, home_country_id long, away_country_id long, home_score int, "
                                  "away_score int, stage string, venue string, match_date date, notes string")
    after = w.append("fact_matches", batch, ["home_country_id", "away_country_id"])
    assert sorted(r.match_id for r in after.collect()) == [1, 2, 3]
    assert after.where("match_id = 1").first().home_score == 1
    w.replace("dim_country", countries)
    assert w.read("fact_matches").count() == 0
    assert w.read("dim_country").count() == 2
    assert os.path.isdir(w.path("fact_matches"))


def test_new_countries_empty_predictions_published_in_between(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    countries = spark.createDataFrame([(1, "A", None, None)], CONTRACTS["dim_country"].schema)
    w.replace("dim_country", countries)
    for version in ("v1", "v2"):
        w.replace_slice(spark.createDataFrame([(1, 1, 7, "winner", None, version, None)], CONTRACTS["predictions"].schema), version, 7)
    assert w.read("predictions").count() == 2
    w.replace("dim_country", countries)
    assert w.read("predictions").count() == 0


def test_writes_are_counted_while_written(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    countries = spark.createDataFrame([(1, "A", None, None), (2, "B", "X", 3)], CONTRACTS["dim_country"].schema)
    w.replace("dim_country", countries)
    assert w.audit["dim_country"] == 2


def test_a_failed_publish_leaves_the_old_slice(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    w.replace_slice(_prediction_rows(spark, "v1", 0.5), "v1", 7)
    broken = _prediction_rows(spark, "v1", 0.25).repartition(3).withColumn(
        "win_probability", F.when(F.col("prediction_id") == 11, F.raise_error(F.lit("stopped half way")).cast("decimal(5,4)")).otherwise(F.col("win_probability")))
    with pytest.raises(Exception, match="stopped half way"):
        w.replace_slice(broken, "v1", 7)
    assert [float(r.win_probability) for r in w.read("predictions").collect()] == [0.5] * 6
    # Rows written without a commit, as a publish stopped before its last step leaves them, do not count.
    _prediction_rows(spark, "v1", 0.75).write.parquet(f"{w.predictions.root}/not-committed/rows")
    assert w.read("predictions").count() == 6
    assert [r.rows for r in w.predictions.log().collect()] == [6]


def test_clearing_predictions_ends_all_slices(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for version, edition in [("v1", 7), ("v'2\\", 8)]:
        w.replace_slice(_prediction_rows(spark, version, 0.5), version, edition)
    assert w.predictions.read({"model_version": "v'2\\", "edition_id": 8}).count() == 6
    w.empty("predictions")
    assert w.read("predictions").count() == 0
    w.replace_slice(_prediction_rows(spark, "v1", 0.5), "v1", 7)
    assert w.read("predictions").count() == 6


def test_keys_of_missing_rows_stop_the_write(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    w.replace("dim_country", spark.createDataFrame([(1, "A", None, None)], CONTRACTS["dim_country"].schema))
    players = lambda *countries: spark.createDataFrame([(i, f"P{i}", c, None, None, None) for i, c in enumerate(countries)],
                                                       CONTRACTS["dim_player"].schema)
    w.replace("dim_player", players(1, None))
    with pytest.raises(ContractViolation, match="missing country_id 5 x2"):
        w.replace("dim_player", players(1, 5, 5))
    assert w.read("dim_player").count() == 2


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "table")).collect()
