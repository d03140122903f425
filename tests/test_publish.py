import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from matchfold.plans.forecast import MissingEdition, publish_predictions
from matchfold.plans.model import TARGETS
from matchfold.plans.warehouse import WarehouseBuild


def test_publish_reports_unmatched_and_fails_without_the_edition(spark):
    build = WarehouseBuild(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="wh-"))
    build.build_dim_country()
    build.build_dim_edition()
    field = build.feeds.team_features.where((F.col("competition") == "GC") & (F.col("version") == 2026))
    # Made-up scores for the test, plus one team that no feed knows.
    wide = field.select("team", *[F.lit(0.123456).alias(f"p_{t}") for t in TARGETS]).unionByName(
        spark.createDataFrame([("Nowhere United",) + (0.5,) * 4], ["team", *[f"p_{t}" for t in TARGETS]]))
    result = publish_predictions(build, wide, "test-v1")
    rows = result.predictions.collect()
    assert result.rows_written == len(rows) > 0
    assert {r.predicted_stage for r in rows} == {"champion", "finalist", "semifinalist", "quarterfinalist"}
    assert all(str(r.win_probability) == "0.1235" for r in rows)
    assert len({(r.country_id, r.predicted_stage) for r in rows}) == len(rows)
    assert "Nowhere United" in [r.team for r in result.unmatched.collect()]
    # Another version keeps its own ids, and publishing it again gives the same ones.
    for _ in range(2):
        publish_predictions(build, wide, "test-v2")
        ids = [r.prediction_id for r in build.warehouse.read("predictions").collect()]
        assert sorted(ids) == list(range(1, 2 * len(rows) + 1))
    with pytest.raises(MissingEdition):
        publish_predictions(build, wide, "test-v1", competition="ZZ", year=1900)
