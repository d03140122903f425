"""Publishing stage probabilities and the reports read from them.

Scores of the current field are matched to the country dimension (unmatched teams are
reported and left out), turned into one row per country and stage, rounded to four places and
written as one (model version, edition) slice of the predictions table. The reports normalise
championship scores into title shares, list the top contenders and rank countries per stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchfold.functions.expressions import null_if_nan, probability_decimal
from matchfold.operators.keys import number_rows
from matchfold.operators.names import canonicalize, prepare_aliases
from matchfold.plans.model import TARGETS, BoosterSettings, fit_stage_models, score_rows
from matchfold.plans.reports import rank_top
from matchfold.plans.warehouse import CURRENT_COMPETITION, CURRENT_YEAR, WarehouseBuild
from matchfold.sources.tables import slice_key

# Published stage name of each label column.
STAGE_NAMES = {"winner": "champion", "finalist": "finalist", "semi_finalist": "semifinalist",
               "quarter_finalist": "quarterfinalist"}


def unpivot_stages(wide: DataFrame, ids: list[str], columns: dict[str, str] = None) -> DataFrame:
    """Wide per-team probabilities to long rows (ids..., predicted_stage, win_probability),
    stages renamed and values rounded to four places (ties to even) as decimal(5,4)."""
    columns = columns or {t: t for t in TARGETS}
    renamed = wide.select(*ids, *[F.col(src).cast("double").alias(STAGE_NAMES[label])
                                  for label, src in columns.items()])
    long = renamed.unpivot(ids, [STAGE_NAMES[label] for label in columns], "predicted_stage", "__p")
    return long.select(*ids, "predicted_stage", probability_decimal("__p").alias("win_probability"))


def match_countries(scores: DataFrame, aliases: DataFrame, dim_country_df: DataFrame,
                    team: str = "team") -> tuple[DataFrame, DataFrame]:
    """(matched rows with country_id and country_name, unmatched rows with canonical_name)."""
    named = canonicalize(scores, team, prepare_aliases(aliases), out="canonical_name")
    keys = dim_country_df.select(F.col("country_name").alias("__cn"), "country_id")
    joined = named.join(keys, named["canonical_name"] == keys["__cn"], "left")
    matched = joined.where(F.col("country_id").isNotNull()).withColumnRenamed("__cn", "country_name") \
        .drop("canonical_name")
    unmatched = joined.where(F.col("country_id").isNull()).drop("__cn", "country_id")
    return matched, unmatched


def stage_probabilities(wide: DataFrame, aliases: DataFrame, dim_country_df: DataFrame,
                        columns: dict[str, str] = None) -> DataFrame:
    """Long (country_name, predicted_stage, win_probability) rows of the matched teams."""
    matched, _ = match_countries(wide, aliases, dim_country_df)
    return unpivot_stages(matched, ["country_name"], columns)


def stage_ranking(long: DataFrame) -> DataFrame:
    """Rank countries within each stage: 1 + number of rows of the stage with a strictly higher
    probability (ties share a rank, gaps follow). Null probabilities are left out."""
    return rank_top(long, ["predicted_stage"], "win_probability", None, "stage_rank").select(
        "predicted_stage", "country_name", "win_probability", "stage_rank")


def title_shares(scores: DataFrame, score: str = "p", team: str = "team") -> DataFrame:
    """(team, p, share): each score divided by the sum of all non-null scores of the field;
    null when the score is null or the sum is zero. The sum is a scalar subquery."""
    p = null_if_nan(F.col(score).cast("double"))
    with_p = scores.select(F.col(team).alias("team"), p.alias("p"))
    total = with_p.agg(F.sum("p")).scalar()
    return with_p.select("team", "p", F.try_divide(F.col("p"), F.when(total != 0, total)).alias("share"))


def top_contenders(shares: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest shares (then team by code point), numbered from 1."""
    top = shares.where(F.col("share").isNotNull()).orderBy(F.col("share").desc(), F.col("team").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is free.
    return top.select(F.row_number().over(Window.orderBy(F.col("share").desc(), F.col("team").asc()))
                      .cast("int").alias("position"), "team", "share")


def predicted_champion(shares: DataFrame) -> DataFrame:
    """The single most likely champion, or no row when no share is known."""
    return top_contenders(shares, 1).select("team", "share")


# -- publishing --------------------------------------------------------------------------

@dataclass
class PublishResult:
    """Outcome of one publish: rows as stored, teams left out (stored with them), rows written (kept in the commit log)."""

    predictions: DataFrame
    unmatched: DataFrame
    rows_written: int


class MissingEdition(LookupError):
    """The edition to publish for is not in the edition dimension."""


def publish_predictions(build: WarehouseBuild, wide: DataFrame, model_version: str,
                        competition: str = CURRENT_COMPETITION, year: int = CURRENT_YEAR,
                        predicted_at: dt.datetime | None = None,
                        columns: dict[str, str] | None = None) -> PublishResult:
    """Publish wide per-team probabilities as one (model version, edition) slice.

    Fails when the edition is missing. Teams whose canonical name is not a known country are
    returned as ``unmatched`` and not written. Only this version's rows for this edition change.
    """
    w = build.warehouse
    editions = w.read("dim_tournament_edition").where(
        (F.col("competition") == competition) & (F.col("year") == year)).select("edition_id").collect()
    if len(editions) != 1:
        raise MissingEdition(f"edition ({competition}, {year}) found {len(editions)} times in the dimension")
    edition_id = editions[0][0]
    columns = columns or {t: f"p_{t}" for t in TARGETS}
    matched, unmatched = match_countries(wide, build.feeds.team_aliases, w.read("dim_country"))
    # Repeated feature rows (or two spellings of one country) must not repeat a country's stage;
    # the larger probability stands for the country.
    long = (unpivot_stages(matched, ["country_id"], columns)
            .groupBy("country_id", "predicted_stage").agg(F.max("win_probability").alias("win_probability")))
    stamp = F.localtimestamp() if predicted_at is None else F.lit(predicted_at).cast("timestamp_ntz")
    rows = (long.withColumn("model_version", F.lit(model_version)).withColumn("edition_id", F.lit(edition_id))
            .withColumn("predicted_at", stamp))
    # Ids continue after those of all other slices, so they stay unique and a repeated publish gives the same ones.
    others = w.read("predictions").where(~((F.col("model_version") == model_version) & (F.col("edition_id") == edition_id)))
    taken = others.agg(F.max("prediction_id")).first()[0] or 0
    numbered = number_rows(rows, ["country_id", "predicted_stage", "win_probability"], "prediction_id", start=taken + 1)
    w.validate("predictions", numbered)
    written = w.replace_slice(numbered, model_version, edition_id, {"unmatched": unmatched.select("team", "canonical_name").distinct()})
    key = slice_key(model_version, edition_id)
    return PublishResult(w.predictions.read(key), w.predictions.read_report(key, "unmatched"), written)


def score_and_publish(build: WarehouseBuild, model_version: str, settings: BoosterSettings = BoosterSettings(),
                      competition: str = CURRENT_COMPETITION, year: int = CURRENT_YEAR,
                      predicted_at: dt.datetime | None = None) -> PublishResult:
    """Fit the stage models on all labelled rows, score the current field and publish it."""
    tf = build.feeds.team_features
    fm, models = fit_stage_models(tf, settings)
    field = tf.where((F.col("competition") == competition) & (F.col("version") == year))
    scored = score_rows(field, fm, models).select("team", *[f"p_{t}" for t in TARGETS])
    return publish_predictions(build, scored, model_version, competition, year, predicted_at)


def publish_stage_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Build countries and editions, then score and publish the current flagship field."""
    from matchfold.session import scratch_path
    build = WarehouseBuild(spark, root, scratch_path(spark, "warehouse"))
    build.build_dim_country()
    build.build_dim_edition()
    return score_and_publish(build, "gbt-v1").predictions
