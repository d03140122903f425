"""The end-to-end refresh: stage raw files, rebuild dimensions and facts, train the stage models
and publish predictions for the current field, as one restartable Spark job.

Every step fully replaces its outputs, so a step can always be run again. A small run log in
the warehouse folder records the run's load time and each finished step; a restarted run skips
finished steps and redoes the rest with the same load time, so the tables end exactly as one
uninterrupted run would leave them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.plans.forecast import score_and_publish
from matchfold.plans.model import BoosterSettings
from matchfold.plans.warehouse import WarehouseBuild
from matchfold.sources.feeds import read_if_present
from matchfold.sources.landing import FILE_KINDS, stage_files

STEPS = ["stage", "dim_country", "dim_edition", "dim_player", "fact_matches", "fact_player_stats",
         "fact_team_stats", "predictions"]

LOG_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("step", T.StringType()),
                           T.StructField("as_of", T.TimestampNTZType()),
                           T.StructField("finished_at", T.TimestampNTZType())])


class Refresh:
    """A restartable refresh of one warehouse folder from one feed folder."""

    def __init__(self, spark: SparkSession, feeds_root: str, warehouse_root: str, model_version: str = "gbt-v1",
                 settings: BoosterSettings = BoosterSettings()):
        self.spark = spark
        self.feeds_root = feeds_root
        self.root = warehouse_root.rstrip("/")
        self.model_version = model_version
        self.settings = settings

    @property
    def log_path(self) -> str:
        return f"{self.root}/_refresh_log"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/staging"

    def _log(self) -> list:
        found = read_if_present(self.spark, self.log_path, LOG_SCHEMA)
        return found.collect() if found is not None else []

    def _record(self, run_id: str, step: str, as_of: dt.datetime) -> None:
        row = self.spark.createDataFrame([(run_id, step, as_of, dt.datetime.now())], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.log_path)

    def _open_run(self) -> tuple[str, dt.datetime, set[str]]:
        """The unfinished run to resume (id, load time, finished steps), or a new run."""
        log = self._log()
        runs: dict[str, tuple[dt.datetime, set[str]]] = {}
        for r in log:
            as_of, done = runs.get(r["run_id"], (r["as_of"], set()))
            runs[r["run_id"]] = (as_of, done | ({r["step"]} if r["step"] != "start" else set()))
        for run_id, (as_of, done) in runs.items():
            if "predictions" not in done:
                return run_id, as_of, done
        run_id = uuid.uuid4().hex
        as_of = dt.datetime.now().replace(microsecond=0)
        self._record(run_id, "start", as_of)
        return run_id, as_of, set()

    def run(self, until: str | None = None) -> DataFrame:
        """Run (or resume) the refresh, stopping after step ``until`` when given."""
        run_id, as_of, done = self._open_run()
        build = WarehouseBuild(self.spark, self.feeds_root, self.root, load_date=as_of.date())
        actions = {
            "stage": lambda: stage_files(build.feeds.landing_files, self.staging_root),
            "dim_country": build.build_dim_country,
            "dim_edition": build.build_dim_edition,
            "dim_player": build.build_dim_player,
            "fact_matches": build.build_fact_matches,
            "fact_player_stats": build.build_fact_player_stats,
            "fact_team_stats": build.build_fact_team_stats,
            "predictions": lambda: score_and_publish(build, self.model_version, self.settings, predicted_at=as_of),
        }
        # Rebuilding a dimension empties its dependants, so once one step reruns, all later ones do too.
        rerun = False
        for step in STEPS:
            if step in done and not rerun:
                continue
            rerun = True
            actions[step]()
            self._record(run_id, step, as_of)
            if step == until:
                break
        return self.summary()

    def summary(self) -> DataFrame:
        """Rows and key range of every warehouse table, plus rows of every staging table."""
        build = WarehouseBuild(self.spark, self.feeds_root, self.root)
        out = build.warehouse.summary()
        for kind in FILE_KINDS:
            staged = read_if_present(self.spark, f"{self.staging_root}/stg_{kind}")
            if staged is not None:
                out = out.unionByName(staged.agg(
                    F.lit(f"stg_{kind}").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                    F.lit(None).cast("bigint").alias("min_key"), F.lit(None).cast("bigint").alias("max_key")))
        return out


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole refresh of the feeds in ``root`` into a fresh warehouse folder."""
    from matchfold.session import scratch_path
    return Refresh(spark, root, scratch_path(spark, "refresh")).run()


def resume_refresh_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Run a refresh that stops after the player dimension, then restart it to the end."""
    from matchfold.session import scratch_path
    refresh = Refresh(spark, root, scratch_path(spark, "refresh"))
    refresh.run(until="dim_player")
    return refresh.run()
