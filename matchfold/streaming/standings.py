"""Group tables kept up to date while score reports and corrections arrive.

The state store holds the latest full-time report of every match, so a correction replaces the earlier
result and a late or repeated report changes nothing. A micro-batch stores the changed results and builds
the tables of the editions it touched anew from all their results: what an earlier report had added is
gone with it. Results of matches that nobody scheduled are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.plans.standings import GROUP, MATCH, final_reports, group_tables, scheduled_matches
from matchfold.streaming.snapshots import EDITION, _read_or_empty, replace_editions, run_to_end, upsert_editions

_edition = [T.StructField("competition", T.StringType()), T.StructField("year", T.LongType())]
RESULT_SCHEMA = T.StructType([T.StructField("team_a", T.StringType()), T.StructField("team_b", T.StringType()),
                              T.StructField("goals_a", T.LongType()), T.StructField("goals_b", T.LongType()), *_edition])
TABLE_SCHEMA = T.StructType([
    T.StructField("group_name", T.StringType()), T.StructField("team", T.StringType()), T.StructField("scheduled", T.LongType()),
    T.StructField("played", T.LongType()), T.StructField("points", T.LongType()), T.StructField("goals_for", T.LongType()),
    T.StructField("goals_against", T.LongType()), T.StructField("group_position", T.IntegerType()), *_edition])


class LiveStandings:
    """The tables that a stream of score reports maintains below ``root`` for one schedule."""

    def __init__(self, fixtures: DataFrame, aliases: DataFrame, root: str):
        self.spark, self.aliases, self.root = fixtures.sparkSession, aliases, root.rstrip("/")
        self.scheduled = scheduled_matches(fixtures, aliases)

    def on_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates = updates.select(*MATCH, "last.goals_a", "last.goals_b").checkpoint(eager=True)
        if updates.isEmpty():
            return
        results = upsert_editions(self.spark, updates, f"{self.root}/results", MATCH, RESULT_SCHEMA)
        touched = results.select(*EDITION).distinct()
        replace_editions(group_tables(self.scheduled.join(touched, EDITION, "left_semi"), results), f"{self.root}/tables")

    def start(self, reports: DataFrame):
        """The writer of the stream ``reports``; it resumes from its checkpoint below ``root``."""
        last = F.max(F.struct("reported_at", "report_id", "goals_a", "goals_b")).alias("last")
        return (final_reports(reports, self.aliases).groupBy(*MATCH).agg(last).writeStream.outputMode("update")
                .foreachBatch(self.on_batch).option("checkpointLocation", f"{self.root}/_checkpoint"))

    def results(self) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.root}/results", RESULT_SCHEMA)

    def tables(self) -> DataFrame:
        """The table of every group; editions without any result yet come from the schedule alone."""
        stored = _read_or_empty(self.spark, f"{self.root}/tables", TABLE_SCHEMA)
        waiting = self.scheduled.join(self.results().select(*EDITION).distinct(), EDITION, "left_anti")
        untouched = group_tables(waiting, self.spark.createDataFrame([], RESULT_SCHEMA))
        columns = [*GROUP, "team", "scheduled", "played", "points", "goals_for", "goals_against", "group_position"]
        return stored.select(*columns).unionByName(untouched.select(*columns))

    def unscheduled(self) -> DataFrame:
        """Results set aside because no group match of these teams is scheduled."""
        return self.results().join(self.scheduled, MATCH, "left_anti")


def stream_live_standings(spark: SparkSession, root: str) -> DataFrame:
    """The group tables after streaming every score report; results of unscheduled matches are stored beside them."""
    from matchfold.session import scratch_path
    from matchfold.sources.feeds import Feeds, stream_table
    feeds = Feeds(spark, root)
    live = LiveStandings(feeds.fixtures, feeds.team_aliases, scratch_path(spark, "standings"))
    run_to_end(live.start(stream_table(spark, root, "live_results")))
    live.unscheduled().write.parquet(f"{live.root}/unscheduled")
    return live.tables()
