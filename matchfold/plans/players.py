"""Players with a history: who was registered where and when, and whose the reported figures are.

Registrations carry a lasting person id, so a person keeps one identity through transfers and changes of
name. Player figures carry none; they are tied to the person whose registration fits at the time of the
figures, and only where exactly one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchfold.operators.keys import running_totals
from matchfold.operators.latest import SNAPSHOT_KEY, latest_snapshots, pick_max
from matchfold.operators.names import canonicalize, prepare_aliases
from matchfold.plans.warehouse import ALIAS_CTE, LATEST_SNAPSHOTS_CTE
from matchfold.sources.feeds import Feeds

#: What a registration says about a person; a change in any of these begins a new row of the history.
ATTRIBUTES = ["player", "date_of_birth", "country_name", "position", "club"]


def player_history(registrations: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per person and span without a change: the attributes, valid_from, valid_to (null for the
    last) and is_current.

    Of several registrations of a person at one time the one with the highest id counts. Unchanged
    registrations extend the row before them, and a return to a former club is a new row. Neither the order
    in which registrations arrive nor repeated ones matter.
    """
    last = pick_max(registrations, ["person_id", "registered_at"], [F.col("registration_id")],
                    ["player", "birth_date", "team_country", "position", "club"])
    named = (canonicalize(last, "team_country", prepare_aliases(aliases), out="country_name")
             .withColumnRenamed("birth_date", "date_of_birth").withColumn("now", F.struct(*ATTRIBUTES)))
    # A window holds the registrations of one person.
    person = Window.partitionBy("person_id").orderBy("registered_at")
    begins = named.withColumn("before", F.lag("now").over(person)).where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return (begins.withColumn("valid_to", F.lead("registered_at").over(person))
            .select("person_id", *ATTRIBUTES, F.col("registered_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


def identified_figures(figures: DataFrame, history: DataFrame, aliases: DataFrame) -> DataFrame:
    """The figures (SNAPSHOT_KEY, as_of, ...) with ``candidates``, the persons whose row of the history fits
    at that time, and ``person_id``, the person if there is exactly one.

    A row fits with the same player, club (two nulls are equal) and canonical country. Figures and spans are
    not paired: beginnings and ends of spans and figures are put in one order by player, country, club and
    time, and running sums tell how many spans are open at each figure, and whose when it is one. A name that
    very many people share thus costs no more than others, and each row of figures stays one row.
    """
    who, when = ["player", "country_name", "club"], ["at", "kind"]
    # Ends come before beginnings and both before figures of the same time. A span without an end ends after all figures.
    no_end = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    edge = lambda kind, at, sign: F.struct(F.lit(kind).alias("kind"), at.alias("at"), F.lit(sign).cast("bigint").alias("open"),
                                           (F.col("person_id") * sign).cast("decimal(38,0)").alias("ids"))
    spans = history.select(*who, F.explode(F.array(edge(1, F.col("valid_from"), 1), edge(0, F.coalesce("valid_to", no_end), -1))).alias("edge"))
    named = canonicalize(figures, "team_country", prepare_aliases(aliases), out="country_name")
    payload = [c for c in named.columns if c not in who]
    asked = named.select(*who, F.lit(2).alias("kind"), F.col("as_of").alias("at"), F.struct(*payload).alias("row"))
    events = spans.select(*who, "edge.*").unionByName(asked, allowMissingColumns=True)
    told = running_totals(events, [*who, *when], {"candidates": "open", "sum_of_ids": "ids"}).where(F.col("kind") == 2)
    return told.select("player", "club", "row.*", "candidates", F.when(F.col("candidates") == 1, F.col("sum_of_ids").cast("bigint")).alias("person_id"))


def build_player_history(spark: SparkSession, root: str) -> DataFrame:
    """The player dimension with a history, from the registrations in ``root``."""
    feeds = Feeds(spark, root)
    return player_history(feeds.player_registrations, feeds.team_aliases)


def identify_snapshot_players(spark: SparkSession, root: str) -> DataFrame:
    """The latest figures of every player with the person they belong to."""
    feeds = Feeds(spark, root)
    figures = latest_snapshots(feeds.player_stats, ["goals", "as_of"])
    return (identified_figures(figures, player_history(feeds.player_registrations, feeds.team_aliases), feeds.team_aliases)
            .select(*SNAPSHOT_KEY, "goals", "candidates", "person_id"))


# -- reference SQL -------------------------------------------------------------------------

HISTORY_CTE = f"""{ALIAS_CTE},
registered AS (
  SELECT person_id, registered_at, player, birth_date AS date_of_birth, coalesce(a.canonical_name, team_country) AS country_name, position, club
  FROM player_registrations r LEFT JOIN alias a ON r.team_country = a.raw_name
  QUALIFY row_number() OVER (PARTITION BY person_id, registered_at ORDER BY registration_id DESC) = 1),
marked AS (
  SELECT *, lag(registered_at) OVER w IS NULL OR lag(player) OVER w IS DISTINCT FROM player OR lag(date_of_birth) OVER w IS DISTINCT FROM date_of_birth
            OR lag(country_name) OVER w IS DISTINCT FROM country_name OR lag(position) OVER w IS DISTINCT FROM position
            OR lag(club) OVER w IS DISTINCT FROM club AS begins
  FROM registered WINDOW w AS (PARTITION BY person_id ORDER BY registered_at)),
history AS (
  SELECT person_id, player, date_of_birth, country_name, position, club, registered_at AS valid_from,
         lead(registered_at) OVER (PARTITION BY person_id ORDER BY registered_at) AS valid_to
  FROM marked WHERE begins)"""

PLAYER_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT *, valid_to IS NULL AS is_current FROM history"

IDENTIFIED_PLAYERS_SQL = f"""WITH {HISTORY_CTE}, {LATEST_SNAPSHOTS_CTE},
figures AS (SELECT row_number() OVER () AS n, s.*, coalesce(a.canonical_name, s.team_country) AS country_name
            FROM snap s LEFT JOIN alias a ON s.team_country = a.raw_name),
fits AS (SELECT f.n, count(DISTINCT h.person_id) AS candidates, min(h.person_id) AS person_id
         FROM figures f JOIN history h ON f.player = h.player AND f.country_name = h.country_name AND f.club IS NOT DISTINCT FROM h.club
          AND h.valid_from <= f.as_of AND (h.valid_to IS NULL OR f.as_of < h.valid_to) GROUP BY f.n)
SELECT player, team_country, position, club, competition, year, goals, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN person_id END AS person_id
FROM figures LEFT JOIN fits USING (n)"""
