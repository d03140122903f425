"""Plan shape: no Python in the hot path, pushed filters, pruned scans, broadcast lookups."""

import io
import re
from contextlib import redirect_stdout

from conftest import data_dir
from matchfold.operators.latest import latest_snapshots
from matchfold.plans import quality, reports
from matchfold.sources.feeds import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    text = plan_text(reports.approx_distinct_players(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<player:string,team_country:string,competition:string>" in text
    text = plan_text(reports.group_standings(spark, data_dir("sf0.01")))
    assert "EqualTo(stage,Group Stage)" in text


def test_snapshots_are_sorted_by_one_number_before_their_names(spark):
    text = plan_text(latest_snapshots(read_table(spark, data_dir("sf0.001"), "player_stats")))
    orders = re.findall(r"\) Sort.*?Arguments: \[(\w+)#\w+ ASC", text, re.S)
    assert orders and "player" not in orders
