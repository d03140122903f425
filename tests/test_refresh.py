from conftest import data_dir
from matchfold.plans.model import BoosterSettings
from matchfold.plans.refresh import Refresh
from matchfold.sources.tables import CONTRACTS, Warehouse

# A few trees are enough here: the test is about restarting, not about the model.
SETTINGS = BoosterSettings(trees=5)
CLOCK_COLUMNS = {"stat_date", "predicted_at"}


def table_rows(spark, root, table):
    cols = [c for c in CONTRACTS[table].columns if c not in CLOCK_COLUMNS]
    return sorted(map(tuple, Warehouse(spark, root).read(table).select(*cols).collect()), key=repr)


def test_resumed_refresh_ends_like_a_clean_run(spark, tmp_path):
    root = data_dir("sf0.001")
    clean_root, resumed_root = str(tmp_path / "clean"), str(tmp_path / "resumed")
    clean = Refresh(spark, root, clean_root, settings=SETTINGS).run().collect()
    stopped = Refresh(spark, root, resumed_root, settings=SETTINGS)
    stopped.run(until="fact_matches")
    partial = {r.table_name: r.rows for r in stopped.summary().collect()}
    assert partial["fact_player_stats"] == 0 and partial["predictions"] == 0
    resumed = stopped.run()
    assert sorted(map(tuple, clean)) == sorted(map(tuple, resumed.collect()))
    for table in CONTRACTS:
        assert table_rows(spark, clean_root, table) == table_rows(spark, resumed_root, table), table
    rows = {r.table_name: r.rows for r in resumed.collect()}
    assert rows["predictions"] > 0 and rows["stg_players"] > 0


def test_a_second_run_replaces_everything(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "w")
    first = sorted(map(tuple, Refresh(spark, root, out, settings=SETTINGS).run().collect()))
    second = sorted(map(tuple, Refresh(spark, root, out, settings=SETTINGS).run().collect()))
    assert first == second
