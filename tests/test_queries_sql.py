"""Each report compared with the same question asked in SQL over the same tables."""

import pytest

from conftest import data_dir
from matchfold.plans import quality, warehouse
from oracle import assert_same, duck

WAREHOUSE = [
    (warehouse.country_dimension, warehouse.DIM_COUNTRY_SQL),
    (warehouse.edition_dimension, warehouse.DIM_EDITION_SQL),
    (warehouse.player_dimension, warehouse.DIM_PLAYER_SQL),
    (warehouse.match_facts, warehouse.FACT_MATCHES_SQL),
    (warehouse.player_stat_facts, warehouse.FACT_PLAYER_STATS_SQL),
    (warehouse.team_stat_facts, warehouse.FACT_TEAM_STATS_SQL),
]


#: Ids of facts are unique numbers in any order.
FACT_IDS = {"match_id", "stat_id", "team_stat_id"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", WAREHOUSE, ids=[c[0].__name__ for c in WAREHOUSE])
def test_warehouse_table_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    found = job(spark, root)
    ids = [c for c in found.columns if c in FACT_IDS]
    assert_same(found.drop(*ids), duck(root), sql)
    for column in ids:
        assert sorted(r[0] for r in found.select(column).collect()) == list(range(1, found.count() + 1))
