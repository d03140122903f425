import pytest
from pyspark.sql import functions as F

from matchfold.operators.keys import ContractViolation, check_keys, number_rows, number_within_groups, orphans


def test_number_rows_is_dense_ordered_and_partition_independent(spark):
    rows = [(f"n{i % 37}", i % 5 if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, v int")
    results = []
    for parts in (1, 7, 31):
        numbered = number_rows(df.repartition(parts), ["name", "v"], "id").collect()
        ids = sorted(r.id for r in numbered)
        assert ids == list(range(1, 501))
        order = sorted(numbered, key=lambda r: r.id)
        keys = [(r.name, -1 if r.v is None else r.v) for r in order]
        assert keys == sorted(keys)
        results.append(sorted((r.id, r.name, r.v) for r in numbered))
    assert results[0] == results[1] == results[2]


def test_number_rows_handles_a_hot_repeated_row(spark):
    # A third of the rows are one repeated value; keys stay unique and consecutive.
    rows = [("hot",)] * 400 + [(f"k{i}",) for i in range(800)]
    df = spark.createDataFrame(rows, "name string")
    numbered = number_rows(df, ["name"], "id", start=10, partitions=8)
    ids = sorted(r.id for r in numbered.collect())
    assert ids == list(range(10, 1210))


def test_number_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 1), ("a", 2), ("b", 0)], "g string, v int")
    got = sorted((r.g, r.v, r.k) for r in number_within_groups(df, ["g"], ["v"], "k").collect())
    assert got == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 0, 0), ("b", 1, 1)]


def test_check_keys(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    check_keys(ok, ["id"], ["name"])
    with pytest.raises(ContractViolation):
        check_keys(spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string"), ["id"])
    with pytest.raises(ContractViolation):
        check_keys(spark.createDataFrame([(1, None)], "id long, name string"), ["id"], ["name"])


def test_orphans_allow_null_references(spark):
    parent = spark.createDataFrame([("GC", 2022)], "competition string, year long")
    child = spark.createDataFrame([("GC", 2022), ("GC", 2026), (None, 2026), ("GC", None)],
                                  "competition string, year long")
    got = orphans(child, parent, [("competition", "competition"), ("year", "year")]).collect()
    assert [(r.competition, r.year) for r in got] == [("GC", 2026)]
    assert orphans(child.where(F.lit(False)), parent, [("year", "year")]).count() == 0


def test_running_total_is_an_exclusive_prefix_sum(spark):
    from matchfold.operators.keys import running_total
    rows = [(i % 3, i, i % 4) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, o int, v int").repartition(5)
    got = {(r.g, r.o): r.before for r in running_total(df, ["g", "o"], "v", "before", partitions=7).collect()}
    total = 0
    for g, o, v in sorted(rows):
        assert got[(g, o)] == total
        total += v
