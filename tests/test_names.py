from matchfold.operators.names import audit_aliases, canonicalize, prepare_aliases
from matchfold.plans.quality import repair_names

# Made-up alias rows for the test.
ALIASES = [("Vigalna", "Vígalna"), (" Vígalna", "Vígalna"), ("NOLUYA", "Noluya"),
           ("The N. Rosteriha", "N. Rosteriha"), ("N. Rosteriha", "North Rosteriha"), ("Lomi", "Lomi"),
           ("Jotorm?r", "Jotormár"), ("Marøs", "Marøs")]


def aliases(spark, rows=ALIASES):
    return spark.createDataFrame(rows, "raw_name string, canonical_name string")


def test_one_exact_hop(spark):
    names = ["Vigalna", " Vígalna", "vigalna", "Vigalna ", "NOLUYA", "Noluya", "The N. Rosteriha", "Unknown"]
    df = spark.createDataFrame([(n,) for n in names], "team string")
    out = canonicalize(df, "team", prepare_aliases(aliases(spark)), out="canon", mapped="mapped")
    got = {r.team: (r.canon, r.mapped) for r in out.collect()}
    assert got["Vigalna"] == ("Vígalna", True)
    assert got[" Vígalna"] == ("Vígalna", True)
    assert got["vigalna"] == ("vigalna", False)
    assert got["Vigalna "] == ("Vigalna ", False)
    assert got["The N. Rosteriha"] == ("N. Rosteriha", True)  # one hop only
    assert got["Unknown"] == ("Unknown", False)
    assert out.count() == len(names)


def test_duplicate_alias_does_not_multiply_rows(spark):
    dup = aliases(spark, ALIASES + [("NOLUYA", "Noluya Republic")])
    df = spark.createDataFrame([("NOLUYA",), ("NOLUYA",)], "team string")
    out = canonicalize(df, "team", prepare_aliases(dup), out="canon")
    assert [r.canon for r in out.collect()] == ["Noluya", "Noluya"]


def test_alias_audit(spark):
    rows = ALIASES + [(None, "X"), ("Y", None), ("Lomi", "Lomi")]
    got = sorted(((r.raw_name, r.canonical_name, r.issue) for r in audit_aliases(aliases(spark, rows)).collect()), key=repr)
    assert ("The N. Rosteriha", "N. Rosteriha", "chained") in got
    assert (None, "X", "null_raw") in got
    assert ("Y", None, "null_canonical") in got
    assert got.count(("Lomi", "Lomi", "duplicate_raw")) == 2
    assert not any(issue == "chained" and raw == canon for raw, canon, issue in got)
    assert not any(r[0] == "Vigalna" for r in got)


def test_repair_damaged_names(spark):
    names = ["Jotorm?r", "Jotormar", "Jotormár", "jotorm?r", "Mar?s", "Marøs", "Urlu", None, "Jotorm?rr"]
    df = spark.createDataFrame([(n,) for n in names], "team string")
    out = repair_names(df, "team", aliases(spark), "fixed")
    got = [(r.team, r.fixed) for r in out.collect()]
    assert sorted(got, key=repr) == sorted([
        ("Jotorm?r", "Jotormár"), ("Jotormar", "Jotormár"), ("Jotormár", "Jotormár"), ("jotorm?r", "jotorm?r"),
        ("Mar?s", "Marøs"), ("Marøs", "Marøs"), ("Urlu", "Urlu"), (None, None), ("Jotorm?rr", "Jotorm?rr")], key=repr)


def test_only_letters_are_repaired(spark):
    # Made-up names with a dash outside ASCII and with signs that are wildcards in patterns.
    known = aliases(spark, [("x", "Lár–Upo"), ("x", "Te_mé"), ("x", "100%ö"), ("x", "A–B"), ("x", "B\\\\é"), ("x", "")])
    names = ["L?r–Upo", "L?r-Upo", "Te_m?", "Texm?", "100%?", "1000?", "A-B", "B\\\\?", ""]
    out = repair_names(spark.createDataFrame([(n,) for n in names], "team string"), "team", known, "fixed")
    assert {r.team: r.fixed for r in out.collect()} == dict(zip(names, ["Lár–Upo", "L?r-Upo", "Te_mé", "Texm?", "100%ö", "1000?", "A-B", "B\\\\é", ""]))


def test_alias_table_from_literals_is_checked(spark):
    import pytest
    from matchfold.operators.keys import ContractViolation
    from matchfold.operators.names import alias_table
    assert alias_table(spark, [("USA", "United States"), ("Czechia", "Czech Republic")]).count() == 2
    with pytest.raises(ContractViolation):
        alias_table(spark, [("USA", "United States"), ("USA", "America")])
