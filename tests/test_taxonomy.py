import os

from boxwright import jobs
from boxwright.operators import taxonomy as tax
from helpers import MINI_CATALOG, write_tables


def _catalog(spark, scratch, id_rules=(), substring_rules=()):
    return write_tables(spark, os.path.join(scratch, "t"), catalog=MINI_CATALOG, id_rules=id_rules,
                        substring_rules=substring_rules)


def _map(spark, root, spec):
    return {r["source_id"]: r for r in jobs.resolve_class_map(spark, root, spec).collect()}


def test_exclusion_revived_by_merge_and_compaction(spark, scratch):
    root = _catalog(spark, scratch, id_rules=[("m", 1, 3, "bend", [3, 4], 1)])
    spec = tax.ClassMap(tax.Selection("exclude", (4,)), ("id", "m"), compact=True)
    m = _map(spark, root, spec)
    assert [m[i]["class_id"] for i in range(1, 7)] == [1, 2, 3, 3, 4, 5]
    assert m[4]["status"] == "remapped"


def test_absorbed_target(spark, scratch):
    root = _catalog(spark, scratch, id_rules=[("r", 1, 3, "bend right", [4], 1)])
    m = _map(spark, root, tax.ClassMap(remap=("id", "r")))
    assert m[3]["status"] == "remapped" and m[3]["mapped_id"] == 3 and m[3]["class_name"] == "bend right"
    assert m[4]["mapped_id"] == 3


def test_conflict_and_zero_based_rules(spark, scratch):
    rules = [("c", 1, 1, "x", [1, 2], 1), ("c", 2, 5, "y", [2], 1), ("z", 1, 6, "w", [0], 0)]
    root = _catalog(spark, scratch, id_rules=rules)
    m = _map(spark, root, tax.ClassMap(remap=("id", "c")))
    assert m[2]["status"] == "conflict" and m[2]["class_id"] is None
    z = _map(spark, root, tax.ClassMap(remap=("id", "z")))
    assert z[1]["mapped_id"] == 6 and z[6]["status"] == "remapped"


def test_inactive_rule_does_nothing(spark, scratch):
    root = _catalog(spark, scratch, id_rules=[("r", 1, 2, "merged", [1, 2], 1)])
    spec = tax.ClassMap(tax.Selection("include", ((3, 6),)), ("id", "r"))
    m = _map(spark, root, spec)
    assert m[1]["status"] == "excluded" and m[2]["status"] == "excluded" and m[3]["status"] == "kept"


def test_substring_rules_with_veto(spark, scratch):
    rules = [("g", 1, 1, "prohibitory", "(prohibitory)", "(digital)"), ("g", 2, 2, "digital", "(digital)", None),
             ("g", 3, 3, "danger", "(danger)", None)]
    root = _catalog(spark, scratch, substring_rules=rules)
    m = _map(spark, root, tax.ClassMap(remap=("substring", "g")))
    assert [m[i]["class_id"] for i in range(1, 5)] == [1, 2, 3, 3]
    assert m[5]["status"] == "excluded" and m[6]["status"] == "excluded"
    sup = {r["class_id"]: r["supercategory"] for r in
           tax.supercategories(jobs._ds(spark, root).resolution(tax.ClassMap(remap=("substring", "g")))).collect()}
    assert sup == {1: "prohibitory", 2: "digital", 3: "danger"}


def test_supercategory_from_name_and_duplicates(spark, scratch):
    root = write_tables(spark, os.path.join(scratch, "t"),
                        catalog=MINI_CATALOG + [(6, "car (object)"), (7, "goat (animal) ")])
    sup = {r["class_id"]: r["supercategory"] for r in jobs.supercategories(spark, root).collect()}
    assert sup[2] == "prohibitory" and sup[6] == "bridge" and sup[8] == "animal"
    dup = jobs.duplicate_class_names(spark, root).collect()
    assert [(r["name"], r["class_ids"]) for r in dup] == [("car (object)", [5, 7])]


def test_selection_ranges_and_bases(spark, scratch):
    root = _catalog(spark, scratch)
    sel = {r["source_id"]: r["selected"] for r in
           jobs.select_classes(spark, root, tax.Selection("include", (0, (2, 3)), id_base=0)).collect()}
    assert sel == {1: True, 2: False, 3: True, 4: True, 5: False, 6: False}
    everything = jobs.select_classes(spark, root, tax.Selection("exclude", ())).collect()
    assert all(r["selected"] for r in everything)


def test_merge_summary(spark, scratch):
    root = _catalog(spark, scratch, id_rules=[("m", 1, 3, "bend", [3, 4], 1)])
    rows = {r["mapped_id"]: r for r in jobs.merge_summary(spark, root, tax.ClassMap(remap=("id", "m"))).collect()}
    assert rows[3]["members"] == 2 and rows[3]["member_ids"] == [3, 4]
    assert rows[3]["classes_before"] == 6 and rows[3]["classes_after"] == 5
