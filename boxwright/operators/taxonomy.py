"""Class taxonomy: selection, remapping by id or name substring, compaction.

Id spaces are kept apart: ``raw_id`` is the 0-based id stored in annotations,
``source_id = raw_id + 1`` is the space of selection lists and rules,
``mapped_id`` is a rule target (one hop, never transitive), and ``class_id``
is the final id (the dense rank of ``mapped_id`` when compacting).

Every table here is derived from the class catalog, whose size is bounded by
the number of classes, so these are small driver-independent jobs; the box
tables are only ever joined against the resulting class map.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.functions.text import strip_parentheses, supercategory_from_name
from boxwright.operators.common import with_scalars

# Rule sets are configuration; beyond this many rules a substring remap is
# refused rather than compiled into one expression.
MAX_SUBSTRING_RULES = 10_000

INCLUDED = ("kept", "remapped")


@dataclass(frozen=True)
class Selection:
    """Include or exclude listed ids and inclusive ranges ``(a, b)``.

    ``mode`` None selects every class.  ``id_base`` 1 means source ids,
    0 means raw (0-based) ids.
    """

    mode: str | None = None
    ids: tuple = ()
    id_base: int = 1

    def __post_init__(self):
        if self.mode not in (None, "include", "exclude"):
            raise ValueError("mode must be None, 'include' or 'exclude'")
        if self.id_base not in (0, 1):
            raise ValueError("id_base must be 0 or 1")
        for item in self.ids:
            if isinstance(item, (list, tuple)):
                if len(item) != 2 or not all(isinstance(v, int) for v in item) or item[0] > item[1]:
                    raise ValueError(f"bad id range {item!r}")
            elif not isinstance(item, int) or isinstance(item, bool):
                raise ValueError(f"bad id {item!r}")


@dataclass(frozen=True)
class ClassMap:
    """Selection, optional remap (``('id', rule_set)`` or ``('substring', rule_set)``)
    and optional compaction."""

    selection: Selection = field(default_factory=Selection)
    remap: tuple[str, str] | None = None
    compact: bool = False

    def __post_init__(self):
        if self.remap is not None and self.remap[0] not in ("id", "substring"):
            raise ValueError("remap kind must be 'id' or 'substring'")


def read_class_catalog(class_catalog: DataFrame) -> DataFrame:
    """``(source_id, raw_id, name)`` with ``source_id = class_id + 1``."""
    return class_catalog.select(
        (F.col("class_id") + 1).cast("int").alias("source_id"),
        F.col("class_id").cast("int").alias("raw_id"),
        "name",
    )


def _selection_predicate(selection: Selection) -> Column:
    shift = 1 if selection.id_base == 0 else 0
    sid = F.col("source_id")
    cond = F.lit(False)
    singles = [v + shift for v in selection.ids if not isinstance(v, (list, tuple))]
    if singles:
        cond = cond | sid.isin(singles)
    for a, b in (v for v in selection.ids if isinstance(v, (list, tuple))):
        cond = cond | sid.between(a + shift, b + shift)
    return cond


def select_classes(catalog: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """``catalog`` plus ``selected``."""
    if selection.mode is None:
        selected = F.lit(True)
    elif selection.mode == "include":
        selected = _selection_predicate(selection)
    else:
        selected = ~_selection_predicate(selection)
    return catalog.select("*", selected.alias("selected"))


def remap_by_id(selected: DataFrame, id_rules: DataFrame, rule_set: str) -> DataFrame:
    """Rename or merge classes with one id rule set.

    A rule is active when any of its old ids is selected; an active rule maps
    all its old ids, even unselected ones.  A selected class that no active
    rule lists but that is an active rule's target is absorbed into it.  A
    class listed by two active rules is a conflict.
    """
    rules = id_rules.where(F.col("rule_set") == rule_set).dropDuplicates(["rule_pos"])
    members = (rules.select("rule_pos", "new_id", "new_name", "id_base", F.explode("old_ids").alias("old_id"))
               .select("rule_pos", "new_id", "new_name",
                       (F.col("old_id") + F.when(F.col("id_base") == 0, 1).otherwise(0)).cast("int").alias("old_source"))
               .dropDuplicates(["rule_pos", "old_source"]))
    chosen = selected.where("selected").select(F.col("source_id").alias("old_source"))
    active = members.join(chosen, "old_source", "left_semi").select("rule_pos").distinct()
    active_members = members.join(active, "rule_pos", "left_semi")
    listed = (active_members.groupBy("old_source")
              .agg(F.count_distinct("rule_pos").alias("n_rules"),
                   F.min_by(F.struct("new_id", "new_name"), "rule_pos").alias("rule"))
              .withColumnRenamed("old_source", "source_id"))
    targets = (rules.join(active, "rule_pos", "left_semi")
               .groupBy(F.col("new_id").alias("source_id"))
               .agg(F.min_by("new_name", "rule_pos").alias("target_name")))
    joined = selected.join(listed, "source_id", "left").join(targets, "source_id", "left")
    is_listed = F.col("n_rules").isNotNull()
    absorbed = ~is_listed & F.col("selected") & F.col("target_name").isNotNull()
    status = (F.when(F.col("n_rules") > 1, "conflict")
              .when(is_listed, "remapped")
              .when(absorbed, "remapped")
              .when(F.col("selected"), "kept")
              .otherwise("excluded"))
    mapped_id = (F.when(F.col("n_rules") > 1, F.lit(None))
                 .when(is_listed, F.col("rule.new_id"))
                 .when(F.col("selected"), F.col("source_id")))
    mapped_name = (F.when(F.col("n_rules") > 1, F.lit(None))
                   .when(is_listed, F.col("rule.new_name"))
                   .when(absorbed, F.col("target_name"))
                   .when(F.col("selected"), F.col("name")))
    return joined.select(
        "source_id", "raw_id", "name", "selected",
        mapped_id.cast("int").alias("mapped_id"),
        mapped_name.cast("string").alias("mapped_name"),
        F.lit(None).cast("string").alias("rule_substring"),
        status.alias("status"),
    )


def _substring_rules(substring_rules: DataFrame, rule_set: str) -> list:
    rows = (substring_rules.where(F.col("rule_set") == rule_set)
            .dropDuplicates(["rule_pos"]).orderBy("rule_pos")
            .limit(MAX_SUBSTRING_RULES + 1).collect())
    if len(rows) > MAX_SUBSTRING_RULES:
        raise ValueError(f"rule set {rule_set!r} has more than {MAX_SUBSTRING_RULES} rules")
    return rows


def remap_by_substring(selected: DataFrame, substring_rules: DataFrame, rule_set: str) -> DataFrame:
    """Group selected classes by literal, case-sensitive substrings of their names.

    Rules are tried in ``rule_pos`` order; a veto substring skips only its own
    rule.  The rule set (configuration, size-checked) becomes one ``CASE``
    expression, so matching stays inside generated code.
    """
    match = None
    for r in _substring_rules(substring_rules, rule_set):
        cond = F.col("name").contains(F.lit(r["substring"]))
        if r["exclude"] is not None:
            cond = cond & ~F.col("name").contains(F.lit(r["exclude"]))
        value = F.struct(F.lit(r["new_id"]).cast("int").alias("new_id"),
                         F.lit(r["new_name"]).alias("new_name"),
                         F.lit(r["substring"]).alias("substring"))
        match = F.when(cond, value) if match is None else match.when(cond, value)
    if match is None:
        match = F.lit(None).cast("struct<new_id:int,new_name:string,substring:string>")
    staged = selected.withColumn("_m", F.when(F.col("selected"), match))
    hit = F.col("_m").isNotNull()
    return staged.select(
        "source_id", "raw_id", "name", "selected",
        F.col("_m.new_id").alias("mapped_id"),
        F.col("_m.new_name").alias("mapped_name"),
        F.col("_m.substring").alias("rule_substring"),
        F.when(hit, "remapped").otherwise("excluded").alias("status"),
    )


def resolve_class_map(class_catalog: DataFrame, id_rules: DataFrame | None = None,
                      substring_rules: DataFrame | None = None,
                      spec: ClassMap = ClassMap()) -> DataFrame:
    """One row per catalog class: ``source_id, raw_id, name, selected, mapped_id,
    mapped_name, rule_substring, status, class_id, class_name``."""
    selected = select_classes(read_class_catalog(class_catalog), spec.selection)
    if spec.remap is None:
        mapped = selected.select(
            "source_id", "raw_id", "name", "selected",
            F.when(F.col("selected"), F.col("source_id")).alias("mapped_id"),
            F.when(F.col("selected"), F.col("name")).alias("mapped_name"),
            F.lit(None).cast("string").alias("rule_substring"),
            F.when(F.col("selected"), "kept").otherwise("excluded").alias("status"))
    elif spec.remap[0] == "id":
        mapped = remap_by_id(selected, id_rules, spec.remap[1])
    else:
        mapped = remap_by_substring(selected, substring_rules, spec.remap[1])
    included = F.col("status").isin(*INCLUDED)
    if spec.compact:
        ids = mapped.where(included).select("mapped_id").distinct()
        # The catalog bounds this table; ranking it in one task is cheap.
        ranks = ids.select("mapped_id", F.dense_rank().over(Window.orderBy("mapped_id")).cast("int").alias("_rank"))
        mapped = mapped.join(F.broadcast(ranks), "mapped_id", "left")
        class_id = F.when(included, F.col("_rank"))
    else:
        class_id = F.when(included, F.col("mapped_id"))
    return mapped.select(
        "source_id", "raw_id", "name", "selected", "mapped_id", "mapped_name", "rule_substring", "status",
        class_id.cast("int").alias("class_id"),
        F.when(included, F.col("mapped_name")).alias("class_name"),
    )


def included_classes(resolution: DataFrame) -> DataFrame:
    return resolution.where(F.col("status").isin(*INCLUDED))


def merge_summary(resolution: DataFrame) -> DataFrame:
    """Members per mapped id, with class counts before and after the remap."""
    inc = included_classes(resolution)
    per_target = inc.groupBy("mapped_id").agg(
        F.min("mapped_name").alias("mapped_name"),
        F.count(F.lit(1)).cast("int").alias("members"),
        F.sort_array(F.collect_list("source_id")).alias("member_ids"))
    counts = resolution.agg(
        F.count_if(F.col("selected")).cast("int").alias("classes_before"),
        F.count_distinct(F.when(F.col("status").isin(*INCLUDED), F.col("mapped_id"))).cast("int")
        .alias("classes_after"))
    return with_scalars(per_target, counts).select(
        "mapped_id", "mapped_name", "members", "member_ids", "classes_before", "classes_after")


def class_audit(resolution: DataFrame) -> DataFrame:
    """Every catalog class once: included or not, with original name and final id."""
    return resolution.select(
        "source_id", F.col("name").alias("original_name"),
        F.col("status").isin(*INCLUDED).alias("included"),
        F.col("class_id").alias("final_id"))


def class_id_mapping(resolution: DataFrame) -> DataFrame:
    """Old (source) id to final id for every included class."""
    return included_classes(resolution).select(
        F.col("source_id").alias("old_id"), F.col("class_id").alias("new_id"))


def duplicate_class_names(resolution: DataFrame) -> DataFrame:
    """Final names held by two or more final ids (byte-wise comparison)."""
    pairs = included_classes(resolution).select("class_id", "class_name").distinct()
    return (pairs.groupBy(F.col("class_name").alias("name"))
            .agg(F.sort_array(F.collect_list("class_id")).alias("class_ids"))
            .where(F.size("class_ids") >= 2))


def _supercategory() -> Column:
    return F.when(F.col("rule_substring").isNotNull(), strip_parentheses(F.col("rule_substring"))) \
        .otherwise(supercategory_from_name(F.col("class_name")))


def supercategories(resolution: DataFrame) -> DataFrame:
    """``(class_id, class_name, supercategory)`` per distinct final class."""
    return (included_classes(resolution)
            .groupBy("class_id", "class_name")
            .agg(F.min(_supercategory()).alias("supercategory")))


def coco_categories(resolution: DataFrame) -> DataFrame:
    """COCO categories: one per final class, named after its smallest source id."""
    rows = included_classes(resolution).select("class_id", "source_id", "class_name",
                                               _supercategory().alias("supercategory"))
    return (rows.groupBy("class_id")
            .agg(F.min_by(F.struct("class_name", "supercategory"), "source_id").alias("c"))
            .select(F.col("class_id").alias("id"), F.col("c.class_name").alias("name"),
                    F.col("c.supercategory").alias("supercategory")))


def class_names(resolution: DataFrame) -> DataFrame:
    """``(class_id, class_name)`` per final class, the name of its smallest source id."""
    return coco_categories(resolution).select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))


def parse_id_list(items: Sequence) -> tuple:
    """Normalise a list of ids and ``[a, b]`` ranges into a tuple."""
    return tuple(tuple(v) if isinstance(v, (list, tuple)) else v for v in items)


# --- reference SQL (DuckDB dialect) for the default class map ---------------------
# Each statement restates a job with default parameters over the input tables
# registered as views; tests compare the jobs with them.

READ_CLASS_CATALOG_SQL = """
SELECT class_id + 1 AS source_id, class_id AS raw_id, name FROM class_catalog
"""

SELECT_CLASSES_SQL = """
SELECT class_id + 1 AS source_id, name, TRUE AS selected FROM class_catalog
"""

RESOLVE_CLASS_MAP_SQL = """
SELECT class_id + 1 AS source_id, name, class_id + 1 AS mapped_id, class_id + 1 AS class_id,
       name AS class_name, 'kept' AS status
FROM class_catalog
"""

CLASS_AUDIT_SQL = """
SELECT class_id + 1 AS source_id, name AS original_name, TRUE AS included, class_id + 1 AS final_id
FROM class_catalog
"""

CLASS_ID_MAPPING_SQL = """
SELECT class_id + 1 AS old_id, class_id + 1 AS new_id FROM class_catalog
"""

DUPLICATE_CLASS_NAMES_SQL = """
SELECT name, list(class_id + 1 ORDER BY class_id) AS class_ids
FROM class_catalog GROUP BY name HAVING count(*) >= 2
"""

SUPERCATEGORIES_SQL = r"""
SELECT class_id + 1 AS class_id, name AS class_name,
       CASE WHEN regexp_matches(name, '\(([^()]*)\)\s*$')
            THEN regexp_extract(name, '\(([^()]*)\)\s*$', 1) ELSE name END AS supercategory
FROM class_catalog
"""

COCO_CATEGORIES_SQL = r"""
SELECT class_id + 1 AS id, name,
       CASE WHEN regexp_matches(name, '\(([^()]*)\)\s*$')
            THEN regexp_extract(name, '\(([^()]*)\)\s*$', 1) ELSE name END AS supercategory
FROM class_catalog
"""

# Id remap with the rule set 'near_identical' (every class selected).
REMAP_BY_NEAR_IDENTICAL_IDS_SQL = """
WITH rules AS (
  SELECT DISTINCT rule_pos, new_id, new_name, old_ids, id_base FROM id_rules WHERE rule_set = 'near_identical'
), members AS (
  SELECT DISTINCT rule_pos, new_id, new_name,
         CAST(unnest(old_ids) + CASE WHEN id_base = 0 THEN 1 ELSE 0 END AS INTEGER) AS old_source
  FROM rules
), cat AS (
  SELECT class_id + 1 AS source_id, name FROM class_catalog
), active AS (
  SELECT DISTINCT rule_pos FROM members WHERE old_source IN (SELECT source_id FROM cat)
), listed AS (
  SELECT old_source AS source_id, count(DISTINCT rule_pos) AS n_rules,
         arg_min(new_id, rule_pos) AS nid, arg_min(new_name, rule_pos) AS nname
  FROM members WHERE rule_pos IN (SELECT rule_pos FROM active) GROUP BY old_source
), targets AS (
  SELECT new_id AS source_id, arg_min(new_name, rule_pos) AS tname
  FROM rules WHERE rule_pos IN (SELECT rule_pos FROM active) GROUP BY new_id
)
SELECT c.source_id, c.name,
       CASE WHEN l.n_rules > 1 THEN NULL WHEN l.n_rules = 1 THEN l.nid ELSE c.source_id END AS mapped_id,
       CASE WHEN l.n_rules > 1 THEN NULL WHEN l.n_rules = 1 THEN l.nname
            WHEN t.tname IS NOT NULL THEN t.tname ELSE c.name END AS mapped_name,
       CASE WHEN l.n_rules > 1 THEN 'conflict' WHEN l.n_rules = 1 THEN 'remapped'
            WHEN t.tname IS NOT NULL THEN 'remapped' ELSE 'kept' END AS status
FROM cat c LEFT JOIN listed l USING (source_id) LEFT JOIN targets t USING (source_id)
"""

MERGE_SUMMARY_NEAR_IDENTICAL_SQL = """
WITH m AS (""" + REMAP_BY_NEAR_IDENTICAL_IDS_SQL + """)
SELECT mapped_id, min(mapped_name) AS mapped_name, CAST(count(*) AS INTEGER) AS members,
       list(source_id ORDER BY source_id) AS member_ids,
       CAST((SELECT count(*) FROM class_catalog) AS INTEGER) AS classes_before,
       CAST((SELECT count(DISTINCT mapped_id) FROM m WHERE status IN ('kept', 'remapped')) AS INTEGER)
         AS classes_after
FROM m WHERE status IN ('kept', 'remapped') GROUP BY mapped_id
"""

# Substring remap with the rule set 'groups' (every class selected).
REMAP_BY_GROUP_SUBSTRINGS_SQL = """
WITH r AS (
  SELECT DISTINCT rule_pos, new_id, new_name, substring, exclude FROM substring_rules WHERE rule_set = 'groups'
), m AS (
  SELECT c.class_id, min(r.rule_pos) AS rp
  FROM class_catalog c JOIN r
    ON contains(c.name, r.substring) AND (r.exclude IS NULL OR NOT contains(c.name, r.exclude))
  GROUP BY c.class_id
)
SELECT c.class_id + 1 AS source_id, c.name, r.new_id AS mapped_id, r.new_name AS mapped_name,
       r.substring AS rule_substring, CASE WHEN m.rp IS NULL THEN 'excluded' ELSE 'remapped' END AS status
FROM class_catalog c LEFT JOIN m USING (class_id) LEFT JOIN r ON r.rule_pos = m.rp
"""
