import duckdb
import pytest

from boxwright import jobs
from boxwright.operators import taxonomy
from boxwright.sinks import exports
from boxwright.sources import split_lists

CASES = {
    "read_class_catalog": (jobs.read_class_catalog, taxonomy.READ_CLASS_CATALOG_SQL),
    "select_classes": (jobs.select_classes, taxonomy.SELECT_CLASSES_SQL),
    "resolve_class_map": (jobs.resolve_class_map, taxonomy.RESOLVE_CLASS_MAP_SQL),
    "class_audit": (jobs.class_audit, taxonomy.CLASS_AUDIT_SQL),
    "class_id_mapping": (jobs.class_id_mapping, taxonomy.CLASS_ID_MAPPING_SQL),
    "duplicate_class_names": (jobs.duplicate_class_names, taxonomy.DUPLICATE_CLASS_NAMES_SQL),
    "supercategories": (jobs.supercategories, taxonomy.SUPERCATEGORIES_SQL),
    "coco_categories": (jobs.coco_categories, taxonomy.COCO_CATEGORIES_SQL),
    "remap_by_id": (jobs.remap_by_id, taxonomy.REMAP_BY_NEAR_IDENTICAL_IDS_SQL),
    "merge_summary": (jobs.merge_summary, taxonomy.MERGE_SUMMARY_NEAR_IDENTICAL_SQL),
    "remap_by_substring": (jobs.remap_by_substring, taxonomy.REMAP_BY_GROUP_SUBSTRINGS_SQL),
    "split_list_assignment": (jobs.split_list_assignment, split_lists.SPLIT_LIST_ASSIGNMENT_SQL),
    "label_map_pbtxt": (jobs.label_map_pbtxt, exports.LABEL_MAP_PBTXT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ("label_files", "image_files", "split_lines", "class_catalog", "id_rules", "substring_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    job, sql = CASES[name]
    df = job(spark, root)
    rel = con.execute(sql)
    assert [d[0] for d in rel.description] == df.columns
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert got == expected
