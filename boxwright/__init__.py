"""Spark-native preparation and analysis of object-detection datasets.

Images and Pascal-VOC-style annotations are read into DataFrames, validated,
curated (class selection, remapping, compaction), split into reproducible sets,
profiled, and exported as CSV, COCO, YOLO or TFRecord.  Every operator is a
plain ``DataFrame -> DataFrame`` function; the jobs in :mod:`boxwright.jobs`
compose them over a folder of input tables.
"""

__all__ = ["jobs", "settings", "tables"]
