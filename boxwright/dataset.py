"""A dataset folder and the frames derived from it.

``Dataset`` builds, lazily and once per instance, the frames most jobs share:
current annotation files, their parse, boxes, the file inventory, paired
images, the class map, surviving boxes and the split assignments.
Parameters that change a derived frame (class map, area threshold, split)
are passed to the methods that use them.

The parse of the current annotation files (without the raw XML) and every
split assignment are written once to a work folder on the shared file
system and read back: later steps read these small tables instead of
re-parsing, and their lineage is cut, so a lost executor never forces the
raw files to be parsed again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boxwright.operators import boxes as box_ops
from boxwright.operators import splits as split_ops
from boxwright.operators.taxonomy import ClassMap, resolve_class_map
from boxwright.sources import inventory as inv
from boxwright.sources.labels import current_label_files
from boxwright.sources.split_lists import split_list_assignment
from boxwright.sources.voc import annotations as parse_current
from boxwright.sources.voc import explode_boxes
from boxwright.tables import Tables


@dataclass(frozen=True)
class RatioSplit:
    """Exact-size split by weights over a seeded (or stem-ordered) shuffle."""

    names: tuple[str, ...] = split_ops.DEFAULT_SETS
    weights: tuple[float, ...] = split_ops.DEFAULT_WEIGHTS
    seed: int | None = None
    suffix: str = split_ops.DEFAULT_SUFFIX

    @property
    def split_names(self) -> list[str]:
        return [f"{n}{self.suffix}" for n in self.names]


@dataclass(frozen=True)
class ListSplit:
    """Predefined split lists (``split_lines``), restricted to paired images."""


@dataclass(frozen=True)
class Params:
    """Parameters shared by the conversion and statistics jobs."""

    class_map: ClassMap = field(default_factory=ClassMap)
    threshold: int | None = None
    split: RatioSplit | ListSplit = field(default_factory=RatioSplit)
    image_ext: str = "png"


class Dataset:
    """Input tables of one folder plus shared derived frames."""

    def __init__(self, spark: SparkSession, root: str, image_ext: str = "png", work: str | None = None,
                 persist: bool = True):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.image_ext = image_ext
        self.persist = persist
        self._work = work
        self.assignments: dict = {}

    @property
    def work(self) -> str:
        """Folder for this dataset's persisted tables (below the checkpoint root by default)."""
        if self._work is None:
            from boxwright.settings import run_folder
            self._work = run_folder(self.spark, "dataset")
        return self._work

    def _persisted(self, df: DataFrame, name: str) -> DataFrame:
        if not self.persist:
            return df
        path = os.path.join(self.work, name)
        # Work folders are new to each run, so nothing is ever written over.
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # --- annotation files -------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return current_label_files(self.tables.label_files)

    @cached_property
    def parsed(self) -> DataFrame:
        """Current files with parsed fields and the object array (raw XML dropped)."""
        return self._persisted(parse_current(self.current).drop("content"), "parsed")

    @cached_property
    def annotations(self) -> DataFrame:
        return self.parsed.drop("objects")

    @cached_property
    def boxes(self) -> DataFrame:
        """All objects of sound annotations (valid or not)."""
        return explode_boxes(self.parsed)

    # --- files ------------------------------------------------------------
    @cached_property
    def inventory(self) -> DataFrame:
        return inv.file_inventory(self.tables.image_files.select("path", "length"),
                                  self.parsed.select("path", "length"), self.image_ext)

    @cached_property
    def paired(self) -> DataFrame:
        return inv.paired_images(self.inventory, self.annotations)

    def store_stems(self) -> None:
        """Write the stems of the paired images once, for jobs that need nothing else of the pairs.

        A ratio split reads the pairs several times, and would match images and
        annotation files anew each time.
        """
        self.paired = self._persisted(self.paired.select("stem"), "paired_stems")

    # --- classes and boxes --------------------------------------------------
    def resolution(self, class_map: ClassMap = ClassMap()) -> DataFrame:
        return resolve_class_map(self.tables.class_catalog, self.tables.id_rules,
                                 self.tables.substring_rules, class_map)

    def resolved(self, class_map: ClassMap = ClassMap()) -> DataFrame:
        return box_ops.resolve_box_classes(self.boxes, self.resolution(class_map))

    def surviving(self, class_map: ClassMap = ClassMap(), threshold: int | None = None) -> DataFrame:
        return box_ops.filter_min_area(self.resolved(class_map), threshold)

    # --- splits -----------------------------------------------------------
    def assignment(self, split: RatioSplit | ListSplit = RatioSplit()) -> DataFrame:
        """``(stem, split, split_pos, pos)`` over paired images (persisted once per split)."""
        if split not in self.assignments:
            if isinstance(split, ListSplit):
                listed = split_list_assignment(self.tables.split_lines)
                df = split_ops.with_split_order(split_ops.restrict_to_paired(listed, self.paired))
            else:
                df = split_ops.split_by_ratio(self.paired, split.names, split.weights, split.seed, split.suffix)
            self.assignments[split] = self._persisted(df, f"assignment-{len(self.assignments)}")
        return self.assignments[split]

    def split_names(self, split: RatioSplit | ListSplit) -> list[str]:
        """Set names in parameter order (for list splits: the sets present, by name)."""
        if isinstance(split, RatioSplit):
            return split.split_names
        return [r[0] for r in self.assignment(split).select("split").distinct().orderBy("split").collect()]

    def split_weights(self, split: RatioSplit | ListSplit) -> list[float]:
        if isinstance(split, RatioSplit):
            return list(split.weights)
        counts = dict((r[0], r[1]) for r in self.assignment(split).groupBy("split").count().collect())
        return [float(counts.get(n, 0)) for n in self.split_names(split)]


def names_and_weights(ds: Dataset, split) -> tuple[Sequence[str], Sequence[float]]:
    return ds.split_names(split), ds.split_weights(split)


def assigned(frame: DataFrame, assignment: DataFrame) -> DataFrame:
    return frame.join(assignment.select("stem", "split", "split_pos", "pos"), "stem")


__all__ = ["Dataset", "Params", "RatioSplit", "ListSplit", "names_and_weights", "assigned"]
