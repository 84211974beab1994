"""Writing named files and ordered single-file text outputs.

``write_named_files`` writes one file per row ``(rel_path, content)`` below
an output folder.  It is a Python data source writer: each task stages its
files in a private folder and publishes them (atomic renames) only after all
its rows were written, so a failed or lost task leaves no partial output and
a retried task rewrites the same files.  Relative paths are checked: absolute
paths and ``..`` segments are refused.  The output folder must be on a file
system every executor sees.

``stage_lines`` and ``assemble`` produce single documents with lines in a
given order (such as one list per set).  Tasks sort the lines and write them as
part files.  The sizes of these files tell where each part belongs in its
document, and tasks then copy all parts there at the same time.  The driver
writes only what stands around the lines.
"""

from __future__ import annotations

import os
import shutil
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from boxwright.worker import ship_by_value

FORMAT = "boxwright_files"


class UnsafePath(ValueError):
    pass


def check_rel_path(rel: str) -> str:
    """Refuse empty, absolute and parent-relative paths."""
    if not rel or rel.startswith("/") or rel.startswith("\\") or (len(rel) > 1 and rel[1] == ":"):
        raise UnsafePath(f"refusing path {rel!r}")
    parts = rel.replace("\\", "/").split("/")
    if any(p in ("..", "") for p in parts):
        raise UnsafePath(f"refusing path {rel!r}")
    return rel


class _Commit(WriterCommitMessage):
    def __init__(self, staging: str, files: int):
        self.staging = staging
        self.files = files


class NamedFilesWriter(DataSourceWriter):
    def __init__(self, options):
        self.root = options["path"]
        self.run = options.get("run", uuid.uuid4().hex)
        self.append = options.get("append", "false") == "true"

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        # Attempt numbers start again when a stage is repeated; this id never comes twice.
        tag = str(ctx.taskAttemptId()) if ctx else uuid.uuid4().hex
        staging = os.path.join(self.root, "_staging", self.run, tag)
        written = []
        seen = set()
        for row in iterator:
            rel = check_rel_path(row["rel_path"])
            content = row["content"]
            if isinstance(content, str):
                content = content.encode("utf-8")
            tmp = os.path.join(staging, rel)
            os.makedirs(os.path.dirname(tmp), exist_ok=True)
            with open(tmp, "ab" if self.append else "wb") as fh:
                fh.write(content if content is not None else b"")
            if rel not in seen:
                seen.add(rel)
                written.append(rel)
        for rel in written:
            final = os.path.join(self.root, rel)
            os.makedirs(os.path.dirname(final), exist_ok=True)
            os.replace(os.path.join(staging, rel), final)
        return _Commit(staging, len(written))

    def commit(self, messages):
        shutil.rmtree(os.path.join(self.root, "_staging", self.run), ignore_errors=True)
        run_dir = os.path.join(self.root, "_staging")
        if os.path.isdir(run_dir) and not os.listdir(run_dir):
            os.rmdir(run_dir)

    def abort(self, messages):
        shutil.rmtree(os.path.join(self.root, "_staging", self.run), ignore_errors=True)


class NamedFilesSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "rel_path string, content binary"

    def writer(self, schema, overwrite):
        return NamedFilesWriter(self.options)


ship_by_value(sys.modules[__name__])


def _register(spark: SparkSession) -> None:
    spark.dataSource.register(NamedFilesSource)


def write_named_files(df: DataFrame, out: str, append: bool = False) -> None:
    """Write each ``(rel_path, content)`` row as ``<out>/<rel_path>``.

    With ``append``, rows of one task that share a path are concatenated into
    one file (used for record shards named after the task).
    """
    _register(df.sparkSession)
    os.makedirs(out, exist_ok=True)
    (df.select("rel_path", F.col("content").cast("binary").alias("content"))
     .write.format(FORMAT).mode("append").option("path", out).option("run", uuid.uuid4().hex)
     .option("append", "true" if append else "false").save())


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


# Most bytes of a part file that one copy task row moves.
SLICE = 64 << 20
BUFFER = 1 << 20


class Lines(NamedTuple):
    """All staged lines of one key, as a piece of a document."""

    staging: str
    key: str
    # Bytes left off after the last line, such as a final separator.
    drop_last: int = 0

    def parts(self) -> list[tuple[str, int]]:
        """Part files in order, with the bytes to take from each."""
        for folder in os.listdir(_local(self.staging)):
            if unquote(folder) == f"_key={self.key}":
                base = os.path.join(_local(self.staging), folder)
                names = [n for n in os.listdir(base) if n.startswith("part-")]
                names.sort(key=lambda name: (int(name.split("-")[1]), name))
                found = [(path, os.path.getsize(path)) for path in (os.path.join(base, n) for n in names)]
                path, size = found.pop()
                return [*found, (path, size - self.drop_last)]
        return []


def stage_lines(df: DataFrame, key: str, line: str, order: Sequence[str], staging: str, after: str = "") -> None:
    """Write lines as ordered part files per key, each followed by ``after`` and a newline.

    ``staging`` must not exist yet.
    """
    parts = (df.select(F.col(key).alias("_key"), F.concat(F.col(line), F.lit(after)).alias("_line"), *order)
             .repartitionByRange("_key", *order).sortWithinPartitions("_key", *order).select("_key", "_line"))
    parts.write.mode("errorifexists").partitionBy("_key").text(staging)


def _copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open(row["source"], "rb") as source, open(row["target"], "r+b") as target:
                source.seek(row["start"])
                target.seek(row["at"])
                left = row["size"]
                while left:
                    block = source.read(min(BUFFER, left))
                    if not block:
                        raise OSError(f"{row['source']} is shorter than expected")
                    target.write(block)
                    left -= len(block)
        yield pa.record_batch([batch.column("size")], ["size"])


def assemble(spark: SparkSession, documents: Mapping[str, Sequence[str | Lines]]) -> None:
    """Write every document from its pieces: texts, and staged lines.

    Tasks write their parts at their final places in a new file, which takes the
    document's name once it is complete.  A repeated task writes the same bytes
    again.  The folder must allow writing at any place of a file.
    """
    slices, drafts = [], {}
    for path, pieces in documents.items():
        os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
        draft = drafts[path] = f"{path}.{uuid.uuid4().hex}"
        at = 0
        with open(draft, "wb") as file:
            for piece in pieces:
                if isinstance(piece, str):
                    file.seek(at)
                    at += file.write(piece.encode("utf-8"))
                    continue
                for source, size in piece.parts():
                    for start in range(0, size, SLICE):
                        slices.append((source, draft, start, at + start, min(SLICE, size - start)))
                    at += size
            file.truncate(at)
    if slices:
        rows = spark.createDataFrame(slices, "source string, target string, start long, at long, size long")
        tasks = min(len(slices), 4 * spark.sparkContext.defaultParallelism)
        copied = rows.repartition(tasks).mapInArrow(_copy, "size long").agg(F.sum("size")).first()[0]
        if copied != sum(row[-1] for row in slices):
            raise OSError("not all parts were copied")
    for path, draft in drafts.items():
        os.replace(draft, path)


def write_ordered_text(df: DataFrame, key: str, line: str, order: Sequence[str], staging: str,
                       files: Mapping[str, str], header: str = "") -> None:
    """Write one text file per key value: ``header``, then its lines in ``order``.

    ``files`` maps key values to output paths; keys without lines still get a
    file.  ``staging`` must not exist yet, and is removed in the end.
    """
    stage_lines(df, key, line, order, staging)
    assemble(df.sparkSession, {path: [header, Lines(staging, value)] for value, path in files.items()})
    shutil.rmtree(_local(staging))
