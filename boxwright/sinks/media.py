"""Image exports, crop files and TFRecord shards."""

from __future__ import annotations

import os
import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions import png
from boxwright.sinks.files import check_rel_path, write_named_files
from boxwright.worker import ship_by_value

ship_by_value(png, sys.modules[__name__])


# --- image export ----------------------------------------------------------------

def _existing(out: str):
    def check(batches):
        for batch in batches:
            dest = batch.column("dest_path").to_pylist()
            present = [os.path.exists(os.path.join(out, d)) for d in dest]
            yield batch.append_column("present", pa.array(present, pa.bool_()))
    return check


def plan_image_export(paths: DataFrame, paired: DataFrame, out: str) -> DataFrame:
    """``(split, stem, dest_path, image_path, action)``: ``skipped`` when the file
    is already in the output, else ``copied``.  Existence is checked per file by
    the executors."""
    rows = (paths.join(paired.select("stem", "image_path"), "stem")
            .select("split", "stem", F.concat_ws("/", "split", "image_name").alias("dest_path"), "image_path"))
    schema = "split string, stem string, dest_path string, image_path string, present boolean"
    checked = rows.mapInArrow(_existing(out), schema)
    return checked.select("split", "stem", "dest_path", "image_path",
                          F.when(F.col("present"), "skipped").otherwise("copied").alias("action"))


def _transcode(target_ext: str):
    def convert(batches):
        for batch in batches:
            rels, contents = [], []
            for rel, src, data in zip(batch.column("rel_path").to_pylist(), batch.column("image_path").to_pylist(),
                                      batch.column("content").to_pylist()):
                src_ext = src.rsplit(".", 1)[-1].lower() if "." in src else ""
                if src_ext == target_ext.lower():
                    out = data
                else:
                    decoded = png.try_decode(data) if data else None
                    if decoded is None:
                        continue
                    out = png.encode_rgb(decoded[0])
                rels.append(rel)
                contents.append(out)
            yield pa.RecordBatch.from_arrays([pa.array(rels, pa.string()), pa.array(contents, pa.binary())],
                                             names=["rel_path", "content"])
    return convert


def export_images(plan: DataFrame, image_files: DataFrame, out: str, target_ext: str = "png") -> None:
    """Copy (or convert) the images the plan marks ``copied`` into their set folders.

    Same-type files keep their bytes; other types are decoded and re-encoded
    as RGB.  Only PNG can be written (no other encoder is available).
    """
    if target_ext.lower() != "png":
        raise NotImplementedError("only PNG output can be encoded")
    todo = (plan.where(F.col("action") == "copied")
            .join(image_files.select(F.col("path").alias("image_path"), "content"), "image_path")
            .select(F.col("dest_path").alias("rel_path"), "image_path", "content"))
    write_named_files(todo.mapInArrow(_transcode(target_ext), "rel_path string, content binary"), out)


# --- crops -------------------------------------------------------------------------

def _encode_crops(batches):
    for batch in batches:
        rels, contents = [], []
        for rel, w, h, px in zip(batch.column("rel_path").to_pylist(), batch.column("crop_width").to_pylist(),
                                 batch.column("crop_height").to_pylist(), batch.column("pixels").to_pylist()):
            arr = np.frombuffer(px, dtype=np.uint8).reshape(h, w, 3)
            rels.append(rel)
            contents.append(png.encode_rgb(arr))
        yield pa.RecordBatch.from_arrays([pa.array(rels, pa.string()), pa.array(contents, pa.binary())],
                                         names=["rel_path", "content"])


def crop_problem() -> Column:
    """Why a crop is not written: it has no pixels, or its path leaves the class folder; else null."""
    rel = F.col("rel_path")
    return (F.when(F.col("empty"), "empty")
            .when(rel.isNull() | rel.rlike(r"^.:|(^|[/\\])(\.\.)?([/\\]|\z)"), "unsafe path"))


def write_crops(crops: DataFrame, folders: list[str], out: str) -> None:
    """Create every class folder (even empty) and write each crop as PNG.

    Crops that are PNG files already (``content`` instead of ``pixels``) are written as they are.
    Empty crops and those with an unsafe path are reported in ``_not_written``.
    """
    for folder in folders:
        os.makedirs(os.path.join(out, check_rel_path(folder)), exist_ok=True)
    crops.select("rel_path", crop_problem().alias("reason")).where("reason is not null").write.parquet(
        os.path.join(out, "_not_written"))
    todo = crops.where(crop_problem().isNull())
    if "content" not in crops.columns:
        todo = todo.select("rel_path", "crop_width", "crop_height", "pixels").mapInArrow(
            _encode_crops, "rel_path string, content binary")
    write_named_files(todo, out)


# --- TFRecord ----------------------------------------------------------------------

CRC_POLYNOMIAL = 0x82F63B78
# Bytes that each lane of a checksum goes through.
LANE = 512


def _crc32c_table() -> np.ndarray:
    """Remainders of all single bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(CRC_POLYNOMIAL), table >> 1)
    return table


_CRC_TABLE = _crc32c_table()


def _mapped(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values times a bit matrix, given as the images of the 32 bits."""
    out = np.zeros_like(values)
    for bit, image in enumerate(matrix):
        out ^= np.where((values >> np.uint32(bit)) & 1, image, np.uint32(0))
    return out


_zeros: dict[int, np.ndarray] = {}


def _past_zeros(size: int) -> np.ndarray:
    """Bit matrix that takes a checksum past ``size`` zero bytes."""
    if size not in _zeros:
        bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
        if size < 2:
            found = _CRC_TABLE[bits & 0xFF] ^ (bits >> 8) if size else bits
        else:
            half = _past_zeros(size // 2)
            found = _mapped(_past_zeros(size % 2), _mapped(half, half))
        if len(_zeros) > 4096:
            _zeros.clear()
        _zeros[size] = found
    return _zeros[size]


def crc32c(data: bytes) -> int:
    """CRC-32C: all lanes of the data at once, then joined pairwise."""
    lanes = 1 << max(0, (len(data) - 1) // LANE).bit_length()
    size = -(-len(data) // lanes)
    # Zeros in front do not change a checksum that starts from zero.
    padded = np.zeros(lanes * size, np.uint8)
    padded[lanes * size - len(data):] = np.frombuffer(data, np.uint8)
    crc = np.zeros(lanes, np.uint32)
    for column in np.ascontiguousarray(padded.reshape(lanes, size).T):
        crc = _CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    while len(crc) > 1:
        crc = _mapped(_past_zeros(size), crc[::2]) ^ crc[1::2]
        size *= 2
    start = _mapped(_past_zeros(len(data)), np.array([0xFFFFFFFF], np.uint32))
    return int(crc[0] ^ start[0]) ^ 0xFFFFFFFF


def _masked(crc: int) -> int:
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame_record(data: bytes) -> bytes:
    """TFRecord framing: length, masked CRC-32C of the length, data, masked CRC-32C of the data."""
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", _masked(crc32c(length))) + data + struct.pack("<I", _masked(crc32c(data)))


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(number: int, payload: bytes) -> bytes:
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


def _feature(kind: str, values) -> bytes:
    if kind == "bytes":
        inner = b"".join(_field(1, v) for v in values)
        return _field(1, inner)
    if kind == "float":
        packed = struct.pack(f"<{len(values)}f", *values)
        return _field(2, _field(1, packed) if values else b"")
    packed = b"".join(_varint(int(v)) for v in values)
    return _field(3, _field(1, packed) if values else b"")


def example_bytes(features: dict) -> bytes:
    """Serialise a ``tf.train.Example`` from ``{name: (kind, values)}``."""
    entries = b"".join(_field(1, _field(1, k.encode("utf-8")) + _field(2, _feature(*v)))
                       for k, v in sorted(features.items()))
    return _field(1, entries)


def _records(batches):
    from pyspark import TaskContext
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx else 0
    for batch in batches:
        rels, contents = [], []
        cols = {n: batch.column(n).to_pylist() for n in batch.schema.names}
        for i in range(batch.num_rows):
            split, stem = cols["split"][i], cols["stem"][i]
            feats = {
                "image/height": ("int64", [cols["height"][i] or 0]),
                "image/width": ("int64", [cols["width"][i] or 0]),
                "image/filename": ("bytes", [stem.encode("utf-8")]),
                "image/source_id": ("bytes", [stem.encode("utf-8")]),
                "image/encoded": ("bytes", [cols["image"][i] or b""]),
                "image/format": ("bytes", [b"png"]),
                "image/object/bbox/xmin": ("float", [v or 0.0 for v in cols["xmins"][i]]),
                "image/object/bbox/xmax": ("float", [v or 0.0 for v in cols["xmaxs"][i]]),
                "image/object/bbox/ymin": ("float", [v or 0.0 for v in cols["ymins"][i]]),
                "image/object/bbox/ymax": ("float", [v or 0.0 for v in cols["ymaxs"][i]]),
                "image/object/class/text": ("bytes", [(n or "").encode("utf-8") for n in cols["class_names"][i]]),
                "image/object/class/label": ("int64", list(cols["class_ids"][i])),
            }
            rels.append(f"{split}/{split}-{part:05d}.tfrecord")
            contents.append(frame_record(example_bytes(feats)))
        yield pa.RecordBatch.from_arrays([pa.array(rels, pa.string()), pa.array(contents, pa.binary())],
                                         names=["rel_path", "content"])


def write_tfrecord(examples: DataFrame, out: str, shards_per_set: int | None = None) -> None:
    """Sharded TFRecord files ``<set>/<set>-<shard>.tfrecord``: one shard per task and set."""
    df = examples if shards_per_set is None else examples.repartition(shards_per_set, "split", "stem")
    write_named_files(df.mapInArrow(_records, "rel_path string, content binary"), out, append=True)


def read_tfrecord_file(path: str) -> list[bytes]:
    """Read the records of one TFRecord file, checking both CRCs."""
    out = []
    with open(path, "rb") as fh:
        while True:
            head = fh.read(12)
            if not head:
                return out
            (length,) = struct.unpack("<Q", head[:8])
            if _masked(crc32c(head[:8])) != struct.unpack("<I", head[8:])[0]:
                raise ValueError("bad length CRC")
            data = fh.read(length)
            (crc,) = struct.unpack("<I", fh.read(4))
            if _masked(crc32c(data)) != crc:
                raise ValueError("bad data CRC")
            out.append(data)


# --- transcoding ---------------------------------------------------------------------

def _convert_all(batches):
    for batch in batches:
        out = {k: [] for k in ("path", "rel_path", "width", "height", "source_channels", "content")}
        for path, stem, data in zip(batch.column("path").to_pylist(), batch.column("stem").to_pylist(),
                                    batch.column("content").to_pylist()):
            decoded = png.try_decode(data) if data else None
            if decoded is None:
                continue
            rgb, channels = decoded
            out["path"].append(path)
            out["rel_path"].append(f"{stem}.png")
            out["width"].append(rgb.shape[1])
            out["height"].append(rgb.shape[0])
            out["source_channels"].append(channels)
            out["content"].append(png.encode_rgb(rgb))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("rel_path", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
            ("source_channels", pa.int32()), ("content", pa.binary())]))


def transcode_images(image_files: DataFrame, out: str, ext: str = "png") -> DataFrame:
    """Images whose extension is not ``ext`` are decoded, converted to 3-channel RGB,
    re-encoded and written as ``<stem>.<ext>``.  Returns one row per converted file."""
    from pyspark.sql.functions import col, element_at, regexp_replace, split

    if ext.lower() != "png":
        raise NotImplementedError("only PNG output can be encoded")
    name = element_at(split(col("path"), "/"), -1)
    todo = (image_files.where(~col("path").endswith("." + ext))
            .select("path", regexp_replace(name, r"\.[^.]*$", "").alias("stem"), "content"))
    converted = todo.mapInArrow(_convert_all, "path string, rel_path string, width int, height int, "
                                              "source_channels int, content binary").cache()
    write_named_files(converted.select("rel_path", "content"), out)
    return converted.select("path", "rel_path", "width", "height", "source_channels",
                            F.length("content").cast("long").alias("bytes"))
