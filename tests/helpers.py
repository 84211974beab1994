"""Builders for small input tables used by the tests."""

from __future__ import annotations

import datetime as dt
import os
import zlib
import struct

import numpy as np

from boxwright.tables import CLASS_CATALOG, ID_RULES, IMAGE_FILES, LABEL_FILES, SPLIT_LINES, SUBSTRING_RULES

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def voc(filename, width, height, objects, verified="yes", extra=""):
    """A Pascal-VOC annotation document; objects are (name, xmin, ymin, xmax, ymax)."""
    attr = "" if verified is None else f' verified="{verified}"'
    objs = "".join(
        f"<object><name>{n}</name><pose>Unspecified</pose><truncated>0</truncated><difficult>0</difficult>"
        f"<bndbox><xmin>{a}</xmin><ymin>{b}</ymin><xmax>{c}</xmax><ymax>{d}</ymax></bndbox></object>"
        for n, a, b, c, d in objects)
    return (f'<?xml version="1.0" encoding="utf-8"?>\n<annotation{attr}><folder>s</folder>'
            f"<filename>{filename}</filename><size><width>{width}</width><height>{height}</height>"
            f"<depth>3</depth></size><segmented>0</segmented>{extra}{objs}</annotation>\n")


def label_rows(docs, session="s1", minutes=0):
    """``(stem, content)`` pairs to label_files rows."""
    rows = []
    for i, (stem, content) in enumerate(docs):
        rows.append((f"labels/session={session}/{stem}.xml", session, T0 + dt.timedelta(minutes=minutes + i),
                     len(content.encode("utf-8")), content))
    return rows


def png_bytes(pixels: np.ndarray, color: int | None = None, filters=None) -> bytes:
    """Encode a uint8 array (h, w) or (h, w, c) as PNG with chosen scanline filters."""
    if pixels.ndim == 2:
        pixels = pixels[:, :, None]
    h, w, c = pixels.shape
    color = color if color is not None else {1: 0, 2: 4, 3: 2, 4: 6}[c]
    bpp = c
    raw = bytearray()
    prev = np.zeros(w * c, dtype=np.int32)
    for y in range(h):
        line = pixels[y].reshape(-1).astype(np.int32)
        f = (filters[y % len(filters)] if filters else 0)
        out = np.zeros_like(line)
        for i in range(len(line)):
            a = line[i - bpp] if i >= bpp else 0
            b = prev[i]
            cc = prev[i - bpp] if i >= bpp else 0
            if f == 0:
                pred = 0
            elif f == 1:
                pred = a
            elif f == 2:
                pred = b
            elif f == 3:
                pred = (a + b) // 2
            else:
                p = a + b - cc
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - cc)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
            out[i] = (line[i] - pred) % 256
        raw.append(f)
        raw.extend(out.astype(np.uint8).tobytes())
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw)))
            + chunk(b"IEND", b""))


def write_tables(spark, root, label_files=(), image_files=(), split_lines=(), catalog=(), id_rules=(),
                 substring_rules=()):
    """Write small input tables as Parquet under ``root``."""
    os.makedirs(root, exist_ok=True)
    for name, schema, rows in (("label_files", LABEL_FILES, label_files), ("image_files", IMAGE_FILES, image_files),
                               ("split_lines", SPLIT_LINES, split_lines), ("class_catalog", CLASS_CATALOG, catalog),
                               ("id_rules", ID_RULES, id_rules), ("substring_rules", SUBSTRING_RULES, substring_rules)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


# Catalog of the golden mini dataset (raw id, name).
MINI_CATALOG = [(0, "limit (prohibitory)"), (1, "limit (digital) (prohibitory)"), (2, "bend left (danger)"),
                (3, "bend right (danger)"), (4, "car (object)"), (5, "bridge")]

# Golden mini dataset: stem -> (width, height, verified, [(raw_id, xmin, ymin, xmax, ymax)]).
MINI_IMAGES = {
    "a": (640, 480, "yes", [(0, 10, 20, 26, 36), (2, 100, 100, 132, 132), (4, 200, 100, 296, 196)]),
    "b": (640, 480, None, [(3, 0, 0, 5, 60), (4, 600, 400, 700, 500)]),
    "c": (1280, 720, "yes", [(1, 50, 50, 50, 90), (4, 0, 0, 1280, 720)]),
    "d": (1280, 720, "yes", []),
}


def mini_dataset(spark, root):
    """Write the golden mini dataset (annotations, images, catalog) under ``root``."""
    docs = [(stem, voc(f"{stem}.png", w, h, objs, verified)) for stem, (w, h, verified, objs) in MINI_IMAGES.items()]
    images = []
    for i, (stem, (w, h, _, _)) in enumerate(MINI_IMAGES.items()):
        data = png_bytes(np.full((4, 4, 3), 10 * (i + 1), dtype=np.uint8), filters=[1])
        images.append((f"images/session=s1/{stem}.png", "s1", T0, len(data), data))
    return write_tables(spark, root, label_rows(docs), images, catalog=MINI_CATALOG)
