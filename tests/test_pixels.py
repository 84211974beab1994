import time

import os

import numpy as np
import pytest

from boxwright import jobs
from boxwright.functions import png
from boxwright.sinks.media import crc32c
from boxwright.operators import pixels
from helpers import T0, png_bytes, write_tables


def _img(h, w, c, seed):
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, size=(h, w, c), dtype=np.uint8)


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_png_filters_round_trip(filters):
    px = _img(7, 9, 3, 1)
    rgb, channels = png.decode(png_bytes(px, filters=filters))
    assert channels == 3 and np.array_equal(rgb, px)


def test_png_grey_and_alpha():
    grey = _img(5, 4, 1, 2)
    rgb, channels = png.decode(png_bytes(grey[:, :, 0]))
    assert channels == 1 and np.array_equal(rgb, np.repeat(grey, 3, axis=2))
    rgba = _img(3, 6, 4, 3)
    rgb, channels = png.decode(png_bytes(rgba, filters=[4]))
    assert channels == 4 and np.array_equal(rgb, rgba[:, :, :3])


def test_png_rejects_damage():
    data = png_bytes(_img(4, 4, 3, 4))
    assert png.header(data) == (4, 4, 3)
    assert png.header(data[:-20]) is None
    assert png.header(b"") is None
    broken = bytearray(data)
    broken[40] ^= 0xFF
    assert png.header(bytes(broken)) is None
    again, _ = png.decode(png.encode_rgb(_img(3, 5, 3, 5)))
    assert again.shape == (3, 5, 3)


def _files(spark, root, images):
    rows = [(f"images/session=s/{name}", "s", T0, len(data), data) for name, data in images]
    return write_tables(spark, root, image_files=rows)


def test_headers_and_moments(spark, scratch):
    # Two tiny made-up images with known channel values.
    a = np.zeros((1, 2, 3), np.uint8)
    a[0, 0], a[0, 1] = 10, 40
    b = np.full((2, 2, 3), 100, np.uint8)
    root = _files(spark, os.path.join(scratch, "t"),
                  [("a.png", png_bytes(a)), ("b.png", png_bytes(b)), ("c.png", b""), ("d.png", png_bytes(b)[:30])])
    heads = {r["stem"]: r for r in jobs.image_headers(spark, root).collect()}
    assert heads["a"]["decodable"] and (heads["a"]["width"], heads["a"]["height"]) == (2, 1)
    assert not heads["c"]["decodable"] and not heads["d"]["decodable"] and heads["d"]["width"] is None
    moments = pixels.image_channel_moments(spark.read.parquet(os.path.join(root, "image_files.parquet")))
    got = {r["stem"]: r for r in moments.collect()}
    assert got["a"]["mean_r"] == 25 and got["a"]["var_g"] == 225 and got["b"]["var_b"] == 0
    within = {r["channel"]: r for r in pixels.dataset_channel_stats(moments, "within").collect()}
    pooled = {r["channel"]: r for r in pixels.dataset_channel_stats(moments, "pooled").collect()}
    assert within["r"]["mean"] == pytest.approx(62.5)
    assert within["r"]["std"] == pytest.approx(10.606602, abs=1e-6)
    assert pooled["g"]["std"] == pytest.approx(36.400549, abs=1e-6)


def test_moments_are_exact():
    import pyarrow as pa
    from fractions import Fraction

    images = [_img(60 + i, 83, 3, i) for i in range(5)]
    files = pa.RecordBatch.from_pydict({"path": [f"{i}.png" for i in range(5)], "content": [png.encode_rgb(i) for i in images]})
    (moments,) = pixels._moments([files])
    for row, image in zip(moments.to_pylist(), images):
        for i, c in enumerate("rgb"):
            values = image[..., i].ravel().tolist()
            mean, squares = Fraction(sum(values), len(values)), sum(v * v for v in values)
            assert row[f"mean_{c}"] == float(mean) and row[f"sum_sq_{c}"] == squares
            assert row[f"var_{c}"] == float(Fraction(squares, len(values)) - mean * mean)


def test_crops_are_clamped(spark, scratch):
    px = _img(10, 12, 3, 9)
    root = _files(spark, os.path.join(scratch, "t"), [("a.png", png_bytes(px, filters=[1]))])
    manifest = spark.createDataFrame(
        [("a", "x/a_0.png", 2, 3, 6, 8), ("a", "x/a_1.png", 10, 9, 20, -4), ("a", "x/a_2.png", 5, 5, 5, 9)],
        "stem string, rel_path string, xmin int, ymin int, xmax int, ymax int")
    files = spark.read.parquet(os.path.join(root, "image_files.parquet"))
    crops = {r["rel_path"]: r for r in pixels.crop_objects(manifest, files).collect()}
    c0 = crops["x/a_0.png"]
    assert (c0["crop_width"], c0["crop_height"]) == (4, 5)
    assert c0["pixels"] == px[3:8, 2:6].tobytes()
    c1 = crops["x/a_1.png"]
    assert (c1["crop_width"], c1["crop_height"]) == (2, 9) and c1["pixels"] == px[0:9, 10:12].tobytes()
    assert crops["x/a_2.png"]["empty"] and crops["x/a_2.png"]["pixels"] == b""


def test_dimension_mismatches_on_data(spark, small):
    rows = jobs.dimension_mismatches(spark, small).collect()
    assert all((r["declared_width"], r["declared_height"]) != (r["image_width"], r["image_height"]) for r in rows)


def test_all_filters_of_a_large_image():
    draw = np.random.default_rng(2)
    small = draw.integers(0, 256, (37, 23, 4), dtype=np.uint8)
    assert (png.decode(png_bytes(small, filters=[4, 3, 0, 2, 1, 4, 4]))[0] == small[..., :3]).all()
    band, png.BAND = png.BAND, 8
    try:
        assert (png.decode(png_bytes(small, filters=[3, 4, 1]))[0] == small[..., :3]).all()
    finally:
        png.BAND = band
    lines = draw.integers(0, 256, (1080, 1 + 1920 * 3), dtype=np.uint8)
    lines[:, 0] = 4
    start = time.process_time()
    png._unfilter(lines.reshape(-1), 1080, 1920 * 3, 3)
    assert time.process_time() - start < 2  # a loop over single bytes takes over ten seconds


def test_checksum_of_any_length():
    def plain(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    assert crc32c(b"123456789") == 0xE3069283
    data = np.random.default_rng(3).bytes(5000)
    assert all(crc32c(data[:n]) == plain(data[:n]) for n in (0, 1, 2, 511, 512, 513, 1025, 5000))
    start = time.process_time()
    crc32c(bytes(2 << 20))
    assert time.process_time() - start < 0.5
