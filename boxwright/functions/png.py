"""A small PNG reader for use inside Arrow batch functions.

No image codec library is available to the executors, so this reads PNG with
the standard library's ``zlib`` and NumPy: chunk framing with CRC checks,
bit depths 1 to 16, grey, grey+alpha, RGB, RGBA and palette images, all five
scanline filters and Adam7 interlacing.  A file is decodable only when it is
complete: valid signature and CRCs, an ``IEND`` chunk, and exactly the
expected amount of image data.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Lines whose filters are undone together.
BAND = 512
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class PngError(ValueError):
    pass


def read_chunks(data: bytes) -> dict:
    """Parse and check the chunk stream; returns header fields, palette and image data."""
    if data is None or len(data) < 8 or data[:8] != SIGNATURE:
        raise PngError("not a PNG")
    pos, n = 8, len(data)
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 12 <= n:
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise PngError("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        crc = struct.unpack(">I", data[pos + 8 + length:end])[0]
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("bad CRC")
        if ctype == b"IHDR":
            if length != 13:
                raise PngError("bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended or not idat:
        raise PngError("incomplete PNG")
    width, height, depth, color, compression, filt, interlace = header
    if width == 0 or height == 0 or color not in _CHANNELS or depth not in (1, 2, 4, 8, 16):
        raise PngError("unsupported header")
    if compression != 0 or filt != 0 or interlace not in (0, 1):
        raise PngError("unsupported method")
    if color == 3 and palette is None:
        raise PngError("missing palette")
    return {"width": width, "height": height, "depth": depth, "color": color,
            "interlace": interlace, "palette": palette, "idat": b"".join(idat)}


def _passes(info: dict):
    w, h = info["width"], info["height"]
    if info["interlace"] == 0:
        yield 0, 0, 1, 1, w, h
        return
    for x0, y0, dx, dy in _ADAM7:
        pw = (w - x0 + dx - 1) // dx if w > x0 else 0
        ph = (h - y0 + dy - 1) // dy if h > y0 else 0
        if pw and ph:
            yield x0, y0, dx, dy, pw, ph


def _row_bytes(info: dict, width: int) -> int:
    return (width * _CHANNELS[info["color"]] * info["depth"] + 7) // 8


def inflate(info: dict) -> bytes:
    """Decompress the image data and check it has exactly the expected size."""
    expected = sum(ph * (_row_bytes(info, pw) + 1) for _, _, _, _, pw, ph in _passes(info))
    d = zlib.decompressobj()
    try:
        raw = d.decompress(info["idat"], expected + 1)
    except zlib.error as exc:
        raise PngError("bad image data") from exc
    if len(raw) != expected or not d.eof:
        raise PngError("image data of the wrong size")
    return raw


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    lines = raw.reshape(rows, stride + 1)
    kinds = lines[:, 0]
    out = lines[:, 1:].copy()
    if kinds.max(initial=0) <= 1:
        # Only "none" and "sub" filters: rows are independent, undo all at once.
        sub = kinds == 1
        if sub.any():
            pad = (-stride) % bpp
            v = np.concatenate([out[sub], np.zeros((int(sub.sum()), pad), np.uint8)], axis=1)
            v = v.reshape(v.shape[0], -1, bpp)
            out[sub] = np.cumsum(v, axis=1, dtype=np.uint8).reshape(v.shape[0], -1)[:, :stride]
        return out
    if kinds.max(initial=0) > 4:
        raise PngError("bad filter type")
    if kinds.max(initial=0) > 2:
        return _unfilter_diagonally(out, kinds, bpp)
    prev = np.zeros(stride, dtype=np.uint8)
    for line, kind in zip(out, kinds):
        if kind == 1:
            pad = (-stride) % bpp
            v = np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp)
            line[:] = np.cumsum(v, axis=0, dtype=np.uint8).reshape(-1)[:stride]
        elif kind == 2:
            line += prev
        prev = line
    return out


def _unfilter_diagonally(lines: np.ndarray, kinds: np.ndarray, bpp: int) -> np.ndarray:
    """Undo all filters, a diagonal at a time.

    A pixel needs its left, upper and upper left neighbours.  These lie on the
    two diagonals before its own, so all pixels of a diagonal are done at once.
    Pixel ``x`` of line ``y`` is kept at ``[x + y + 2, y + 1]``, where diagonals
    are rows.  Images are worked on in bands to bound memory.
    """
    rows, stride = lines.shape
    width = -(-stride // bpp)
    out = np.zeros((rows + 1, width * bpp), np.uint8)
    out[1:, :stride] = lines
    pixels = out.reshape(rows + 1, width, bpp)
    for top in range(0, rows, BAND):
        size = min(BAND, rows - top)
        skewed = np.zeros((width + size + 2, size + 1, bpp), np.int16)
        for y in range(size + 1):
            skewed[y + 1:y + 1 + width, y] = pixels[top + y]
        kind = kinds[top:top + size, None]
        takes = [kind == k for k in range(5)]
        for d in range(2, width + size + 1):
            first, last = max(0, d - 1 - width), min(size, d - 1)
            left, up = skewed[d - 1, first + 1:last + 1], skewed[d - 1, first:last]
            corner = skewed[d - 2, first:last]
            # Distances of left + up - corner from the three neighbours.
            a, b = up - corner, left - corner
            c = np.abs(a + b)
            a, b = np.abs(a), np.abs(b)
            paeth = np.where((a <= b) & (a <= c), left, np.where(b <= c, up, corner))
            one, two, three, four = (take[first:last] for take in takes[1:])
            skewed[d, first + 1:last + 1] += one * left + two * up + three * ((left + up) >> 1) + four * paeth
            skewed[d, first + 1:last + 1] &= 0xFF
        for y in range(1, size + 1):
            pixels[top + y] = skewed[y + 1:y + 1 + width, y]
    return out[1:, :stride]


def _samples(info: dict, rows: np.ndarray, width: int) -> np.ndarray:
    """Unfiltered scanlines to an array (rows, width, stored channels) of sample values."""
    depth, ch = info["depth"], _CHANNELS[info["color"]]
    if depth == 8:
        return rows.reshape(rows.shape[0], -1)[:, : width * ch].reshape(rows.shape[0], width, ch)
    if depth == 16:
        v = rows.reshape(rows.shape[0], -1)[:, : width * ch * 2].astype(np.uint16)
        return ((v[:, 0::2] << 8) | v[:, 1::2]).reshape(rows.shape[0], width, ch)
    bits = np.unpackbits(rows, axis=1)
    per = bits[:, : width * depth].reshape(rows.shape[0], width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (per * weights).sum(axis=2, dtype=np.uint16).astype(np.uint8).reshape(rows.shape[0], width, 1)


def decode(data: bytes) -> tuple[np.ndarray, int]:
    """Decode to ``(pixels uint8 array (h, w, 3) in RGB, stored channel count)``.

    Grey is replicated to three channels, alpha is dropped, palettes are
    expanded, and 16-bit samples keep their high byte; low bit depths of grey
    are scaled to 0..255.
    """
    info = read_chunks(data)
    raw = np.frombuffer(inflate(info), dtype=np.uint8)
    w, h, depth, color = info["width"], info["height"], info["depth"], info["color"]
    ch = _CHANNELS[color]
    bpp = max(1, ch * depth // 8)
    full = np.zeros((h, w, ch), dtype=np.uint16 if depth == 16 else np.uint8)
    offset = 0
    for x0, y0, dx, dy, pw, ph in _passes(info):
        stride = _row_bytes(info, pw)
        size = ph * (stride + 1)
        rows = _unfilter(raw[offset: offset + size], ph, stride, bpp)
        offset += size
        full[y0::dy, x0::dx] = _samples(info, rows, pw)
    if depth == 16:
        full = (full >> 8).astype(np.uint8)
    elif depth < 8 and color == 0:
        full = (full.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if color == 3:
        pal = info["palette"]
        idx = full[..., 0]
        if idx.max(initial=0) >= len(pal):
            raise PngError("palette index out of range")
        rgb = pal[idx]
    elif color in (0, 4):
        rgb = np.repeat(full[..., :1], 3, axis=2)
    else:
        rgb = full[..., :3]
    stored = 3 if color == 3 else ch
    return np.ascontiguousarray(rgb), stored


def header(data: bytes) -> tuple[int, int, int] | None:
    """``(width, height, stored channels)`` of a complete, valid PNG, else None."""
    try:
        info = read_chunks(data)
        inflate(info)
    except (PngError, struct.error):
        return None
    return info["width"], info["height"], 3 if info["color"] == 3 else _CHANNELS[info["color"]]


def try_decode(data: bytes):
    try:
        return decode(data)
    except (PngError, struct.error, ValueError):
        return None


def encode_rgb(pixels: np.ndarray) -> bytes:
    """Encode an RGB uint8 array as a PNG (no filtering, zlib level 6)."""
    h, w, _ = pixels.shape
    rows = np.concatenate([np.zeros((h, 1), np.uint8), pixels.reshape(h, w * 3)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + chunk(b"IEND", b"")
