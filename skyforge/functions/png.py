"""A small, strict PNG codec used inside image tasks (numpy + zlib).

Decoding accepts only complete files: the signature, an IHDR first, intact chunk
CRCs, IDAT data that inflates to exactly the expected size, and an IEND at the
end.  Anything else raises :class:`PngError` with a short reason, which the image
jobs report per row.  Output pixels are 8-bit BGR, three channels, the layout the
face detector and the annotator work in: gray is repeated over the three
channels, alpha is dropped without blending, 16-bit samples keep their high byte.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Colour type -> samples per pixel.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths that each colour type allows.
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column, first row, column step and row step of each interlacing pass.
_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class PngError(ValueError):
    """The bytes are not a complete, valid PNG image."""


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while pos < len(data):
        if pos + 8 > len(data):
            raise PngError("truncated chunk header")
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        ctype = data[pos + 4:pos + 8]
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError(f"truncated {ctype.decode('latin-1')} chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError(f"bad CRC in {ctype.decode('latin-1')} chunk")
        yield ctype, body
        pos = end + 4


def _unfilter(raw: bytes, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the scanline filters.

    "Sub" adds up each sample along the row, a running sum.  "Average" and "Paeth" need the pixel to the left
    in its final form, so they go pixel by pixel, on plain integers: short numpy calls would cost more.
    """
    expected = height * (row_bytes + 1)
    if len(raw) != expected:
        raise PngError(f"image data has {len(raw)} bytes, expected {expected}")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, row_bytes + 1)
    out = np.zeros((height + 1, row_bytes), dtype=np.uint8)
    out[1:] = rows[:, 1:]
    for y, kind in enumerate(rows[:, 0].tolist(), 1):
        if kind == 1:
            pixels = out[y].reshape(-1, bpp)
            np.cumsum(pixels, axis=0, dtype=np.uint8, out=pixels)
        elif kind == 2:
            out[y] += out[y - 1]
        elif kind in (3, 4):
            restore = _average if kind == 3 else _paeth
            for sample in range(bpp):
                out[y, sample::bpp] = restore(out[y, sample::bpp].tolist(), out[y - 1, sample::bpp].tolist())
        elif kind:
            raise PngError(f"unknown filter type {kind}")
    return out[1:]


def _average(line: list[int], above: list[int]) -> list[int]:
    """One sample of each pixel, stored as the difference from the mean of its left and upper neighbours."""
    left, out = 0, []
    for value, up in zip(line, above):
        left = (value + ((left + up) >> 1)) & 0xFF
        out.append(left)
    return out


def _paeth(line: list[int], above: list[int]) -> list[int]:
    """One sample of each pixel, stored as the difference from whichever neighbour is nearest to left + up - corner."""
    left = corner = 0
    out = []
    for value, up in zip(line, above):
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = left if to_left <= to_up and to_left <= to_corner else up if to_up <= to_corner else corner
        left, corner = (value + nearest) & 0xFF, up
        out.append(left)
    return out


def _samples(rows: np.ndarray, width: int, depth: int, samples: int) -> np.ndarray:
    """Scanline bytes to an (h, w, samples) array of integer sample values."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, :width * samples].reshape(h, width, samples).astype(np.int32)
    if depth == 16:
        wide = rows[:, :width * samples * 2].reshape(h, width * samples, 2).astype(np.int32)
        return ((wide[..., 0] << 8) | wide[..., 1]).reshape(h, width, samples)
    bits = np.unpackbits(rows, axis=1)[:, :width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.int32)
    return (bits.astype(np.int32) @ weights).reshape(h, width, 1)


def _row_bytes(width: int, depth: int, samples: int) -> int:
    return (width * depth * samples + 7) // 8


def _data_bytes(width: int, height: int, depth: int, samples: int, interlace: int) -> int:
    """Size of the filtered image data that the header announces."""
    total = 0
    for left, top, across, down in _PASSES if interlace else ((0, 0, 1, 1),):
        w, h = -(-(width - left) // across), -(-(height - top) // down)
        if w > 0 and h > 0:
            total += h * (1 + _row_bytes(w, depth, samples))
    return total


def _inflated(packed: bytes, size: int) -> bytes:
    """The unpacked image data; stops one byte past the announced size, so a small file cannot fill the memory."""
    stream = zlib.decompressobj()
    try:
        raw = stream.decompress(packed, min(size, 2 ** 62) + 1)
    except zlib.error as exc:
        raise PngError(f"corrupt image data: {exc}") from None
    if len(raw) > size:
        raise PngError(f"image data has more than the expected {size} bytes")
    if not stream.eof:
        raise PngError("corrupt image data: incomplete stream")
    if len(raw) < size:
        raise PngError(f"image data has {len(raw)} bytes, expected {size}")
    return raw


def _image(raw: bytes, width: int, height: int, depth: int, samples: int) -> np.ndarray:
    rows = _unfilter(raw, height, _row_bytes(width, depth, samples), max(1, depth * samples // 8))
    return _samples(rows, width, depth, samples)


def _interlaced(raw: bytes, width: int, height: int, depth: int, samples: int) -> np.ndarray:
    """Put the seven reduced images of an interlaced file in their places."""
    out, at = None, 0
    for left, top, across, down in _PASSES:
        w, h = -(-(width - left) // across), -(-(height - top) // down)
        if w > 0 and h > 0:
            size = h * (1 + _row_bytes(w, depth, samples))
            part = _image(raw[at:at + size], w, h, depth, samples)
            at += size
            if out is None:
                out = np.zeros((height, width, samples), part.dtype)
            out[top::down, left::across] = part
    if at != len(raw):
        raise PngError("interlaced image data has the wrong length")
    return out


def decode(data: bytes) -> tuple[int, int, int, np.ndarray]:
    """Decode PNG bytes to (height, width, channels in the file, BGR uint8 array h x w x 3)."""
    if data is None or len(data) == 0:
        raise PngError("empty file")
    if not data.startswith(SIGNATURE):
        raise PngError("not a PNG file")
    header = palette = None
    idat = []
    seen_end = False
    for ctype, body in _chunks(data):
        if seen_end:
            raise PngError("data after IEND")
        if header is None and ctype != b"IHDR":
            raise PngError("IHDR is not the first chunk")
        if ctype == b"IHDR":
            if len(body) != 13:
                raise PngError("bad IHDR length")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            if not body or len(body) % 3:
                raise PngError("bad palette length")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            seen_end = True
    if header is None:
        raise PngError("no IHDR chunk")
    if not seen_end:
        raise PngError("missing IEND chunk")
    if not idat:
        raise PngError("no image data")
    width, height, depth, ctype_, _, _, interlace = header
    if depth not in _DEPTHS.get(ctype_, ()) or width == 0 or height == 0 or interlace > 1:
        raise PngError("unsupported image header")
    samples = _SAMPLES[ctype_]
    raw = _inflated(b"".join(idat), _data_bytes(width, height, depth, samples, interlace))
    values = _interlaced(raw, width, height, depth, samples) if interlace else _image(raw, width, height, depth, samples)
    if ctype_ == 3:
        if palette is None:
            raise PngError("palette image without PLTE")
        index = values[..., 0]
        if index.max(initial=0) >= len(palette):
            raise PngError("palette index out of range")
        rgb = palette[index].astype(np.int32)
        channels = 3
    else:
        scale = 257 if depth == 16 else (255 // ((1 << depth) - 1))
        if depth == 16:
            values = values >> 8
        elif depth < 8:
            values = values * scale
        if ctype_ in (0, 4):
            rgb = np.repeat(values[..., :1], 3, axis=2)
            channels = 1 if ctype_ == 0 else 2
        else:
            rgb = values[..., :3]
            channels = samples
    bgr = np.ascontiguousarray(rgb[..., ::-1].astype(np.uint8))
    return height, width, channels, bgr


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


def encode(bgr: np.ndarray) -> bytes:
    """Encode an h x w x 3 BGR uint8 array as an 8-bit RGB PNG."""
    h, w = bgr.shape[:2]
    rgb = np.ascontiguousarray(bgr[..., ::-1], dtype=np.uint8)
    raw = np.concatenate([np.zeros((h, 1), np.uint8), rgb.reshape(h, w * 3)], axis=1).tobytes()
    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw, 6)) + _chunk(b"IEND", b"")


def draw_boxes(bgr: np.ndarray, boxes, color=(0, 255, 0), thickness: int = 2) -> np.ndarray:
    """Outline each (x, y, w, h) box from (x, y) to (x + w, y + h), ``thickness`` pixels wide.

    ``color`` is in BGR order; the outline is clipped at the image border.
    """
    out = bgr.copy()
    h, w = out.shape[:2]
    lo, hi = thickness // 2, (thickness - 1) // 2
    for x, y, bw, bh in boxes:
        x0, y0, x1, y1 = int(x), int(y), int(x + bw), int(y + bh)
        for edge_y in (y0, y1):
            ys = slice(max(edge_y - lo, 0), min(edge_y + hi + 1, h))
            out[ys, max(x0 - lo, 0):min(x1 + hi + 1, w)] = color
        for edge_x in (x0, x1):
            xs = slice(max(edge_x - lo, 0), min(edge_x + hi + 1, w))
            out[max(y0 - lo, 0):min(y1 + hi + 1, h), xs] = color
    return out
