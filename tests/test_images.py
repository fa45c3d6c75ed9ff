"""PNG codec round trips, request statuses, Base64 export and the skew-aware join."""

from __future__ import annotations

import importlib.util
import base64
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyforge.functions import faces, png
from skyforge.operators import images, joins


def make_png(pixels: np.ndarray, color_type: int) -> bytes:
    """A minimal 8-bit PNG of the given colour type, written independently of the codec."""
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


# tiny images and a text file made up for the test
RGB = make_png(np.array([[[10, 20, 30]]]), 2)
GRAY = make_png(np.array([[9]]), 0)
RGBA = make_png(np.array([[[10, 20, 30, 40]]]), 6)
TEXT = b"this is not an image\n"


def test_decode_converts_to_three_channel_bgr():
    assert png.decode(RGB)[2] == 3 and png.decode(RGB)[3][0, 0].tolist() == [30, 20, 10]
    assert png.decode(GRAY)[2] == 1 and png.decode(GRAY)[3][0, 0].tolist() == [9, 9, 9]
    assert png.decode(RGBA)[2] == 4 and png.decode(RGBA)[3][0, 0].tolist() == [30, 20, 10]


@pytest.mark.parametrize("bad", [b"", TEXT, RGB[:-5], RGB[:30], RGB[:-12] + b"XXXX" + RGB[-8:]])
def test_incomplete_or_foreign_bytes_are_rejected(bad):
    with pytest.raises(png.PngError):
        png.decode(bad)


def test_encode_decode_round_trip_all_filters_random_image():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(17, 23, 3), dtype=np.uint8)
    h, w, channels, back = png.decode(png.encode(img))
    assert (h, w, channels) == (17, 23, 3)
    assert np.array_equal(back, img)


def test_filtered_scanlines_decode():
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, size=(6, 5, 3), dtype=np.uint8)
    rows = []
    prev = np.zeros(15, dtype=np.int32)
    for y in range(6):
        line = img[y, :, ::-1].reshape(-1).astype(np.int32)       # RGB order in the file
        kind = y % 5
        left = np.concatenate([np.zeros(3, np.int32), line[:-3]])
        up_left = np.concatenate([np.zeros(3, np.int32), prev[:-3]])
        if kind == 0:
            filt = line
        elif kind == 1:
            filt = line - left
        elif kind == 2:
            filt = line - prev
        elif kind == 3:
            filt = line - (left + prev) // 2
        else:
            p = left + prev - up_left
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
            filt = line - pred
        rows.append(bytes([kind]) + (filt & 0xFF).astype(np.uint8).tobytes())
        prev = line
    raw = b"".join(rows)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    data = (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", 5, 6, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
    assert np.array_equal(png.decode(data)[3], img)


def test_draw_boxes_outlines_in_green():
    img = np.zeros((10, 10, 3), dtype=np.uint8)
    out = png.draw_boxes(img, [(2, 2, 5, 5)])
    assert out[2, 4].tolist() == [0, 255, 0] and out[7, 4].tolist() == [0, 255, 0]
    assert out[4, 2].tolist() == [0, 255, 0] and out[4, 7].tolist() == [0, 255, 0]
    assert out[4, 4].tolist() == [0, 0, 0]


def test_no_detector_without_its_library():
    if importlib.util.find_spec("cv2") is None:
        with pytest.raises(faces.DetectorUnavailable):
            faces.load_detector()


def png_file(width, height, depth, kind, interlace, raw, palette=None):
    """A PNG made up for the test from raw filtered rows."""
    header = struct.pack(">IIBBBBB", width, height, depth, kind, 0, 0, interlace)
    extra = [png._chunk(b"PLTE", palette)] if palette is not None else []
    return png.SIGNATURE + b"".join([png._chunk(b"IHDR", header), *extra, png._chunk(b"IDAT", zlib.compress(raw)),
                                     png._chunk(b"IEND", b"")])


def test_interlaced_image_equals_the_plain_one():
    pixels = np.arange(9 * 11 * 3, dtype=np.uint8).reshape(9, 11, 3)
    raw = b""
    for left, top, across, down in ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)):
        raw += b"".join(b"\0" + row.tobytes() for row in pixels[top::down, left::across] if row.size)
    assert (png.decode(png_file(11, 9, 8, 2, 1, raw))[3] == pixels[..., ::-1]).all()


def test_malformed_palette_and_depth_are_errors_of_the_file():
    for data in (png_file(1, 1, 8, 3, 0, b"\0\0", palette=b"\1\2\3\4"), png_file(1, 1, 4, 2, 0, b"\0\0\0"),
                 png_file(1, 1, 16, 3, 0, b"\0\0\0", palette=b"\1\2\3")):
        with pytest.raises(png.PngError):
            png.decode(data)


def files_table(spark):
    rows = [("/img/a.png", RGB), ("/img/gray.png", GRAY), ("/img/text.txt", TEXT), ("/img/empty.png", b"")]
    return spark.createDataFrame([(p, bytearray(c), len(c)) for p, c in rows], "path string, content binary, length long")


def requests_table(spark):
    # request bodies made up for the test, including deliberately invalid UTF-8
    bodies = [b"/img/a.png\n", b"", " \t　".encode(), None, b"/img/missing.png", b"/img/text.txt",
              b"\xff\xfe/img/a.png", b"https://example.invalid/a.png", b"file:///img/gray.png", b"/img/empty.png"]
    rows = [(i, bytearray(b) if b is not None else None) for i, b in enumerate(bodies)]
    rows.append((0, bytearray(b"/img/a.png\n")))           # a redelivered copy of request 0
    df = spark.createDataFrame(rows, "request_id long, body binary")
    return df.withColumn("received_at", F.lit("2024-01-01 10:00:00").cast("timestamp"))


def test_load_images_outcomes(spark):
    out = {r.request_id: r for r in images.load_images(requests_table(spark), files_table(spark)).collect()}
    assert len(out) == 10
    assert [out[i].outcome for i in range(10)] == ["found", "empty", "empty", "null_body", "not_found", "found",
                                                   "not_utf8", "remote", "found", "found"]
    assert out[0].location == "/img/a.png" and bytes(out[0].content) == RGB and out[0].length == len(RGB)
    assert out[8].location == "/img/gray.png"
    assert out[4].content is None and out[4].length is None


def test_annotate_requests_gives_every_request_one_status(spark):
    # stand-in detector that reports one face in every image, to exercise drawing
    def one_face(gray):
        return [(0, 0, 1, 1)]

    out = {r.request_id: r for r in images.annotate_requests(requests_table(spark), files_table(spark),
                                                             detector=one_face).collect()}
    assert [out[i].status for i in range(10)] == [200, 400, 400, 500, 500, 500, 500, 500, 200, 500]
    ok = out[0]
    assert ok.n_faces == 1 and ok.error is None and "\n" not in ok.body
    h, w, _, pixels = png.decode(base64.b64decode(ok.body))
    assert (h, w) == (1, 1) and pixels[0, 0].tolist() == [0, 255, 0]
    for i in (1, 3, 4, 5, 6, 7, 9):
        assert out[i].body is None and out[i].n_faces is None and out[i].error


def test_base64_export_is_one_line(spark):
    payload = bytes(range(60))
    df = spark.createDataFrame([("p", bytearray(payload)), ("e", bytearray(b""))], "path string, content binary")
    rows = {r.path: r for r in images.base64_export(df).collect()}
    assert rows["p"].n_chars == 80 and "\n" not in rows["p"].body and "\r" not in rows["p"].body
    assert base64.b64decode(rows["p"].body) == payload
    assert rows["e"].body == "" and rows["e"].n_chars == 0


def test_decode_images_keeps_every_file(spark):
    out = {r.path: r for r in images.decode_images(files_table(spark)).collect()}
    assert len(out) == 4
    assert (out["/img/a.png"].blue, out["/img/a.png"].green, out["/img/a.png"].red) == (30, 20, 10)
    assert out["/img/gray.png"].channels == 1
    assert out["/img/text.txt"].error and out["/img/text.txt"].height is None
    assert out["/img/empty.png"].error


def test_skew_aware_join_equals_plain_join(spark):
    left_rows = [(i, "hot" if i % 2 else f"k{i % 7}") for i in range(400)] + [(1000, None)]
    left = spark.createDataFrame(left_rows, "id long, key string")
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k2", 3), ("other", 4)], "rkey string, v int")
    salted = joins.skew_aware_join(left, right, "key", "rkey", "left", rows_per_task=40, salt_source="id")
    plain = left.join(right, left.key == right.rkey, "left")
    assert sorted(map(tuple, salted.select("id", "key", "rkey", "v").collect()), key=str) == \
        sorted(map(tuple, plain.select("id", "key", "rkey", "v").collect()), key=str)
    # 200 of the rows share a key: five parts of 40 rows
    assert {tuple(r) for r in joins.heavy_keys(left, "key", 40).collect()} == {("hot", 5)}


def test_detector_failure_on_one_image_answers_500_for_its_requests_only(spark):
    # stand-in detector made up for the test: it fails on gray images only
    def picky(gray):
        if gray.shape == (1, 1) and int(gray[0, 0]) == 9:
            raise ValueError("cannot search this image")
        return []

    out = {r.request_id: r for r in images.annotate_requests(requests_table(spark), files_table(spark),
                                                             detector=picky).collect()}
    assert out[0].status == 200 and out[0].n_faces == 0
    assert out[8].status == 500 and "cannot search this image" in out[8].error and out[8].body is None


def test_missing_detector_library_fails_the_job(spark):
    def unavailable(gray):
        raise faces.DetectorUnavailable("no detector here")

    with pytest.raises(Exception, match="no detector here"):
        images.annotate_requests(requests_table(spark), files_table(spark), detector=unavailable).collect()
