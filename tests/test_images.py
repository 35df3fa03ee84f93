"""Image statistics job against NumPy statistics of pixels the test encodes itself."""

import datetime as dt
import os
import struct
import tempfile
import zlib

import numpy as np

from quarry.plans.imaging import image_stats
from quarry.sources.tables import SCHEMAS

COLOR_TYPES = {1: 0, 3: 2, 4: 6}


def encode_png(pixels: np.ndarray) -> bytes:
    """A minimal 8-bit PNG of ``pixels`` (height x width x channels), every row unfiltered."""
    height, width, channels = pixels.shape

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, COLOR_TYPES[channels], 0, 0, 0)
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(height))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_stats_match_numpy_and_bad_files_are_left_out(spark):
    rng = np.random.default_rng(4)
    images = {
        1: rng.integers(0, 256, (4, 5, 1), dtype=np.uint8),
        2: rng.integers(0, 256, (7, 3, 3), dtype=np.uint8),
        3: rng.integers(0, 256, (6, 6, 4), dtype=np.uint8),
        4: np.full((2, 2, 3), 200, dtype=np.uint8),
    }
    when = dt.datetime(2025, 1, 1)
    rows = [(i, f"img/{i}.PNG", when, encode_png(p)) for i, p in images.items()]
    # Made-up broken files: cut short, empty and missing content.
    rows += [(5, "img/5.png", when, encode_png(images[2])[:-20]), (6, "img/6.png", when, b""),
             (7, "img/7.png", when, None)]
    rows.append((8, "img/8.png", when, rows[1][3]))  # the same bytes as image 2
    root = tempfile.mkdtemp(prefix="quarry-images-")
    spark.createDataFrame(rows, SCHEMAS["images"]).write.parquet(os.path.join(root, "images.parquet"))

    got = {r["image_id"]: r for r in image_stats(spark, root).collect()}
    assert set(got) == {1, 2, 3, 4, 8}
    images[8] = images[2]
    for image_id, pixels in images.items():
        h, w, c = pixels.shape
        flat = pixels.reshape(-1, c).astype(np.float64)
        r = got[image_id]
        assert (r["width"], r["height"], r["channels"]) == (w, h, c)
        assert np.allclose(r["means"], flat.mean(axis=0), rtol=0, atol=1e-9)
        assert np.allclose(r["stds"], flat.std(axis=0), rtol=0, atol=1e-9)
