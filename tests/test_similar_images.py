"""Look-alike images against a comparison of all pairs."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from test_images import encode_png

from quarry.functions.png import PngError, decode
from quarry.operators.nearest import nearest_vectors
from quarry.plans.imaging import similar_images
from quarry.sources.tables import SCHEMAS


def all_pairs(ids, vectors, radius):
    """id -> (difference, nearest id), by comparing every vector with every other."""
    found = {}
    for i, v in zip(ids, vectors):
        gaps = np.round(np.abs(vectors - v).mean(axis=1), 6)
        best = min(((g, j) for g, j in zip(gaps.tolist(), ids) if j != i), default=None)
        if best and best[0] <= radius:
            found[i] = best
    return found


def plain_grid(content):
    """Cell means of an image whose pixels are each blown up to 4 by 4, so that no cell cuts one."""
    width, height, channels, pixels = decode(content)
    colours = pixels[:, :, [0, 1, 2] if channels >= 3 else [0, 0, 0]].astype(float)
    large = colours.repeat(4, axis=0).repeat(4, axis=1)
    return large.reshape(4, height, 4, width, 3).mean(axis=(1, 3)).ravel()


def as_dict(rows, key, near):
    return {r[key]: (r["difference"], r[near]) for r in rows}


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(0, 60, (40, 6))
    spread = rng.choice([0.0, 0.05, 0.6, 4.0], 400)
    vectors = centres[rng.integers(0, 40, 400)] + rng.normal(size=(400, 6)) * spread[:, None]
    vectors[:5] = np.round(vectors[:5])
    vectors[5:10] = vectors[:5] + [2, 2, 2, 2, 2, 2]  # exactly on the radius
    ids = rng.permutation(1000)[:400].tolist()
    table = spark.createDataFrame(list(zip(ids, vectors.tolist())), "id long, v array<double>")
    signs = [[1] * 6, [1, -1] * 3, [1, 1, 1, -1, -1, -1]]
    expected = all_pairs(ids, vectors, 2.0)
    assert 100 < len(expected) < 400
    assert as_dict(nearest_vectors(table, 2.0, signs).collect(), "id", "near_id") == expected
    assert nearest_vectors(table.where(F.col("id") < 0), 2.0, signs).count() == 0


def test_resized_gray_and_transparent_copies_are_found(spark):
    rng = np.random.default_rng(6)
    photo = rng.integers(0, 256, (6, 10, 3), dtype=np.uint8)
    gray = rng.integers(0, 256, (5, 7, 1), dtype=np.uint8)
    veil = rng.integers(0, 256, (6, 10, 1), dtype=np.uint8)
    images = {
        1: photo, 2: photo.repeat(3, axis=0).repeat(2, axis=1), 3: np.concatenate([photo, veil], axis=2),
        4: gray, 5: gray.repeat(3, axis=2), 6: rng.integers(0, 256, (4, 4, 3), dtype=np.uint8),
    }
    when = dt.datetime(2025, 1, 1)
    rows = [(i, f"{i}.png", when, encode_png(p)) for i, p in images.items()]
    rows += [(7, "7.png", when, None), (8, "8.png", when, rows[0][3][:-9])]  # made-up unreadable files
    root = tempfile.mkdtemp(prefix="quarry-images-")
    spark.createDataFrame(rows, SCHEMAS["images"]).write.parquet(os.path.join(root, "images.parquet"))
    found = as_dict(similar_images(spark, root).collect(), "image_id", "similar_id")
    assert found == {1: (0, 2), 2: (0, 1), 3: (0, 1), 4: (0, 5), 5: (0, 4)}


def test_whole_collection_equals_all_pairs(spark, medium):
    grids = {}
    for r in spark.read.parquet(f"{medium}/images.parquet").collect():
        try:
            grids[r.image_id] = plain_grid(r.content)
        except PngError:
            pass
    expected = all_pairs(list(grids), np.array(list(grids.values())), 2.0)
    assert expected and as_dict(similar_images(spark, medium).collect(), "image_id", "similar_id") == expected
