"""Image collections: per-image statistics with quarantine, identical copies and look-alikes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.png import PngError, channel_stats, decode
from quarry.operators.nearest import nearest_vectors
from quarry.sources.storage import output_path, write_table
from quarry.sources.tables import read_table

DECODED_SCHEMA = (
    "image_id BIGINT, path STRING, width INT, height INT, channels INT, "
    "means ARRAY<DOUBLE>, stds ARRAY<DOUBLE>, reason STRING"
)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for image_id, path, content in zip(pdf["image_id"], pdf["path"], pdf["content"]):
            try:
                if content is None:
                    raise PngError("no content")
                w, h, c, means, stds = channel_stats(bytes(content))
                rows.append((image_id, path, w, h, c, means, stds, None))
            except PngError as exc:
                rows.append((image_id, path, None, None, None, None, None, str(exc)))
        yield pd.DataFrame(rows, columns=["image_id", "path", "width", "height", "channels", "means", "stds",
                                          "reason"])


def decode_images(images: DataFrame) -> DataFrame:
    """Decode every image in Arrow batches; unreadable ones carry a ``reason``."""
    return images.select("image_id", "path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def spread_images(spark: SparkSession, root: str) -> DataFrame:
    """The image table, in enough partitions to decode on every core.

    Images are decoded where they are read. Only a table with fewer splits than the cluster
    has cores (one large row group, say) is spread out first.
    """
    images = read_table(spark, root, "images")
    cores = spark.sparkContext.defaultParallelism
    return images.repartition(cores, "image_id") if images.rdd.getNumPartitions() < cores else images


def image_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size, channels and per-channel mean and deviation of every decodable image.

    Unreadable images go to a quarantine table with their path and reason.
    """
    decoded = decode_images(spread_images(spark, root))
    stored = write_table(decoded, output_path(spark, "image_decoded"))
    write_table(stored.where(F.col("reason").isNotNull()).select("image_id", "path", "reason"),
                output_path(spark, "image_quarantine"))
    stats = stored.where(F.col("reason").isNull()).select("image_id", "width", "height", "channels", "means", "stds")
    return write_table(stats, output_path(spark, "image_stats"))


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Images whose bytes also appear under another id, grouped under the smallest id.

    Content is reduced to its SHA-256 digest and length in the JVM, so only 40 bytes per
    image are shuffled; groups are never expanded into pairs.
    """
    images = read_table(spark, root, "images").where(F.col("content").isNotNull() & (F.length("content") > 0))
    keyed = images.select("image_id", F.sha2("content", 256).alias("digest"), F.length("content").alias("bytes"))
    groups = keyed.groupBy("digest", "bytes").agg(F.min("image_id").alias("keep_id"), F.count("*").alias("copies"))
    return keyed.join(groups.where(F.col("copies") >= 2), ["digest", "bytes"]).select(
        "image_id", "keep_id", F.col("copies").cast("long").alias("copies"))


GRID = 4
SIMILAR = 2.0


def _cell_weights(pixels: int) -> np.ndarray:
    """Share of every pixel of a line in the mean of each of its equal cells."""
    edges = np.arange(GRID + 1) * pixels / GRID
    at = np.arange(pixels)
    overlap = np.minimum(edges[1:, None], at + 1) - np.maximum(edges[:-1, None], at)
    return np.clip(overlap, 0, None) * GRID / pixels


def colour_grid(content: bytes) -> np.ndarray:
    """Mean red, green and blue of the 4 by 4 cells laid over a PNG: all red values, then green, then blue."""
    width, height, channels, pixels = decode(content)
    colours = pixels[:, :, :3] if channels >= 3 else np.repeat(pixels[:, :, :1], 3, axis=2)
    return np.einsum("yi,xj,ijc->cyx", _cell_weights(height), _cell_weights(width), colours.astype(np.float64)).ravel()


def _grid_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for image_id, content in zip(pdf["image_id"], pdf["content"]):
            try:
                rows.append((image_id, colour_grid(content)))
            except PngError:
                continue  # image_stats reports unreadable files
        yield pd.DataFrame(rows, columns=["id", "v"])


def _grid_contrasts() -> list[list[int]]:
    """Signs that sum up a colour grid: brightness, right against left, bottom against top, green and blue against the rest."""
    colour, y, x = (axis.ravel() for axis in np.indices((3, GRID, GRID)))
    halves = [colour < 0, x >= GRID // 2, y >= GRID // 2, colour == 1, colour == 2]
    return [np.where(half, -1, 1).tolist() for half in halves]


def similar_images(spark: SparkSession, root: str) -> DataFrame:
    """For each image the most similar other one, so that resized and re-encoded copies are found.

    Images are compared by the mean colours of a 4 by 4 grid, whatever their size; those with
    no other within a mean difference of 2 (of 255) are left out.
    """
    grids = spread_images(spark, root).select("image_id", "content").mapInPandas(_grid_batches, "id BIGINT, v ARRAY<DOUBLE>")
    near = nearest_vectors(grids, SIMILAR, _grid_contrasts())
    return near.select(F.col("id").alias("image_id"), F.col("near_id").alias("similar_id"), "difference")
