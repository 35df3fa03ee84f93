"""A small PNG reader for per-image statistics inside Spark tasks.

Only 8-bit, non-interlaced gray, gray+alpha, RGB and RGBA images are read; anything else,
or any file that is truncated, has a bad chunk checksum, or does not decompress to exactly
the expected pixel bytes, is reported as unreadable with a reason.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> channels stored per pixel (8-bit samples only).
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise PngError("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            raise PngError("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        start = y * (stride + 1)
        kind = raw[start]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=start + 1).astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            lanes = line.reshape(width, bpp)
            cur = (np.cumsum(lanes, axis=0) % 256).reshape(stride)
        elif kind == 2:
            cur = (line + prev) % 256
        elif kind in (3, 4):
            cur = np.zeros(stride, dtype=np.int32)
            for i in range(stride):
                a = int(cur[i - bpp]) if i >= bpp else 0
                b = int(prev[i])
                if kind == 3:
                    pred = (a + b) >> 1
                else:
                    c = int(prev[i - bpp]) if i >= bpp else 0
                    pred = _paeth(a, b, c)
                cur[i] = (int(line[i]) + pred) & 0xFF
        else:
            raise PngError(f"unknown filter type {kind}")
        out[y] = cur
        prev = cur.astype(np.int32)
    return out


def decode(data: bytes) -> tuple[int, int, int, np.ndarray]:
    """Return ``(width, height, channels, pixels)`` with pixels shaped (height, width, channels)."""
    if data is None or len(data) == 0:
        raise PngError("empty content")
    if not data.startswith(SIGNATURE):
        raise PngError("not a PNG signature")
    header, idat, ended = None, [], False
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise PngError("header of the wrong length")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended:
        raise PngError("missing IHDR or IEND")
    width, height, depth, colour, compression, filtering, interlace = header
    if depth != 8 or colour not in CHANNELS or interlace != 0 or compression != 0 or filtering != 0:
        raise PngError("unsupported PNG layout")
    if width == 0 or height == 0:
        raise PngError("empty image")
    channels = CHANNELS[colour]
    try:
        d = zlib.decompressobj()
        raw = d.decompress(b"".join(idat))
        if not d.eof:
            raise PngError("truncated image data")
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc
    if len(raw) != height * (width * channels + 1):
        raise PngError("image data of the wrong size")
    pixels = _unfilter(raw, width, height, channels).reshape(height, width, channels)
    return width, height, channels, pixels


def channel_stats(data: bytes) -> tuple[int, int, int, list[float], list[float]]:
    """Size, channel count, and per-channel mean and population deviation of a PNG."""
    width, height, channels, pixels = decode(data)
    values = pixels.reshape(-1, channels).astype(np.float64)
    return width, height, channels, values.mean(axis=0).tolist(), values.std(axis=0).tolist()
