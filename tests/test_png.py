"""PNG statistics on images written here with zlib and struct."""

import struct
import zlib

import pytest

from quarry.functions.png import PngError, channel_stats


def png(width, height, colour, rows, filter_type=0):
    channels = {0: 1, 2: 3, 6: 4}[colour]

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    raw = b"".join(bytes([filter_type]) + bytes(r) for r in rows)
    assert all(len(r) == width * channels for r in rows)
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_solid_red():
    data = png(2, 2, 2, [[255, 0, 0] * 2, [255, 0, 0] * 2])
    assert channel_stats(data) == (2, 2, 3, [255.0, 0.0, 0.0], [0.0, 0.0, 0.0])


def test_gray_with_sub_filter():
    # Sub filter: each byte stores the difference from the byte to its left.
    data = png(3, 1, 0, [[10, 10, 10]], filter_type=1)
    w, h, c, means, stds = channel_stats(data)
    assert (w, h, c) == (3, 1, 1) and means == [20.0]


def test_truncated_and_corrupt():
    data = png(2, 2, 6, [[1, 2, 3, 4] * 2, [5, 6, 7, 8] * 2])
    with pytest.raises(PngError):
        channel_stats(data[: len(data) - 20])
    broken = bytearray(data)
    broken[40] ^= 0xFF  # a flipped byte inside the image data breaks the chunk checksum
    with pytest.raises(PngError):
        channel_stats(bytes(broken))
    with pytest.raises(PngError):
        channel_stats(b"")


def test_header_of_the_wrong_length_is_an_unreadable_image():
    body = b"\0" * 12
    header = struct.pack(">I", len(body)) + b"IHDR" + body + struct.pack(">I", zlib.crc32(b"IHDR" + body))
    data = png(1, 1, 0, [[7]])
    with pytest.raises(PngError):
        channel_stats(data[:8] + header + data[8 + 25:])
