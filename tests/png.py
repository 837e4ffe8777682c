"""Writing PNG files for tests."""

import zlib

import numpy as np


def encode(pixels, *, bits=8):
    """An array of (height, width) grey levels or (height, width, 3) colours as PNG bytes."""
    a = np.asarray(pixels).astype(">u2" if bits == 16 else "u1")
    rows = b"".join(b"\0" + row.tobytes() for row in a)
    part = lambda kind, body: len(body).to_bytes(4, "big") + kind + body + zlib.crc32(kind + body).to_bytes(4, "big")
    size = a.shape[1].to_bytes(4, "big") + a.shape[0].to_bytes(4, "big")
    head = part(b"IHDR", size + bytes([bits, 2 if a.ndim == 3 else 0, 0, 0, 0]))
    return b"\x89PNG\r\n\x1a\n" + head + part(b"IDAT", zlib.compress(rows)) + part(b"IEND", b"")
