"""A plain-Python WKB multipolygon reader, used to check the Spark decoder."""

from __future__ import annotations

import struct


class _Reader:
    def __init__(self, buf: bytes):
        self.buf, self.pos, self.fmt = buf, 0, "<"

    def need(self, n: int) -> None:
        if self.pos + n > len(self.buf):
            raise ValueError("truncated")

    def order(self) -> None:
        self.need(1)
        b = self.buf[self.pos]
        self.pos += 1
        if b not in (0, 1):
            raise ValueError("byte order")
        self.fmt = "<" if b == 1 else ">"

    def u32(self) -> int:
        self.need(4)
        v = struct.unpack_from(self.fmt + "I", self.buf, self.pos)[0]
        self.pos += 4
        return v

    def header(self, expected: int) -> None:
        self.order()
        t = self.u32()
        if t & 0xC0000000 or (t & 0x0FFFFFFF) != expected:
            raise ValueError("type")
        if t & 0x20000000:
            self.u32()

    def points(self, n: int) -> list[dict]:
        self.need(16 * n)
        vals = struct.unpack_from(f"{self.fmt}{2 * n}d", self.buf, self.pos)
        self.pos += 16 * n
        return [{"x": vals[2 * i], "y": vals[2 * i + 1]} for i in range(n)]


def parse_multipolygon(buf):
    """Parts, rings and vertices of a WKB/EWKB multipolygon; None when it does not decode."""
    if buf is None:
        return None
    try:
        r = _Reader(bytes(buf))
        r.header(6)
        parts = []
        for _ in range(r.u32()):
            r.header(3)
            parts.append([r.points(r.u32()) for _ in range(r.u32())])
        return parts
    except (ValueError, struct.error):
        return None


def parse_point(buf):
    """(x, y) of a 2-D WKB/EWKB point; None when it does not decode."""
    if buf is None:
        return None
    try:
        r = _Reader(bytes(buf))
        r.header(1)
        p = r.points(1)[0]
        return p["x"], p["y"]
    except (ValueError, struct.error):
        return None


def parse_line(buf):
    """Vertices of a 2-D WKB/EWKB line string; None when it does not decode."""
    if buf is None:
        return None
    try:
        r = _Reader(bytes(buf))
        r.header(2)
        return [(p["x"], p["y"]) for p in r.points(r.u32())]
    except (ValueError, struct.error):
        return None
