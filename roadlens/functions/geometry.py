"""Well-known-binary (WKB / EWKB) geometry as Spark columns.

Geometry decodes with built-in expressions only: each 4- or 8-byte word is cut from the
binary value and read in the geometry's byte order, and a double is rebuilt exactly from
its sign, exponent and mantissa bits. A cut costs the same at any offset, so decoding
takes time in proportion to the number of vertices. Multipolygons, whose byte offsets depend on every
earlier ring, are read with ``aggregate`` carrying the offset.

Encoding runs the other way (``point_wkb``, ``line_wkb``, ``multipolygon_wkb``): each
double's bit pattern is computed exactly from its binary exponent and written as
little-endian hex, so exports hold standard WKB without leaving the JVM.

A geometry decodes when it is well formed, of the expected type, 2-D, in either byte
order and with or without an SRID word; anything else (null, truncated, other types)
decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
LINE_TYPE = ArrayType(POINT_TYPE)
MULTIPOLYGON_TYPE = ArrayType(ArrayType(ArrayType(POINT_TYPE)))

WKB_POINT, WKB_LINESTRING, WKB_POLYGON, WKB_MULTIPOLYGON = 1, 2, 3, 6
_SRID_FLAG = 0x20000000
_Z_OR_M_FLAGS = 0xC0000000


def _bytes(h: str, off: str, size: int = 1) -> str:
    """Hex text of ``size`` bytes of the binary value ``h`` at byte offset ``off``."""
    return f"hex(substr({h}, CAST({off} AS INT) + 1, {size}))"


def _word(h: str, le: str, off: str, size: int) -> str:
    """Hex text of ``size`` bytes at byte offset ``off``, most significant byte first."""
    reversed_bytes = ", ".join(_bytes(h, f"({off} + {k})") for k in reversed(range(size)))
    return f"(CASE WHEN {le} THEN concat({reversed_bytes}) ELSE {_bytes(h, f'({off})', size)} END)"


def _u32(h: str, le: str, off: str) -> str:
    return f"CAST(conv({_word(h, le, off, 4)}, 16, 10) AS BIGINT)"


def _bits(word: str) -> str:
    """(hi, lo) 32-bit halves of a 16-hex-digit word, as a struct."""
    return (f"named_struct('hi', CAST(conv(substr({word}, 1, 8), 16, 10) AS BIGINT), "
            f"'lo', CAST(conv(substr({word}, 9, 8), 16, 10) AS BIGINT))")


def _double(hi: str, lo: str) -> str:
    """IEEE-754 double from its high and low 32-bit halves, rebuilt exactly."""
    exp = f"(shiftright({hi}, 20) & 2047)"
    mant = f"(({hi} & 1048575) * 4294967296 + {lo})"
    sign = f"(1.0D - 2.0D * shiftright({hi}, 31))"
    return (f"({sign} * (CASE WHEN {exp} = 2047 THEN (CASE WHEN {mant} = 0 THEN double('Infinity') "
            f"ELSE double('NaN') END) "
            f"WHEN {exp} = 0 THEN CAST({mant} AS DOUBLE) * pow(2.0D, -1074) "
            f"ELSE CAST({mant} + 4503599627370496 AS DOUBLE) * pow(2.0D, {exp} - 1075) END))")


def _bind(value: str, var: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``var`` inside ``body``."""
    return f"transform(array({value}), {var} -> {body})[0]"


def _decode(geom: str, expected_type: int, body: str) -> str:
    """Parse the WKB header of column ``geom`` and evaluate ``body`` for valid input.

    Inside ``body``: ``h`` is the binary value, ``a.le`` the byte order flag and ``c.off``
    the byte offset after the header (and SRID word, when present).
    """
    h_expr = f"`{geom}`"
    a_expr = (f"named_struct('le', {_bytes('h', '0')} = '01', "
              f"'ok', coalesce(length(h) >= 5 AND {_bytes('h', '0')} IN ('00', '01'), false))")
    t_expr = f"CASE WHEN a.ok THEN {_u32('h', 'a.le', '1')} END"
    c_expr = (f"named_struct('ok', coalesce((t & {_Z_OR_M_FLAGS}) = 0 AND (t & 268435455) = {expected_type}, false), "
              f"'off', CASE WHEN (t & {_SRID_FLAG}) <> 0 THEN 9 ELSE 5 END)")
    inner = f"CASE WHEN c.ok THEN {body} END"
    return _bind(h_expr, "h", _bind(a_expr, "a", _bind(t_expr, "t", _bind(c_expr, "c", inner))))


def _xy(off: str, var: str, le: str = "a.le") -> str:
    """A struct (x, y) read at byte offset ``off``; ``var`` names the bound bit halves."""
    bits = (f"named_struct('x', {_bits(_word('h', le, off, 8))}, "
            f"'y', {_bits(_word('h', le, f'{off} + 8', 8))})")
    point = (f"named_struct('x', {_double(f'{var}.x.hi', f'{var}.x.lo')}, "
             f"'y', {_double(f'{var}.y.hi', f'{var}.y.lo')})")
    return _bind(bits, var, point)


def point_xy(geom_col: str) -> Column:
    """Struct (x, y) of the WKB point in ``geom_col``; null when it does not decode."""
    body = "CASE WHEN length(h) >= c.off + 16 THEN " + _xy("c.off", "b") + " END"
    return F.expr(_decode(geom_col, WKB_POINT, body)).cast(POINT_TYPE)


def line_points(geom_col: str) -> Column:
    """Vertices of the WKB line string in ``geom_col``; null when it does not decode."""
    n = _u32("h", "a.le", "c.off")
    pts = f"transform(sequence(0, n - 1), i -> {_xy('(c.off + 4 + 16 * i)', 'b')})"
    body = (f"CASE WHEN length(h) >= c.off + 4 THEN "
            + _bind(n, "n", f"CASE WHEN length(h) >= c.off + 4 + 16 * n THEN "
                            f"(CASE WHEN n = 0 THEN array() ELSE {pts} END) END")
            + " END")
    return F.expr(_decode(geom_col, WKB_LINESTRING, body)).cast(LINE_TYPE)


def decode_point_columns(df: DataFrame, geom_col: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``lon`` and ``lat`` decoded from the WKB point in ``geom_col`` (null when invalid)."""
    return (df.withColumn("_roadlens_pt", point_xy(geom_col))
              .withColumns({lon: F.col("_roadlens_pt.x"), lat: F.col("_roadlens_pt.y")})
              .drop("_roadlens_pt"))


def decode_line_column(df: DataFrame, geom_col: str, out: str = "points") -> DataFrame:
    """Add ``out``: the vertices of the WKB line string in ``geom_col`` (null when invalid)."""
    return df.withColumn(out, line_points(geom_col))


def _fmt_number(c: Column) -> Column:
    """Plain decimal text (no exponent) with trailing zeros removed."""
    s = F.format_string("%.12f", c)
    s = F.regexp_replace(s, r"0+$", "")
    return F.regexp_replace(s, r"\.$", "")


def line_wkt(points) -> Column:
    """'LINESTRING(x y, x y, ...)' of an array of (x, y) structs."""
    pts = F.col(points) if isinstance(points, str) else points
    body = F.array_join(F.transform(pts, lambda p: F.concat_ws(" ", _fmt_number(p["x"]), _fmt_number(p["y"]))), ", ")
    return F.when(pts.isNull(), None).when(F.size(pts) == 0, F.lit("LINESTRING EMPTY")) \
        .otherwise(F.concat(F.lit("LINESTRING("), body, F.lit(")")))


# ---------------------------------------------------------------------------
# Multipolygons: every part and ring starts where the previous one ended, so parts
# and rings are read with ``aggregate``, carrying the byte offset and a validity flag.

_RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
_PARTS_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _upto(n: str) -> str:
    """0 .. n-1 (empty for n <= 0; ``sequence`` alone would count down)."""
    return f"CASE WHEN {n} > 0 THEN sequence(0, {n} - 1) ELSE CAST(array() AS array<int>) END"


def _zero(off: str, name: str, list_type: str, ok: str) -> str:
    """Start value of a reading loop: offset, empty list and flag, all typed and nullable
    like the loop's step result."""
    return (f"named_struct('off', CASE WHEN {ok} IS NOT NULL THEN {off} END, "
            f"'{name}', CASE WHEN {ok} IS NOT NULL THEN CAST(array() AS {list_type}) END, "
            f"'ok', CAST(CASE WHEN {ok} IS NOT NULL THEN {ok} END AS BOOLEAN))")


def _ring_step() -> str:
    """Read one ring at ``r.off`` in byte order ``q.le``."""
    n = _u32("h", "q.le", "r.off")
    pts = f"transform({_upto('n')}, i -> {_xy('(r.off + 4 + 16 * i)', 'b', 'q.le')})"
    ok = "r.ok AND length(h) >= r.off + 4 AND length(h) >= r.off + 4 + 16 * n"
    body = (f"named_struct('off', CAST(r.off + 4 + 16 * n AS BIGINT), "
            f"'rings', CAST(CASE WHEN {ok} THEN concat(r.rings, array({pts})) ELSE r.rings END AS {_RINGS_TYPE}), "
            f"'ok', CAST({ok} AS BOOLEAN))")
    return _bind(f"CASE WHEN r.ok AND length(h) >= r.off + 4 THEN {n} ELSE 0 END", "n", body)


def _part_step() -> str:
    """Read one polygon (its own header, ring count and rings) at ``p.off``."""
    q_expr = (f"named_struct('le', {_bytes('h', 'p.off')} = '01', "
              f"'ok', p.ok AND length(h) >= p.off + 9 AND {_bytes('h', 'p.off')} IN ('00', '01'))")
    t = _u32("h", "q.le", "p.off + 1")
    u_expr = (f"named_struct('ok', q.ok AND coalesce(({t} & {_Z_OR_M_FLAGS}) = 0 AND ({t} & 268435455) = {WKB_POLYGON}, false), "
              f"'off', p.off + CASE WHEN ({t} & {_SRID_FLAG}) <> 0 THEN 9 ELSE 5 END)")
    nr = _u32("h", "q.le", "u.off")
    rings = (f"aggregate({_upto('nr')}, {_zero('CAST(u.off + 4 AS BIGINT)', 'rings', _RINGS_TYPE, 'u.ok')}, "
             f"(r, j) -> {_ring_step()})")
    after = (f"named_struct('off', CAST(g.off AS BIGINT), 'parts', CAST(CASE WHEN g.ok THEN concat(p.parts, array(g.rings)) "
             f"ELSE p.parts END AS {_PARTS_TYPE}), 'ok', CAST(g.ok AS BOOLEAN))")
    body = _bind(f"CASE WHEN u.ok AND length(h) >= u.off + 4 THEN {nr} ELSE 0 END", "nr",
                 _bind(f"CASE WHEN u.ok AND length(h) >= u.off + 4 THEN {rings} "
                       f"ELSE {_zero('CAST(u.off AS BIGINT)', 'rings', _RINGS_TYPE, 'false')} END",
                       "g", after))
    return _bind(q_expr, "q", _bind(u_expr, "u", body))


def multipolygon_parts(geom_col: str) -> Column:
    """Parts, rings and (x, y) vertices of the WKB/EWKB multipolygon in ``geom_col``;
    null when it does not decode (either byte order per part, optional SRID)."""
    n = _u32("h", "a.le", "c.off")
    parts = (f"aggregate({_upto('np')}, {_zero('CAST(c.off + 4 AS BIGINT)', 'parts', _PARTS_TYPE, 'true')}, "
             f"(p, k) -> {_part_step()})")
    body = ("CASE WHEN length(h) >= c.off + 4 THEN "
            + _bind(n, "np", _bind(parts, "m", "CASE WHEN m.ok THEN m.parts END")) + " END")
    return F.expr(_decode(geom_col, WKB_MULTIPOLYGON, body)).cast(MULTIPOLYGON_TYPE)


def decode_multipolygons(df: DataFrame, key: str, geom_col: str, out: str = "parts") -> DataFrame:
    """(key, out) for every row: ``out`` is the decoded multipolygon of ``geom_col`` or null."""
    return df.select(key, multipolygon_parts(geom_col).alias(out))


# ---------------------------------------------------------------------------
# Encoding: (x, y) structs to little-endian WKB.

def _double_bits(v: str) -> str:
    """IEEE-754 bit pattern of the double ``v`` as a BIGINT, computed exactly.

    ``floor(log2(|v|))`` can be one off near powers of two, so the exponent is corrected
    against ``pow(2, e)``, which is exact. Scaling by powers of two is exact, so the
    mantissa is too; subnormals are scaled up in two exact steps. Negative zero is told
    apart by its text, as it compares equal to zero.
    """
    sign = (f"(CASE WHEN {v} < 0 OR ({v} = 0 AND CAST({v} AS STRING) = '-0.0') "
            f"THEN shiftleft(1L, 63) ELSE 0L END)")
    e0 = f"CAST(floor(log2(abs({v}))) AS INT)"
    e = (f"(e0 - CASE WHEN abs({v}) < pow(2.0D, e0) THEN 1 ELSE 0 END "
         f"+ CASE WHEN abs({v}) >= pow(2.0D, e0 + 1) THEN 1 ELSE 0 END)")
    normal = _bind(e, "e", "(shiftleft(CAST(e + 1023 AS BIGINT), 52) | "
                           f"CAST((abs({v}) / pow(2.0D, e) - 1.0D) * pow(2.0D, 52) AS BIGINT))")
    magnitude = (f"CASE WHEN isnan({v}) THEN 9221120237041090560L "
                 f"WHEN abs({v}) = double('Infinity') THEN 9218868437227405312L "
                 f"WHEN {v} = 0 THEN 0L "
                 f"WHEN abs({v}) < pow(2.0D, -1022) "
                 f"THEN CAST(abs({v}) * pow(2.0D, 537) * pow(2.0D, 537) AS BIGINT) "
                 f"ELSE {_bind(e0, 'e0', normal)} END")
    return f"({sign} | {magnitude})"


def _le_hex(value: str, size: int) -> str:
    """Hex text of the ``size``-byte integer ``value``, least significant byte first."""
    digits = f"lpad(hex({value}), {2 * size}, '0')"
    pairs = ", ".join(f"substr(w, {2 * k + 1}, 2)" for k in reversed(range(size)))
    return _bind(digits, "w", f"concat({pairs})")


def _xy_hex(p: str) -> str:
    return (f"concat({_le_hex(_bind(f'{p}.x', 'v', _double_bits('v')), 8)}, "
            f"{_le_hex(_bind(f'{p}.y', 'v', _double_bits('v')), 8)})")


def _points_hex(pts: str, var: str) -> str:
    return (f"concat({_le_hex(f'size({pts})', 4)}, "
            f"array_join(transform({pts}, {var} -> {_xy_hex(var)}), ''))")


def _header(kind: int) -> str:
    """Byte order mark (little-endian) and geometry type."""
    return f"'01{kind:02X}000000'"


def point_wkb(point: str) -> Column:
    """Little-endian WKB of the (x, y) struct column ``point``; null stays null."""
    return _encode(point, lambda p: f"concat({_header(WKB_POINT)}, {_xy_hex(p)})")


def line_wkb(points: str) -> Column:
    """Little-endian WKB line string of the (x, y) array column ``points``; null stays null."""
    return _encode(points, lambda p: f"concat({_header(WKB_LINESTRING)}, {_points_hex(p, 'q')})")


def multipolygon_wkb(parts: str) -> Column:
    """Little-endian WKB multipolygon of the column ``parts`` (parts, rings, (x, y) vertices);
    null stays null."""
    def body(g: str) -> str:
        ring = _points_hex("r", "q")
        polygon = (f"concat({_header(WKB_POLYGON)}, {_le_hex('size(pg)', 4)}, "
                   f"array_join(transform(pg, r -> {ring}), ''))")
        return (f"concat({_header(WKB_MULTIPOLYGON)}, {_le_hex(f'size({g})', 4)}, "
                f"array_join(transform({g}, pg -> {polygon}), ''))")
    return _encode(parts, body)


def _encode(col: str, body) -> Column:
    """unhex of ``body`` applied to the named column, bound once; null stays null."""
    return F.expr(_bind(f"`{col}`", "g", f"CASE WHEN g IS NOT NULL THEN unhex({body('g')}) END"))


def point_wkt(point) -> Column:
    """'POINT(x y)' of an (x, y) struct, numbers in plain decimal notation."""
    p = F.col(point) if isinstance(point, str) else point
    return F.when(p.isNull(), None).otherwise(
        F.concat(F.lit("POINT("), _fmt_number(p["x"]), F.lit(" "), _fmt_number(p["y"]), F.lit(")")))


_ENCODERS = {
    ("point", "wkb"): point_wkb, ("line", "wkb"): line_wkb, ("multipolygon", "wkb"): multipolygon_wkb,
    ("point", "wkt"): point_wkt, ("line", "wkt"): line_wkt,
}


def encode_geometry(df: DataFrame, column: str, kind: str, fmt: str = "wkb", out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``geom_<fmt>``): the decoded geometry in ``column`` written back
    as WKB or WKT text for export. ``kind`` is point, line or multipolygon (WKB only)."""
    try:
        encoder = _ENCODERS[(kind, fmt)]
    except KeyError:
        raise ValueError(f"cannot encode {kind} geometry as {fmt}") from None
    return df.withColumn(out or f"geom_{fmt}", encoder(column))
