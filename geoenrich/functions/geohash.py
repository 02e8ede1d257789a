"""Geohash as native Spark column expressions.

A geohash of precision ``p`` is a Z-order code over a regular grid: longitude
gets ``ceil(5p/2)`` bits, latitude ``floor(5p/2)``, the bits are interleaved
from the most significant one with longitude first, and each group of five
bits is one character of the base-32 alphabet below.  Every function here
builds a Catalyst expression (floor, shifts, masks, ``substr``, ``translate``),
so tagging billions of rows stays inside whole-stage code generation with no
Python on the executors.

Each character is read from a 32-entry table indexed by the character's own
longitude and latitude bits, the tables being generated from the interleaving
rule, so the expression stays small (linear in the precision).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash alphabet: digits and lower-case letters without a, i, l, o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12


def _char_bits(j: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) carried by character ``j``: (3, 2) for even j, (2, 3) for odd."""
    return (3, 2) if j % 2 == 0 else (2, 3)


def _char_table(j: int) -> str:
    """The 32 characters for every (x chunk, y chunk) of character ``j``, indexed x * 2^ybits + y.

    Bits alternate inside a character starting with longitude for even ``j``
    and with latitude for odd ``j``; the table is generated from that rule.
    """
    xb, yb = _char_bits(j)
    out = []
    for xc in range(1 << xb):
        for yc in range(1 << yb):
            code, xi, yi = 0, xb - 1, yb - 1
            for m in range(5):
                lng_bit = (m % 2 == 0) if j % 2 == 0 else (m % 2 == 1)
                if lng_bit:
                    bit, xi = (xc >> xi) & 1, xi - 1
                else:
                    bit, yi = (yc >> yi) & 1, yi - 1
                code = (code << 1) | bit
            out.append(GEOHASH_ALPHABET[code])
    return "".join(out)


def _chunk_digits(j: int, axis: int) -> str:
    """For each alphabet character, the digit of its x (axis 0) or y (axis 1) chunk in character ``j``."""
    table = _char_table(j)
    xb, yb = _char_bits(j)
    digits = []
    for ch in GEOHASH_ALPHABET:
        i = table.index(ch)
        digits.append(str(i >> yb if axis == 0 else i & ((1 << yb) - 1)))
    return "".join(digits)


def _chunk_shifts(precision: int, j: int) -> tuple[int, int]:
    """Right shifts that bring character ``j``'s x and y chunks to the low bits."""
    nx, ny = axis_bits(precision)
    xb, yb = _char_bits(j)
    x_before = (5 * j + 1) // 2
    y_before = (5 * j) // 2
    return nx - x_before - xb, ny - y_before - yb


def axis_bits(precision: int) -> tuple[int, int]:
    """Bits of (longitude, latitude) in a geohash of ``precision`` characters."""
    _check_precision(precision)
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _check_precision(precision: int) -> None:
    if not isinstance(precision, int) or not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be an int from 1 to 12, got {precision!r}")


def valid_point(lat: Column, lng: Column) -> Column:
    """True when both coordinates are finite degrees inside the geohash range.

    ``BETWEEN`` is false for null, NaN and infinity, so no separate checks are needed.
    """
    return lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)


def _axis_index(value: Column, span: float, bits: int) -> Column:
    # Divide first, then offset: the cell width is an exact binary multiple of
    # 45 degrees, so the quotient is floored without the rounding that
    # (value + 90) / 180 * 2^bits would introduce.  A value on a split goes to
    # the upper cell; the upper end of the range is clamped into the last cell.
    width = span / float(1 << bits)
    idx = F.floor(value / F.lit(width)) + F.lit(1 << (bits - 1))
    return F.least(idx, F.lit((1 << bits) - 1)).cast("long")


def _encode(x: Column, y: Column, precision: int) -> Column:
    """Geohash text of grid indices (x, y) with ``axis_bits(precision)`` bits each.

    Each character is looked up from its own x and y chunks, so x and y appear
    once per character and the expression grows linearly with the precision.
    """
    chars = []
    for j in range(precision):
        xb, yb = _char_bits(j)
        sx, sy = _chunk_shifts(precision, j)
        xc = F.shiftright(x, sx).bitwiseAND(F.lit((1 << xb) - 1))
        yc = F.shiftright(y, sy).bitwiseAND(F.lit((1 << yb) - 1))
        idx = xc * F.lit(1 << yb) + yc + F.lit(1)
        chars.append(F.substr(F.lit(_char_table(j)), idx.cast("int"), F.lit(1)))
    return F.concat(*chars)


def geohash(lat: Column | str, lng: Column | str, precision: int = 4) -> Column:
    """Standard base-32 geohash of (lat, lng); null for null, NaN, infinite or out-of-range points."""
    _check_precision(precision)
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    nx, ny = axis_bits(precision)
    x = _axis_index(lng, 360.0, nx)
    y = _axis_index(lat, 180.0, ny)
    return F.when(valid_point(lat, lng), _encode(x, y, precision))


def _decode_axis(cell: Column, precision: int, axis: int) -> Column:
    total = None
    for j in range(precision):
        xb, yb = _char_bits(j)
        sx, sy = _chunk_shifts(precision, j)
        ch = F.substr(cell, F.lit(j + 1), F.lit(1))
        digit = F.translate(ch, GEOHASH_ALPHABET, _chunk_digits(j, axis)).cast("long")
        part = F.shiftleft(digit, sx if axis == 0 else sy)
        total = part if total is None else total.bitwiseOR(part)
    return total


def cell_column(cell: Column | str, precision: int = 4) -> Column:
    """Column index x (0 to 2^lng_bits - 1) of a geohash of the given length, west to east."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    return _decode_axis(cell, precision, 0)


def cell_row(cell: Column | str, precision: int = 4) -> Column:
    """Row index y (0 to 2^lat_bits - 1) of a geohash of the given length, south to north."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    return _decode_axis(cell, precision, 1)


def cell_from_xy(x: Column, y: Column, precision: int = 4) -> Column:
    """Geohash text of grid cell (x, y) at the given precision."""
    _check_precision(precision)
    return _encode(x.cast("long"), y.cast("long"), precision)


def cell_spans(precision: int = 4) -> tuple[float, float]:
    """(longitude span, latitude span) in degrees of one cell."""
    lng_bits, lat_bits = axis_bits(precision)
    return 360.0 / (1 << lng_bits), 180.0 / (1 << lat_bits)


def cell_bounds(cell: Column | str, precision: int = 4) -> dict[str, Column]:
    """Bounding box and centre of a geohash cell as exact binary fractions."""
    lng_span, lat_span = cell_spans(precision)
    x = cell_column(cell, precision)
    y = cell_row(cell, precision)
    lng_min = F.lit(-180.0) + x * F.lit(lng_span)
    lat_min = F.lit(-90.0) + y * F.lit(lat_span)
    return {
        "lat_min": lat_min,
        "lat_max": lat_min + F.lit(lat_span),
        "lng_min": lng_min,
        "lng_max": lng_min + F.lit(lng_span),
        "lat_center": lat_min + F.lit(lat_span / 2),
        "lng_center": lng_min + F.lit(lng_span / 2),
    }
