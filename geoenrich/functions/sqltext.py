"""Building blocks of the reference SQL (DuckDB dialect) that states what the jobs return.

The reference queries run over views named ``hotels``, ``weather``,
``geocode_responses`` and ``coordinate_patches``.  The geohash here is written
bit by bit from the interleaving rule rather than with the Morton masks the
Spark expression uses, so the two formulations check each other.
"""

from __future__ import annotations

from geoenrich.functions.geohash import GEOHASH_ALPHABET, axis_bits


def geohash_sql(lat: str, lng: str, precision: int = 4) -> str:
    """DuckDB expression: geohash of (lat, lng), null outside the valid range."""
    nx, ny = axis_bits(precision)
    wx, wy = 360.0 / (1 << nx), 180.0 / (1 << ny)
    x = f"least(CAST(floor(({lng}) / {wx!r}) AS BIGINT) + {1 << (nx - 1)}, {(1 << nx) - 1})"
    y = f"least(CAST(floor(({lat}) / {wy!r}) AS BIGINT) + {1 << (ny - 1)}, {(1 << ny) - 1})"

    def bit(k: int) -> str:
        if k % 2 == 0:
            return f"(({x} >> {nx - 1 - k // 2}) & 1)"
        return f"(({y} >> {ny - 1 - (k - 1) // 2}) & 1)"

    chars = []
    for j in range(precision):
        val = " + ".join(f"{bit(5 * j + m)} * {1 << (4 - m)}" for m in range(5))
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({val} AS INTEGER) + 1, 1)")
    valid = f"(({lat}) BETWEEN -90 AND 90 AND ({lng}) BETWEEN -180 AND 180)"
    return f"(CASE WHEN {valid} THEN {' || '.join(chars)} END)"


def parse_coordinate_sql(text: str) -> str:
    """DuckDB expression reading coordinate text the way the hotel loader does."""
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    number = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return (
        f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{number}') THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def place_key_sql(text: str) -> str:
    """NFC, trimmed, inner white space collapsed, lower case."""
    trimmed = f"regexp_replace(nfc_normalize({text}), '^\\s+|\\s+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '\\s+', ' ', 'g'))"


def country_key_sql(text: str) -> str:
    return f"upper(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'))"


def iso_date_sql(text: str) -> str:
    """The date written YYYY-MM-DD, null for other or impossible text."""
    return f"(CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({text} AS DATE) END)"


PARSED_HOTELS = f"""parsed_hotels AS (
  SELECT Id, Name, Country, City, Address,
         {parse_coordinate_sql('Latitude')} AS Latitude,
         {parse_coordinate_sql('Longitude')} AS Longitude
  FROM hotels)"""

BEST_ANSWERS = """best_answers AS (
  SELECT query, lat AS answer_lat, lng AS answer_lng, confidence, fetched_at FROM (
    SELECT query, geometry.lat AS lat, geometry.lng AS lng, confidence, fetched_at,
           row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC,
                              geometry.lat ASC NULLS LAST, geometry.lng ASC NULLS LAST,
                              confidence ASC NULLS FIRST) AS rn
    FROM geocode_responses WHERE result_rank = 0) t
  WHERE rn = 1)"""

REPAIRED_HOTELS = f"""{PARSED_HOTELS},
{BEST_ANSWERS},
repaired_hotels AS (
  SELECT h.Id, h.Name, h.Country, h.City, h.Address,
         coalesce(h.Latitude, b.answer_lat) AS Latitude,
         coalesce(h.Longitude, b.answer_lng) AS Longitude
  FROM parsed_hotels h
  LEFT JOIN best_answers b
    ON h.Id IS NOT NULL AND (h.Latitude IS NULL OR h.Longitude IS NULL)
   AND b.query = h.Address || ', ' || h.City || ', ' || h.Country)"""

TAGGED_HOTELS = f"""{REPAIRED_HOTELS},
tagged_hotels AS (
  SELECT *, {geohash_sql('Latitude', 'Longitude')} AS Hotel_Geohash FROM repaired_hotels)"""

TAGGED_WEATHER = f"""tagged_weather AS (
  SELECT *, {geohash_sql('lat', 'lng')} AS Weather_Geohash FROM weather)"""

CLEAN_READINGS = f"""clean_readings AS (
  SELECT lng, lat,
         CASE WHEN avg_tmpr_f <> -999.9 THEN avg_tmpr_f END AS avg_tmpr_f,
         CASE WHEN avg_tmpr_C <> -999.9 THEN avg_tmpr_C END AS avg_tmpr_C,
         wthr_date, year, month, day, geohash
  FROM (SELECT DISTINCT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day,
               {geohash_sql('lat', 'lng')} AS geohash FROM weather) d
  WHERE wthr_date IS NOT NULL AND geohash IS NOT NULL)"""

CELL_DAYS = f"""{CLEAN_READINGS},
cell_days AS (
  SELECT wthr_date, geohash, count(*) AS readings, avg(avg_tmpr_C) AS avg_tmpr_C, avg(avg_tmpr_f) AS avg_tmpr_f
  FROM clean_readings GROUP BY wthr_date, geohash)"""

DATED_CELL_DAYS = f"""{CELL_DAYS},
dated_cell_days AS (
  SELECT *, {iso_date_sql('wthr_date')} AS day_date FROM cell_days
  WHERE {iso_date_sql('wthr_date')} IS NOT NULL)"""

KEPT_READINGS = f"""{TAGGED_WEATHER},
kept_readings AS (
  SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day, Weather_Geohash AS geohash FROM (
    SELECT *, row_number() OVER (PARTITION BY wthr_date, Weather_Geohash
        ORDER BY lat ASC NULLS FIRST, lng ASC NULLS FIRST, avg_tmpr_C ASC NULLS FIRST,
                 avg_tmpr_f ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST,
                 day ASC NULLS FIRST) AS rn
    FROM tagged_weather) t
  WHERE rn = 1)"""

# Cell column x and row y of a 4-character geohash, decoded character by character.
def cell_xy_sql(cell: str) -> tuple[str, str]:
    vals = [f"(strpos('{GEOHASH_ALPHABET}', substr({cell}, {j + 1}, 1)) - 1)" for j in range(4)]
    xbits, ybits = [], []
    for k in range(20):
        j, m = divmod(k, 5)
        b = f"(({vals[j]} >> {4 - m}) & 1)"
        (xbits if k % 2 == 0 else ybits).append(b)
    x = " + ".join(f"{b} * {1 << (9 - i)}" for i, b in enumerate(xbits))
    y = " + ".join(f"{b} * {1 << (9 - i)}" for i, b in enumerate(ybits))
    return f"({x})", f"({y})"


def cell_from_xy_sql(x: str, y: str) -> str:
    """4-character geohash text of grid cell (x, y)."""
    chars = []
    for j in range(4):
        terms = []
        for m in range(5):
            k = 5 * j + m
            if k % 2 == 0:
                b = f"((({x}) >> {9 - k // 2}) & 1)"
            else:
                b = f"((({y}) >> {9 - (k - 1) // 2}) & 1)"
            terms.append(f"{b} * {1 << (4 - m)}")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return "(" + " || ".join(chars) + ")"


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)"
    )
    return f"(2 * 6371.0 * asin(sqrt(least(greatest({a}, 0.0), 1.0))))"
