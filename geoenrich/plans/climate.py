"""Per-cell temperature series built from the cell-day averages.

Windows here are partitioned by cell, so each window partition holds at most
one row per calendar day of one cell: bounded by the date span, whatever the
number of readings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.functions import sqltext
from geoenrich.operators.cells import cell_day_average, clean_readings, dated_cell_days
from geoenrich.plans.enrichment import weather
from geoenrich.sources.readers import WEATHER_COLUMNS


RANK_DECIMALS = 9


def cell_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-day averages of clean readings (lazy)."""
    return cell_day_average(clean_readings(weather(spark, tables_dir)))


def _day_number(d: F.Column) -> F.Column:
    return F.unix_date(d)


def ranking_key(mean: F.Column) -> F.Column:
    """A mean rounded to 9 decimals for ordering: means of one-decimal readings that are
    equal in exact arithmetic tie, whatever order Spark summed them in."""
    return F.round(mean, RANK_DECIMALS)


def cell_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hottest and coldest date of each cell by cell-day mean, ties by the earliest date."""
    days = cell_days(spark, tables_dir).where(F.col("avg_tmpr_C").isNotNull())
    k = ranking_key(F.col("avg_tmpr_C"))
    hot = F.min(F.struct((-k).alias("k"), F.col("wthr_date").alias("d"), F.col("avg_tmpr_C").alias("v")))
    cold = F.min(F.struct(k.alias("k"), F.col("wthr_date").alias("d"), F.col("avg_tmpr_C").alias("v")))
    agg = days.groupBy("geohash").agg(F.count(F.lit(1)).alias("days"), hot.alias("hot"), cold.alias("cold"))
    return agg.select(
        "geohash",
        "days",
        F.col("hot.d").alias("hottest_date"),
        F.col("hot.v").alias("max_C"),
        F.col("cold.d").alias("coldest_date"),
        F.col("cold.v").alias("min_C"),
    )


def rolling_cell_temperature_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day trailing mean per cell; missing days shrink the window."""
    days = dated_cell_days(cell_days(spark, tables_dir)).withColumn("_n", _day_number(F.col("day_date")))
    w = Window.partitionBy("geohash").orderBy("_n").rangeBetween(-6, 0)
    return days.select(
        "geohash",
        "wthr_date",
        F.count("avg_tmpr_C").over(w).cast("int").alias("days7"),
        F.avg("avg_tmpr_C").over(w).alias("avg7_C"),
    )


def temperature_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each cell's mean from the previous calendar day, where that day has one."""
    days = dated_cell_days(cell_days(spark, tables_dir)).where(F.col("avg_tmpr_C").isNotNull())
    w = Window.partitionBy("geohash").orderBy("day_date")
    prev = days.select(
        "geohash",
        "wthr_date",
        "avg_tmpr_C",
        "day_date",
        F.lag("day_date").over(w).alias("_prev_day"),
        F.lag("avg_tmpr_C").over(w).alias("previous_C"),
    )
    return prev.where(F.date_add("_prev_day", 1) == F.col("day_date")).select(
        "geohash",
        "wthr_date",
        "avg_tmpr_C",
        "previous_C",
        (F.col("avg_tmpr_C") - F.col("previous_C")).alias("delta_C"),
    )


def cell_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a reading between each cell's first and last dated reading."""
    days = dated_cell_days(cell_days(spark, tables_dir)).select("geohash", "day_date")
    w = Window.partitionBy("geohash").orderBy("day_date")
    gaps = days.select(
        "geohash",
        "day_date",
        (F.datediff(F.lead("day_date").over(w), F.col("day_date")) - 1).alias("_gap"),
    )
    agg = gaps.groupBy("geohash").agg(
        F.min("day_date").alias("first_date"),
        F.max("day_date").alias("last_date"),
        F.count("day_date").alias("_days"),  # a cell has one row per date
        F.max("_gap").alias("_longest"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return agg.select(
        "geohash",
        "first_date",
        "last_date",
        F.col("_days").cast("int").alias("days_with_data"),
        (span - F.col("_days")).cast("int").alias("missing_days"),
        F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of each cell's observed span; missing days interpolated linearly.

    Each observed day looks ahead to the next one and generates the days
    strictly between them, so no calendar table and no join are needed.
    """
    obs = dated_cell_days(cell_days(spark, tables_dir)).where(F.col("avg_tmpr_C").isNotNull())
    w = Window.partitionBy("geohash").orderBy("day_date")
    nxt = obs.select(
        "geohash",
        F.col("day_date").alias("ta"),
        F.col("avg_tmpr_C").alias("a"),
        F.lead("day_date").over(w).alias("tb"),
        F.lead("avg_tmpr_C").over(w).alias("b"),
    )
    observed = nxt.select("geohash", F.col("ta").alias("day_date"), F.col("a").alias("avg_tmpr_C"), F.lit(False).alias("filled"))
    gaps = nxt.where(F.datediff("tb", "ta") > 1).withColumn(
        "day_date", F.explode(F.sequence(F.date_add("ta", 1), F.date_sub("tb", 1)))
    )
    frac = F.datediff("day_date", "ta") / F.datediff("tb", "ta")
    filled = gaps.select(
        "geohash",
        "day_date",
        (F.col("a") + (F.col("b") - F.col("a")) * frac).alias("avg_tmpr_C"),
        F.lit(True).alias("filled"),
    )
    return observed.unionByName(filled)


def temperature_outliers(spark: SparkSession, tables_dir: str, threshold_c: float = 10.0) -> DataFrame:
    """Readings more than ``threshold_c`` from the median of their cell and date (groups of 3 or more).

    A group's readings are numbered by temperature; the median is the mean of the one or two in the
    middle.  So readings are shuffled and sorted once, and no group is held in memory.
    """
    clean = clean_readings(weather(spark, tables_dir)).where(F.col("avg_tmpr_C").isNotNull())
    group = Window.partitionBy("geohash", "wthr_date")
    ranked = clean.withColumn("_at", F.row_number().over(group.orderBy("avg_tmpr_C")))
    counted = ranked.withColumn("_n", F.count(F.lit(1)).over(group)).where(F.col("_n") >= 3)
    in_middle = (2 * F.col("_at")).between(F.col("_n"), F.col("_n") + 2)
    found = counted.withColumn("median_C", F.avg(F.when(in_middle, F.col("avg_tmpr_C"))).over(group))
    return found.where(F.abs(F.col("avg_tmpr_C") - F.col("median_C")) > threshold_c).select(
        *WEATHER_COLUMNS, "geohash", "median_C"
    )


def hottest_cells_per_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` hottest cells of each date by cell-day mean; ties by geohash."""
    days = cell_days(spark, tables_dir).where(F.col("avg_tmpr_C").isNotNull())
    w = Window.partitionBy("wthr_date").orderBy(ranking_key(F.col("avg_tmpr_C")).desc(), F.col("geohash").asc())
    ranked = days.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("wthr_date", F.col("rank").cast("int"), "geohash", "avg_tmpr_C", "readings")


def geohash_prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, cells and mean temperature under every 1-, 2- and 3-character prefix.

    Readings are first summed per 4-character cell, then each cell's sums are
    rolled up to its three prefixes, so the rollup runs over cells only.
    """
    clean = clean_readings(weather(spark, tables_dir))
    per_cell = clean.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("avg_tmpr_C").alias("s"),
        F.count("avg_tmpr_C").alias("k"),
    )
    exploded = per_cell.withColumn("prefix_length", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
    exploded = exploded.withColumn("prefix", F.expr("substring(geohash, 1, prefix_length)"))
    out = exploded.groupBy("prefix_length", "prefix").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("cells"),
        (F.sum("s") / F.sum("k")).alias("avg_tmpr_C"),
    )
    return out.select(
        F.col("prefix_length").cast("int"),
        "prefix",
        F.col("readings").cast("long"),
        F.col("cells").cast("long"),
        "avg_tmpr_C",
    )


def seasonal_temperature_model(spark: SparkSession, tables_dir: str, anomaly_sigmas: float = 3.0) -> DataFrame:
    """Fit an annual harmonic per cell and score every day of its observed span.

    Model: ``avg_tmpr_C ~ a + b cos(2 pi t / 365.25) + c sin(2 pi t / 365.25)``
    over the cell-day means.  The normal equations are sums over a cell's days, solved in
    closed form, so no data leaves the JVM.  Every day from a cell's first to last observation
    gets a prediction; observed days get their residual and an anomaly flag
    when the residual exceeds ``anomaly_sigmas`` residual standard deviations.
    Cells whose days don't settle a curve (fewer than four, or all within a few days of
    the year) are predicted by their plain mean.

    A cell's days are brought together once: its curve, its deviation and the days between two
    observations all come from the same ordered rows.
    """
    days = dated_cell_days(cell_days(spark, tables_dir)).where(F.col("avg_tmpr_C").isNotNull())
    omega = 2 * math.pi / 365.25
    cell = Window.partitionBy("geohash")
    obs = days.select("geohash", "day_date", "avg_tmpr_C", F.lead("day_date").over(cell.orderBy("day_date")).alias("next_day"))
    t = F.unix_date("day_date").cast("double") * omega
    obs = obs.withColumns({"c": F.cos(t), "s": F.sin(t)})
    y, c, s = F.col("avg_tmpr_C"), F.col("c"), F.col("s")
    sums = {
        "n": F.count(F.lit(1)), "sc": F.sum(c), "ss": F.sum(s),
        "scc": F.sum(c * c), "sss": F.sum(s * s), "scs": F.sum(c * s),
        "sy": F.sum(y), "syc": F.sum(y * c), "sys": F.sum(y * s),
    }
    summed = obs.select("geohash", "day_date", "avg_tmpr_C", "next_day", "c", "s", *(v.over(cell).alias(k) for k, v in sums.items()))

    def det3(a, b, cc, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + cc * (d * h - e * g)

    n, sc, ss = F.col("n").cast("double"), F.col("sc"), F.col("ss")
    scc, sss, scs = F.col("scc"), F.col("sss"), F.col("scs")
    sy, syc, sys_ = F.col("sy"), F.col("syc"), F.col("sys")
    det = F.col("det")
    settled = (F.col("n") >= 4) & (F.abs(det) > 1e-9)
    fitted = summed.withColumn("det", det3(n, sc, ss, sc, scc, scs, ss, scs, sss)).select(
        "geohash", "day_date", "avg_tmpr_C", "next_day", "c", "s",
        F.when(settled, F.col("n") - 3).otherwise(F.greatest(F.col("n") - 1, F.lit(1))).alias("freedom"),
        F.when(settled, det3(sy, sc, ss, syc, scc, scs, sys_, scs, sss) / det).otherwise(sy / n).alias("a"),
        F.when(settled, det3(n, sy, ss, sc, syc, scs, ss, sys_, sss) / det).otherwise(0.0).alias("b"),
        F.when(settled, det3(n, sc, sy, sc, scc, syc, ss, scs, sys_) / det).otherwise(0.0).alias("cs"),
    )
    scored = fitted.withColumn("residual_C", y - (F.col("a") + F.col("b") * c + F.col("cs") * s))
    spread = F.sqrt(F.sum(F.col("residual_C") * F.col("residual_C")).over(cell) / F.col("freedom"))
    scored = scored.withColumn("sigma_C", spread)

    # Each observed day and those without a reading up to the next one.
    last = F.coalesce(F.date_sub("next_day", 1), F.col("day_date"))
    out = scored.select(
        "geohash", "a", "b", "cs", "sigma_C", "avg_tmpr_C", "residual_C", F.posexplode(F.sequence("day_date", last)).alias("ahead", "day_date")
    )
    td = F.unix_date("day_date").cast("double") * omega
    observed = F.col("ahead") == 0
    return out.select(
        "geohash",
        "day_date",
        F.when(observed, F.col("avg_tmpr_C")).alias("avg_tmpr_C"),
        (F.col("a") + F.col("b") * F.cos(td) + F.col("cs") * F.sin(td)).alias("predicted_C"),
        F.when(observed, F.col("residual_C")).alias("residual_C"),
        "sigma_C",
        (~observed).alias("filled"),
        F.coalesce(observed & (F.abs(F.col("residual_C")) > F.lit(anomaly_sigmas) * F.col("sigma_C")), F.lit(False)).alias("anomaly"),
    )


# Reference SQL (DuckDB) for the jobs above, over views of the input tables.
EXTREMES_SQL = f"""WITH {sqltext.CELL_DAYS},
d AS (SELECT * FROM cell_days WHERE avg_tmpr_C IS NOT NULL)
SELECT geohash, count(*) AS days,
       arg_min(wthr_date, (-round(avg_tmpr_C, 9), wthr_date)) AS hottest_date,
       arg_min(avg_tmpr_C, (-round(avg_tmpr_C, 9), wthr_date)) AS max_C,
       arg_min(wthr_date, (round(avg_tmpr_C, 9), wthr_date)) AS coldest_date,
       arg_min(avg_tmpr_C, (round(avg_tmpr_C, 9), wthr_date)) AS min_C
FROM d GROUP BY geohash"""

ROLLING_7D_SQL = f"""WITH {sqltext.DATED_CELL_DAYS}
SELECT a.geohash, a.wthr_date,
       CAST(count(b.avg_tmpr_C) AS INTEGER) AS days7, avg(b.avg_tmpr_C) AS avg7_C
FROM dated_cell_days a JOIN dated_cell_days b
  ON a.geohash = b.geohash AND b.day_date BETWEEN a.day_date - 6 AND a.day_date
GROUP BY a.geohash, a.wthr_date"""

DAY_OVER_DAY_SQL = f"""WITH {sqltext.DATED_CELL_DAYS},
d AS (SELECT * FROM dated_cell_days WHERE avg_tmpr_C IS NOT NULL)
SELECT a.geohash, a.wthr_date, a.avg_tmpr_C, b.avg_tmpr_C AS previous_C, a.avg_tmpr_C - b.avg_tmpr_C AS delta_C
FROM d a JOIN d b ON a.geohash = b.geohash AND b.day_date = a.day_date - 1"""

COVERAGE_GAPS_SQL = f"""WITH {sqltext.DATED_CELL_DAYS},
g AS (SELECT geohash, day_date,
             datediff('day', day_date, lead(day_date) OVER (PARTITION BY geohash ORDER BY day_date)) - 1 AS gap
      FROM dated_cell_days)
SELECT geohash, min(day_date) AS first_date, max(day_date) AS last_date,
       CAST(count(DISTINCT day_date) AS INTEGER) AS days_with_data,
       CAST(datediff('day', min(day_date), max(day_date)) + 1 - count(DISTINCT day_date) AS INTEGER) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY geohash"""

GAP_FILL_SQL = f"""WITH {sqltext.DATED_CELL_DAYS},
o AS (SELECT geohash, day_date, avg_tmpr_C FROM dated_cell_days WHERE avg_tmpr_C IS NOT NULL),
span AS (SELECT geohash, min(day_date) AS f, max(day_date) AS l FROM o GROUP BY geohash),
days AS (SELECT geohash, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day_date FROM span)
SELECT d.geohash, d.day_date,
  coalesce(o.avg_tmpr_C,
    (SELECT a.avg_tmpr_C FROM o a WHERE a.geohash = d.geohash AND a.day_date < d.day_date ORDER BY a.day_date DESC LIMIT 1)
    + ((SELECT b.avg_tmpr_C FROM o b WHERE b.geohash = d.geohash AND b.day_date > d.day_date ORDER BY b.day_date LIMIT 1)
       - (SELECT a.avg_tmpr_C FROM o a WHERE a.geohash = d.geohash AND a.day_date < d.day_date ORDER BY a.day_date DESC LIMIT 1))
    * datediff('day', (SELECT max(a.day_date) FROM o a WHERE a.geohash = d.geohash AND a.day_date < d.day_date), d.day_date)
    / datediff('day', (SELECT max(a.day_date) FROM o a WHERE a.geohash = d.geohash AND a.day_date < d.day_date),
                      (SELECT min(b.day_date) FROM o b WHERE b.geohash = d.geohash AND b.day_date > d.day_date))
  ) AS avg_tmpr_C,
  o.avg_tmpr_C IS NULL AS filled
FROM days d LEFT JOIN o ON d.geohash = o.geohash AND d.day_date = o.day_date"""

OUTLIERS_SQL = f"""WITH {sqltext.CLEAN_READINGS},
c AS (SELECT * FROM clean_readings WHERE avg_tmpr_C IS NOT NULL),
m AS (SELECT wthr_date, geohash, median(avg_tmpr_C) AS median_C FROM c GROUP BY ALL HAVING count(*) >= 3)
SELECT c.lng, c.lat, c.avg_tmpr_f, c.avg_tmpr_C, c.wthr_date, c.year, c.month, c.day, c.geohash, m.median_C
FROM c JOIN m ON c.wthr_date = m.wthr_date AND c.geohash = m.geohash
WHERE abs(c.avg_tmpr_C - m.median_C) > 10"""

HOTTEST_CELLS_SQL = f"""WITH {sqltext.CELL_DAYS}
SELECT wthr_date, CAST(rank AS INTEGER) AS rank, geohash, avg_tmpr_C, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY wthr_date ORDER BY round(avg_tmpr_C, 9) DESC, geohash ASC) AS rank
  FROM cell_days WHERE avg_tmpr_C IS NOT NULL) t WHERE rank <= 10"""

PREFIX_ROLLUP_SQL = f"""WITH {sqltext.CLEAN_READINGS}
SELECT CAST(L AS INTEGER) AS prefix_length, substr(geohash, 1, L) AS prefix, count(*) AS readings,
       count(DISTINCT geohash) AS cells, avg(avg_tmpr_C) AS avg_tmpr_C
FROM clean_readings, (VALUES (1), (2), (3)) AS lengths(L)
GROUP BY 1, 2"""
