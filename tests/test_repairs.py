"""Mended readings and hotel versions on small rows made up for the tests."""

from datetime import datetime
from geoenrich.operators.weather_repair import repair_readings
from geoenrich.sources.readers import WEATHER_SCHEMA


def test_mended_readings(spark):
    columns = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_C", "wthr_date", "year", "month", "day"]
    rows = [
        (200.0, 1.0, 50.0, 10.0, "2024-02-30", 2024, 2, 29),
        (-180.0, 2.0, -999.9, 10.0, "2024-02-29\n", None, 2, 29),
        (float("nan"), 3.0, 50.0, float("nan"), "2024-01-02", 1, None, 3),
        (5.0, 4.0, None, None, None, None, None, None),
        (-540.0, 5.0, 50.0, 50.0, None, 2023, 2, 29),
    ]
    by_name = [{c: v for c, v in zip(columns, row)} for row in rows]
    once = repair_readings(spark.createDataFrame([tuple(r[f] for f in WEATHER_SCHEMA.names) for r in by_name], WEATHER_SCHEMA))
    out = {r.lat: r for r in once.collect()}
    date = lambda r: (r.wthr_date, r.year, r.month, r.day)
    assert (out[1.0].lng, *date(out[1.0])) == (-160.0, "2024-02-29", 2024, 2, 29)
    assert (out[2.0].avg_tmpr_f, *date(out[2.0])) == (50.0, "2024-02-29\n", None, 2, 29)
    assert (out[3.0].avg_tmpr_C, *date(out[3.0])) == (10.0, "2024-01-02", 2024, 1, 2)
    assert not out[4.0].changed
    assert (out[5.0].lng, out[5.0].avg_tmpr_C, *date(out[5.0])) == (-180.0, 10.0, None, 2023, 2, 29)
    assert repair_readings(once.drop("changed")).where("changed").isEmpty()
