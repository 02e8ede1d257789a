"""Reading exports and folders as other tools write them."""

import pytest
from pyspark.sql import functions as F

from geoenrich.plans import climate, enrichment, weather
from geoenrich.sources.readers import read_hotels, read_weather
from geoenrich.sources.workspace import checkpoint

ROWS = [
    (1, 'The "Old", Inn', "AT", " Wien ", "A\\B 1", "48,2", "16.4"),
    (2, "Two\nlines", "AT", "Graz", "x, y", " 47.1 ", "15.4"),
    (3, None, None, None, None, None, None),
]


def test_csv_values_survive(spark, tmp_path):
    columns = "Id long, Name string, Country string, City string, Address string, Latitude string, Longitude string"
    spark.createDataFrame(ROWS, columns).coalesce(1).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{tmp_path}/export")
    rows = read_hotels(spark, f"{tmp_path}/export/*.csv", "csv", multi_line=True).orderBy("Id").collect()
    assert [tuple(r)[:5] for r in rows] == [r[:5] for r in ROWS]


def test_weather_folders(spark, small_dir, tmp_path):
    readings = read_weather(spark, f"{small_dir}/weather.parquet").limit(50)
    readings.write.partitionBy("year", "month").parquet(f"{tmp_path}/parted")
    assert read_weather(spark, f"{tmp_path}/parted").exceptAll(readings).isEmpty()
    readings.write.parquet(f"{tmp_path}/plain/a/b")
    assert read_weather(spark, f"{tmp_path}/plain", recursive=True).count() == 50
    with pytest.raises(FileNotFoundError):
        read_weather(spark, f"{tmp_path}/plain")


def write_weather(spark, folder, days, fahrenheit):
    rows = [(15.0, 48.0, f, round((f - 32) * 5 / 9, 1), d, 2024, 1, int(d[-2:])) for d, f in zip(days, fahrenheit)]
    columns = "lng double, lat double, avg_tmpr_f double, avg_tmpr_C double, wthr_date string, year int, month int, day int"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/weather.parquet")


def test_few_or_equal_readings(spark, tmp_path):
    days = [f"2024-01-0{d}" for d in range(1, 5)]
    write_weather(spark, tmp_path, days, [50.0] * 4)
    fit = weather.fit_unit_conversion(spark, str(tmp_path)).first()
    assert (fit["slope"], fit["rows"]) == (None, 4)
    model = climate.seasonal_temperature_model(spark, str(tmp_path)).collect()
    assert len(model) == 4 and all(abs(r.predicted_C - 10.0) < 1e-6 for r in model)
    assert weather.approx_distinct_cells_per_day(spark, str(tmp_path)).agg(F.max("approx_cells")).first()[0] == 1.0


def test_incremental_rebuilds_a_stopped_build(spark, small_dir):
    target = enrichment.enrichment_output_path(spark, small_dir)
    whole = enrichment.enrich_weather_with_hotels(spark, small_dir)
    count, part = whole.count(), checkpoint(spark.read.parquet(target).where("month = 3"))
    # A stopped build leaves some partitions and no marker.
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    part.write.mode("overwrite").options(**unmarked).partitionBy("year", "month", "day").parquet(target)
    enrichment.enrich_days_incremental(spark, small_dir).count()
    assert spark.read.parquet(target).count() == count


def test_whole_job_from_csv(spark, small_dir, tmp_path):
    """Hotels from CSV files give the same cells and hotels as from the table."""
    spark.read.parquet(f"{small_dir}/hotels.parquet").repartition(3).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{tmp_path}/export")
    rows = enrichment.enrich_files(
        spark, f"{tmp_path}/export/*.csv", f"{small_dir}/weather.parquet", f"{small_dir}/geocode_responses.parquet", f"{tmp_path}/out"
    )
    columns = ["wthr_date", "geohash", "Id", "Name", "Country", "City", "Address", "Latitude", "Longitude"]
    same = enrichment.enrich_weather_with_hotels(spark, small_dir).select(columns)
    assert rows.count() == same.count()
    empty = F.col("Name").isin("") | F.col("City").isin("") | F.col("Address").isin("")
    assert same.where(~F.coalesce(empty, F.lit(False))).exceptAll(rows.select(columns)).isEmpty()
