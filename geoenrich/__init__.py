"""geoenrich: location enrichment of point observations with places, on Spark.

Hotels and daily weather readings are the worked example: repair missing hotel
coordinates from geocoder answers, tag both tables with geohash cells using
native Spark expressions, keep one reading per cell and day, join readings to
the hotels of their cell and write date-partitioned Parquet.
"""

__version__ = "0.1.0"
