"""skyfare: flight-fare snapshot analytics on Apache Spark.

Lands CSV extracts of fare observations as Parquet, cleans them, builds a
fact table with a latest-observation flag and surrogate keys, unpacks the
packed flight-segment lists into rows, and publishes price and flight-type
reports, plus quality audits, fare-history reports, network analyses,
sketches, models and streaming jobs over the same data.
"""

__all__ = ["schema"]
