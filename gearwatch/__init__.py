"""gearwatch: gearbox telemetry analytics on stock Spark.

The package turns a stream of JSON sensor records and a few Parquet file
drops into clean, labelled, versioned tables; profiles the sensor
distributions; and trains, evaluates, registers and applies a damage
classifier.  Every job is a DataFrame plan (or a Structured Streaming query
over the same plan), so Catalyst and the cluster do the heavy lifting.

Layout:

* ``functions``  column-level helpers (payload decoding, JSON parsing).
* ``sources``    readers for the record stream, file drops and tables.
* ``operators``  DataFrame -> DataFrame building blocks (refine, change
  tables, profiles, metrics, features, models, scoring, registry).
* ``streaming``  the chained streaming queries and their restart logic.
* ``plans``      end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
