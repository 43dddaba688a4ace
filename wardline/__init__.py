"""Hospital-network analytics on Spark.

The package turns the raw extracts of a hospital network (facilities, staff,
patients, admissions, diagnoses, tests and prescriptions) into typed tables,
reports, integrity checks, keyed merges and streaming jobs.  Every job is a
chain of DataFrame transformations that Spark plans and runs; nothing is
collected to the driver except small scalars and the final report rows.

Layout:

* ``wardline.sources``   table specs and access to the raw Parquet tables
* ``wardline.functions`` column expressions shared by the jobs
* ``wardline.operators`` reusable relational, integrity, merge and sketch operators
* ``wardline.plans``     the reports and batch jobs
* ``wardline.streaming`` Structured Streaming jobs over the admission and
  prescription feeds
"""

from wardline.sources.tables import Tables

__all__ = ["Tables"]
