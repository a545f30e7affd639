"""claimflow: medical insurance claims cleaning and reporting on Spark DataFrames.

The library is a set of plain functions from DataFrames to DataFrames:

* ``claimflow.operators`` - cleaning steps, derived features, data-quality rules,
  flat reports, dashboard datasets and star-schema analytics;
* ``claimflow.sources`` - typed readers and writers for the claim feed, the clean
  table, the error flags, the audit log and BI exports;
* ``claimflow.plans`` - runnable jobs (the cleaning job, the reporting job) and one
  entry function per report that takes ``(spark, tables_folder)``;
* ``claimflow.streaming`` - the claim feed as a stream, deduplicated in place.

Every computation is expressed with built-in Spark expressions so that Catalyst
can prune columns, push filters into the Parquet scan and fuse steps into
whole-stage code generation.
"""

from claimflow.config import ClaimsConfig

__all__ = ["ClaimsConfig"]
__version__ = "0.1.0"
