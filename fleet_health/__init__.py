"""Battery fleet telemetry triage and predictive maintenance on Spark.

The package turns raw battery readings into per-cycle features, detects
incidents against each asset's own history, labels remaining useful life,
scores anomalies, retrieves similar past incidents, ranks assets for
inspection and checks the results.  Every operator is a function from Spark
DataFrames to a Spark DataFrame, so the work is planned by Catalyst and runs
wherever the session runs.

Layout:

* ``sources``    readers and writers: raw telemetry, step records, archive
                 listings, processed tables and run bundles.
* ``functions``  column expressions shared by the operators (rounding, clipping,
                 label normalization).
* ``operators``  the domain transforms, grouped by stage.
* ``ml``         the remaining-life regressor, the isolation forest and the
                 leave-assets-out evaluation.
* ``plans``      jobs that bind a folder of tables to the operators.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
