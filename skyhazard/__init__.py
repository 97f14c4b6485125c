"""skyhazard: air-traffic and turbulence-hazard processing on Apache Spark.

The package turns raw aircraft state vectors, pilot turbulence reports and
weather advisories into typed tables, tracks the latest state of every
aircraft, and tags each aircraft position with the hazard zones that
contained it at that moment (an as-of spatial join).  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code serves batch tables and Structured Streaming micro-batches.

Layout:

* ``functions``  column expressions (JSON kinds, text, geometry, ordered scans)
* ``sources``    table, message and landed-response readers (batch and stream)
* ``sinks``      table writers and JSON message publishers
* ``operators``  the DataFrame operators (decode, zones, tracking, spatial ...)
* ``plans``      runnable batch jobs and the named queries over a table folder
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
