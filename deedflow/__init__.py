"""deedflow: Spark jobs that turn raw property-registration exports into an enriched transaction table.

The package is organised by role:

* ``functions`` - column expressions (text, dates, areas, nested literals); no DataFrame logic.
* ``sources``   - reading the input tables with declared schemas and writing stage outputs.
* ``operators`` - ``DataFrame -> DataFrame`` steps: cleaning, lookups, extraction, linking,
  geocoding, bedroom matching, audits.
* ``plans``     - the three batch pipelines (prepare, extract, build transactions), reports, and
  ``jobs`` - one ``(spark, data_dir)`` entry point per job.
* ``streaming`` - the continuous variant of the prepare pipeline.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
