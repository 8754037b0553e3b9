"""Pipelines composed from the operators, and one ``(spark, data_dir)`` entry point per job."""
