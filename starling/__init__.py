"""Review star-rating classification on Spark.

``functions``  Column expressions: text cleaning, row helpers.
``operators``  DataFrame operators: cleaning, features, training, scoring, search, datasets.
``sources``    Tables, JSON-lines parsing with a quarantine, Parquet sinks and shared folders.
``plans``      Jobs of the form ``(spark, tables_dir) -> DataFrame`` built from the operators.
``streaming``  Structured Streaming jobs with checkpoints and exactly-once sinks.

``python -m starling MODULE.FUNCTION TABLES_DIR`` runs one job from the command line.
"""
