"""photospark: photometric-redshift estimation and run analytics on Spark.

The library turns wide survey catalogs into clean, dust-corrected magnitude
tables, fits template and machine-learning estimators that give each object a
redshift probability distribution, stacks those distributions into survey-wide
summaries, and analyses run logs for task durations, concurrency and idle time.
Every job is a DataFrame transformation or a ``pyspark.ml`` stage.
"""

__version__ = "0.1.0"
