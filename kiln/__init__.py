"""kiln: feature engineering, encoding and boosted-tree modelling on Spark.

Sub-packages:

- ``sources``   readers and writers: Parquet tables with a file-order key,
                delimited text, sparse sample lines, keyed blocks, JDBC.
- ``functions`` Column -> Column helpers (dates, strings, lists, values).
- ``operators`` DataFrame -> DataFrame operators (relational, windows,
                statistics, cleaning, sampling, encoding, text).
- ``ml``        metrics, table-native gradient boosting, matrix products and
                MLlib model wrappers.
- ``plans``     end-to-end jobs: conversion prediction, click prediction and
                health-check regression.
- ``streaming`` Structured Streaming jobs over the same logs.
"""

__version__ = "0.1.0"
