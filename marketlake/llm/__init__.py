"""Preparing large text corpora for language-model training.

Each module holds one operator over DataFrames, and a ``*_job(spark, source_dir)``
function that applies it to a whole table of a source folder. Operators read the
columns they name and ignore any others.
"""
