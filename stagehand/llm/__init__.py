"""Operators for preparing language-model training data as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a warehouse folder. Steps that need Python run on
Arrow batches inside tasks; Spark partitions and shuffles all the work.
"""
