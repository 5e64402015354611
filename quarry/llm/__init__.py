"""Operators for preparing language-model training data, and their queries.

Nothing outside this package imports it. Each module holds one operator with
its general interface, followed by a query function of ``(spark, data_folder)``.
"""
