"""Prebuilt jobs and reports over a dataset directory for the sales table.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame; see
``rowtide.sources.dataset`` for the dataset's tables. Dates, batches and other options are keyword
arguments. Plans never modify the dataset: they write to a scratch directory, or to a new
``output`` directory if they accept one.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
