"""Whole jobs: read stored tables from a folder, run operators, write or return results.

Each job function takes ``(spark, base_dir)`` plus keyword parameters with
defaults.  Module constants ending in ``_SQL`` state the same result in
plain SQL over the stored tables; the tests compare both.
"""
