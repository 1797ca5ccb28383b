"""Ready-to-run jobs: each takes a session and the folder of staged exports.

Every job reads the staged tables it needs from ``<folder>/<table>.parquet``
and returns a DataFrame; jobs that maintain tables write them first.
"""
