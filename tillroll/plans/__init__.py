"""End-to-end batch jobs: read, validate, analyse and write.

Each ``*_query`` function runs its job on a directory of Parquet tables, writes the output to
scratch space and returns the result.
"""
