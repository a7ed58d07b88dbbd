"""Structured Streaming jobs that incrementally update stored results as files arrive.

Rows can arrive weeks late and must still be counted, so no job uses a watermark. State is kept on
disk, either in the RocksDB state store or in the job's output table, where each micro-batch reads
only the affected partitions. Results do not depend on arrival order, batch boundaries or restarts.

Each ``*_query`` function replays a folder of Parquet tables through its job, stopping and
restarting it partway through, and returns the stored result.
"""
