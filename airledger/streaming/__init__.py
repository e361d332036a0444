"""Structured Streaming jobs that update tables as files land.

Records can arrive months late and must still be counted, so no job uses a watermark. State is
therefore stored on disk, either in RocksDB or in the job's output table.
"""
