"""Structured Streaming jobs over the live feed and directories of raw files.

Messages can arrive weeks late and must not be dropped, so no job uses a watermark. Spark's state
store holds only state bounded by the number of stations. Unbounded history is kept in stored
tables, and each micro-batch reads only the message partitions it affects.
"""
