"""Streaming jobs that update results as files and rows arrive, with exactly-once semantics.

Data can arrive arbitrarily late, so no job uses a watermark. Jobs whose only state is the result
row keep it in Spark's state store. Jobs that need individual events persist them as Parquet
instead, and each micro-batch reads only the data it affects.
"""
