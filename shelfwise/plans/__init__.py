"""Runnable jobs.  Each takes a SparkSession and a tables folder and returns a DataFrame.

Jobs that own output tables (scores, prices, serving catalog, rejects) write
them under the session's shared checkpoint folder and return the written
result.
"""
