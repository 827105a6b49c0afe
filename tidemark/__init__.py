"""tidemark: Spark jobs for an event lake, a CRM record migration and host-log analysis.

Every job is a function from DataFrames (or table paths) to a DataFrame, built from
Spark SQL / DataFrame operators so that Catalyst can prune, push down and plan it.
Jobs that persist results write Parquet tables under a folder the caller supplies.
"""

__version__ = "0.1.0"
