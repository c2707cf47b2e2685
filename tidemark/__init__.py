"""tidemark: change data capture and table replication on Spark.

The library finds what changed in a source table or query (by timestamp
cursor, by comparing snapshots, or from a change log), publishes those
changes as numbered batches of inserts, updates, deletes and upserts, and
applies them by key to keep a replica current, in batch or with Structured
Streaming. All row processing is expressed with DataFrame operations so that
Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
