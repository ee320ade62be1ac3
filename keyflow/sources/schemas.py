"""Declared schemas of the record logs and service logs the jobs read."""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# Decoded records of a keyed log: one row per delivered record.
LOG_RECORDS = _schema(("topic", StringType()), ("partition", IntegerType()),
                      ("offset", LongType()), ("key", IntegerType()),
                      ("value", StringType()), ("ts", TimestampType()))

# Raw records as a log source delivers them (binary key and value).
WIRE_RECORDS = _schema(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                       ("partition", IntegerType()), ("offset", LongType()),
                       ("timestamp", TimestampType()), ("timestampType", IntegerType()))

# Commit history of consumer groups.
GROUP_OFFSETS = _schema(("group_id", StringType()), ("topic", StringType()),
                        ("partition", IntegerType()), ("next_offset", LongType()),
                        ("committed_at", TimestampType()), ("metadata", StringType()))

# Commits of registered processes, with the process that made each.
MEMBER_COMMITS = _schema(("group_id", LongType()), ("member_id", StringType()),
                         ("topic", StringType()), ("partition", IntegerType()),
                         ("next_offset", LongType()), ("committed_at", TimestampType()))

# Liveness signals of registered processes.
HEARTBEATS = _schema(("group_id", LongType()), ("member_id", StringType()),
                     ("app_name", StringType()), ("ts", TimestampType()))

# Sequenced requests of a FIFO lock queue.
LOCK_REQUESTS = _schema(("resource", StringType()), ("seq", LongType()),
                        ("request_id", StringType()), ("owner", StringType()),
                        ("member_id", StringType()), ("requested", TimestampType()),
                        ("removed", TimestampType()))

# Ownership claims to verify against the lock queue.
LOCK_CLAIMS = _schema(("claim_id", LongType()), ("resource", StringType()),
                      ("claimant", StringType()), ("at", TimestampType()))

# Lock requests of tasks that need several locks.
TASK_LOCKS = _schema(("resource", StringType()), ("seq", LongType()), ("task_id", LongType()),
                     ("requested", TimestampType()), ("removed", TimestampType()))

# Topic settings.
TOPIC_CONFIG = _schema(("topic", StringType()), ("partitions", IntegerType()),
                       ("cleanup_policy", StringType()), ("retention_ms", LongType()),
                       ("delete_retention_ms", LongType()), ("key_type", StringType()),
                       ("value_type", StringType()))

BY_NAME = {
    "log_records": LOG_RECORDS,
    "wire_records": WIRE_RECORDS,
    "group_offsets": GROUP_OFFSETS,
    "heartbeats": HEARTBEATS,
    "member_commits": MEMBER_COMMITS,
    "lock_requests": LOCK_REQUESTS,
    "lock_claims": LOCK_CLAIMS,
    "task_locks": TASK_LOCKS,
    "topic_config": TOPIC_CONFIG,
}
