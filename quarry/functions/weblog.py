"""Common Log Format parsing with built-in regular-expression functions.

A line is accepted when a prefix of it matches :data:`ACCESS_LOG_PATTERN`.
The nine groups are host, identd, user, bracketed time with offset, method,
endpoint, protocol (possibly empty), status and size. ``(?U)`` makes ``\\S``,
``\\s`` and ``\\w`` follow Unicode classes, so a non-ASCII space is still a
separator and accented text is still a word character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Log Format: host identd user [time offset] "METHOD endpoint protocol" status size
ACCESS_LOG_PATTERN = (
    r'(?U)^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
)

ACCESS_LOG_FIELDS = [
    "host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
    "response_code", "size_token",
]

# Bracketed time as written by the server, e.g. 01/Jul/2019:00:24:22 -0400.
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def is_access_log_line(value: Column) -> Column:
    """True when a prefix of the line has the Common Log Format shape."""
    return value.rlike(ACCESS_LOG_PATTERN)


def access_log_columns(value: Column) -> list[Column]:
    """Typed columns of one parsed line, in output order."""
    g = {name: F.regexp_extract(value, ACCESS_LOG_PATTERN, i + 1)
         for i, name in enumerate(ACCESS_LOG_FIELDS)}
    size = g["size_token"]
    return [
        g["host"].alias("host"),
        g["client_identd"].alias("client_identd"),
        g["user_id"].alias("user_id"),
        g["date_time"].alias("date_time"),
        g["method"].alias("method"),
        g["endpoint"].alias("endpoint"),
        g["protocol"].alias("protocol"),
        g["response_code"].try_cast("int").alias("response_code"),
        F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")).alias("content_size"),
        F.try_to_timestamp(g["date_time"], F.lit(ACCESS_LOG_TIME_FORMAT)).alias("event_time"),
    ]
