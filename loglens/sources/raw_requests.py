"""Requests as the web service received them, turned into access-log records.

The client is the first hop of ``X-Forwarded-For`` when that header is set
and non-empty, else the peer address; the status is the application's own
(login success / fail) or derived from the HTTP code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def client_ip(forwarded_for: str = "x_forwarded_for", remote_addr: str = "remote_addr") -> Column:
    """First comma-separated forwarding hop, trimmed; the peer address when the header is null or empty."""
    xff = F.col(forwarded_for)
    first_hop = F.trim(F.substring_index(xff, ",", 1))
    return F.when(xff.isNotNull() & (xff != ""), first_hop).otherwise(F.col(remote_addr))


def request_status(
    access_status: str = "access_status", status_code: str = "status_code"
) -> Column:
    """Application status if set, else ``ok`` below 400, else ``error_<code>``."""
    code = F.col(status_code)
    return F.coalesce(
        F.col(access_status),
        F.when(code < 400, F.lit("ok")).otherwise(F.concat(F.lit("error_"), code.cast("string"))),
    )


def requests_to_access_log(requests: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """One access-log record per request, repeated requests kept, no case change."""
    return requests.select(
        *keys,
        F.col("time").cast("double").alias("time"),
        client_ip().alias("ip"),
        F.col("path").alias("endpoint"),
        request_status().alias("status"),
        F.col("status_code").cast("int").alias("status_code"),
        F.col("method"),
        F.coalesce(F.col("user_agent"), F.lit("unknown")).alias("user_agent"),
    )
