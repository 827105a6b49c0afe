"""Visitors per network."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.rules import register_rule
from tidemark.sources.tables import read_table


def network_of(address: str) -> str | None:
    """The /24 network of an IPv4 address or the /48 network of an IPv6 address."""
    if "%" in address:  # a zone is no part of an address
        return None
    bits = 48 if ":" in address else 24
    return str(ipaddress.ip_network((address, bits), strict=False))


def visitors_by_network(activity: DataFrame, rule: Callable[[str], str | None] = network_of) -> DataFrame:
    """Distinct addresses, users and events per network, which ``rule`` tells from an address.

    Addresses without a network count together under NULL.
    """
    spark = activity.sparkSession
    register_rule(spark, "network_of", rule)
    return spark.sql("""
        WITH located AS (SELECT network_of(device_ip) AS network, device_ip, user_id, tracking_id FROM {activity})
        SELECT network, count(DISTINCT device_ip) AS addresses, count(DISTINCT user_id) AS users, count(DISTINCT tracking_id) AS events
        FROM located GROUP BY network""", activity=activity)


def visitors_by_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors_by_network(read_table(spark, data_dir, "activity"))
