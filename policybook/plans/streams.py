"""Streaming jobs over a folder: each reads one feed table as a stream to its end.

The stream's checkpoint and outputs go to a fresh folder under the session's shared
folder; the result returned is the final state the stream left there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from policybook.book import table_path
from policybook.schema import LOOKUPS, REQUESTS, SALE_INTAKE
from policybook.session import fresh_dir
from policybook.streaming import jobs as streaming


def sale_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "sale-intake-stream")
    return streaming.sale_intake_stream(spark, folder, table_path(folder, SALE_INTAKE), out)


def lookup_answers_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "lookup-answers-stream")
    return streaming.lookup_answers_stream(spark, folder, table_path(folder, LOOKUPS), out)


def daily_request_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "request-counts-stream")
    return streaming.daily_request_counts_stream(spark, table_path(folder, REQUESTS), out)


def request_log_stream(spark: SparkSession, folder: str, purchase_date: dt.date | None = None) -> DataFrame:
    out = fresh_dir(spark, "request-log-stream")
    day = purchase_date or dt.datetime.now(dt.timezone.utc).date()
    return streaming.request_log_stream(spark, folder, table_path(folder, REQUESTS), out, day)
