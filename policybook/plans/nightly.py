"""The nightly update: all change jobs in order, each on the book version the one before wrote.

A run keeps its progress in its target folder.  Called again with the same folder, it goes on
after the last job that finished; what an interrupted job left behind is not used.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.operators.intake import ACCEPTED
from policybook.operators.mutations import OK, REMOVED
from policybook.plans import changes
from policybook.session import fresh_dir, path_exists, qualified

PROGRESS = "_progress.parquet"
PROGRESS_SCHEMA = "number int, job string, folder string, start string, feed string, purchase_date date"
#: Jobs in their order, with the columns of each outcome that differ from "nothing added or removed".
JOBS: dict[str, dict[str, str]] = {
    "bulk_sale_load": {"new_purchase_id": f"if(status = '{ACCEPTED}', purchase_id, null)"},
    "add_agents": {"new_agent_id": "a_id"},
    "add_clients": {"new_client_id": "c_id"},
    "onboard_and_purchase": {
        "status": f"if(client_status <> '{OK}', client_status, purchase_status)", "new_client_id": "c_id", "new_purchase_id": "purchase_id",
    },
    "purchase_policies": {"new_purchase_id": "purchase_id"},
    "cancel_purchases": {"sales_removed": f"if(status = '{REMOVED}', 1, 0)"},
    "cancel_by_policy": {"sales_removed": "sales_removed"},
}
DATED = ("onboard_and_purchase", "purchase_policies")
DONE = (ACCEPTED, OK, REMOVED)


def _progress(spark: SparkSession, target: str) -> list:
    path = f"{target}/{PROGRESS}"
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).orderBy("number").collect() if path_exists(spark, path) else []


def updated_book(spark: SparkSession, target: str) -> str:
    """The folder of the book version that the last finished job of a run wrote."""
    done = [r for r in _progress(spark, target.rstrip("/")) if r["job"] in JOBS]
    if not done:
        raise ValueError(f"no job of a nightly update has finished in {target}")
    return f"{done[-1]['folder']}/book"


def _report(job: str, outcome: DataFrame) -> DataFrame:
    """One job's outcome in the columns that all jobs share."""
    columns = {"status": "status", "new_client_id": "null", "new_agent_id": "null", "new_purchase_id": "null", "sales_removed": "0"} | JOBS[job]
    numbers = [F.expr(columns[c]).cast("bigint").alias(c) for c in columns if c != "status"]
    return outcome.select(F.lit(job).alias("job"), "request_id", F.expr(columns["status"]).alias("status"), *numbers)


def nightly_book_update(
    spark: SparkSession, folder: str, purchase_date: dt.date | None = None, feed: str | None = None, target: str | None = None
) -> DataFrame:
    """Load the partner feed and apply all requests, as seven jobs on one chain of book versions.

    ``folder`` is the starting book, such as an earlier run's ``updated_book``; it stays as it
    is.  ``feed`` holds the feed and the requests (default: ``folder``).  Returns one row per job and request
    with its status, the ids it added and the number of sales it removed.  ``target`` also keeps that
    table and the refused rows.  Purchases carry ``purchase_date``, or the day the run began.

    A run that was stopped continues if called with the same ``target``, on the date it began with.
    """
    target = (target or fresh_dir(spark, "nightly")).rstrip("/")
    start, feed = qualified(spark, folder), qualified(spark, feed or folder)
    done = _progress(spark, target)
    if done:
        begun = done[0]
        if (begun["start"], begun["feed"]) != (start, feed) or purchase_date not in (None, begun["purchase_date"]):
            raise ValueError(f"{target} holds a run over another book, feed or date")
        purchase_date = begun["purchase_date"]
    purchase_date = purchase_date or dt.datetime.now(dt.timezone.utc).date()
    folders = {r["job"]: r["folder"] for r in done}

    def finish(number: int, job: str, out_dir: str) -> None:
        row = [(number, job, out_dir, start, feed, purchase_date)]
        spark.createDataFrame(row, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/{PROGRESS}")
        folders[job] = out_dir

    if not done:
        finish(0, "begin", target)
    book = folder
    for number, job in enumerate(JOBS, 1):
        if job not in folders:
            # A name of its own for each attempt, so that nothing an interrupted one wrote is in the way.
            out_dir = f"{target}/{number}-{job}-{uuid.uuid4().hex[:8]}"
            dated = {"purchase_date": purchase_date} if job in DATED else {}
            getattr(changes, job)(spark, book, feed=feed, target=out_dir, **dated)
            finish(number, job, out_dir)
        book = f"{folders[job]}/book"
    if "report" not in folders:
        out_dir = f"{target}/report-{uuid.uuid4().hex[:8]}"
        outcomes = {job: "validated" if job == "bulk_sale_load" else "outcome" for job in JOBS}
        report = reduce(DataFrame.unionByName, [_report(job, spark.read.parquet(f"{folders[job]}/{name}.parquet")) for job, name in outcomes.items()])
        report.write.parquet(f"{out_dir}/outcome.parquet")
        spark.read.parquet(f"{out_dir}/outcome.parquet").where(~F.col("status").isin(*DONE)).write.parquet(f"{out_dir}/refused.parquet")
        finish(len(JOBS) + 1, "report", out_dir)
    return spark.read.parquet(f"{folders['report']}/outcome.parquet")
