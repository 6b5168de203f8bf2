"""Analytical jobs over a folder: regions, approximate aggregates, samples and learned scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policybook.book import read_book
from policybook.operators import approx, regions, sampling, scoring
from policybook.schema import REQUESTS
from policybook.session import fresh_dir
from policybook.sources.parquet import read_feed


def zip_city_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.zip_city_regions(read_book(spark, folder))


def approx_distinct_clients_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_clients_per_agent(read_book(spark, folder))


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_type(read_book(spark, folder))


def approx_top_selling_policies(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return approx.approx_top_selling_policies(read_book(spark, folder), share)


def audit_sample_sales(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return sampling.audit_sample_sales(read_book(spark, folder), fraction, seed)


def cancellation_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on sales not held out, store the model with its feature list, write and return the scores."""
    book = read_book(spark, folder)
    requests = read_feed(spark, folder, REQUESTS)
    out = fresh_dir(spark, "cancellation-risk")
    # Training reads its input many times; join the features once and read them back.
    data = scoring.labelled_sales(book, requests)
    data.write.parquet(f"{out}/labelled.parquet")
    data = spark.read.parquet(f"{out}/labelled.parquet")
    fitted = scoring.fit_cancellation_model(data)
    fitted.model.write().save(f"{out}/model")
    spark.createDataFrame([(f,) for f in fitted.features], "feature string").coalesce(1).write.parquet(f"{out}/features.parquet")
    scoring.cancellation_risk_scores(data, fitted).write.parquet(f"{out}/scores.parquet")
    return spark.read.parquet(f"{out}/scores.parquet")


def policy_type_propensity(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    return scoring.policy_type_propensity(read_book(spark, folder), top)
