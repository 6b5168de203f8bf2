"""Regions: cities joined by shared zip codes (connected components of a city-zip graph).

Nodes are normalised cities and zip values; every agent and client row is an edge
(city, zip).  Labels start at each city's smallest zip and are propagated by
alternating minimum-joins - city to zip, zip to city - until no city's label
changes.  A label is itself a zip, so each city also takes over its label's own label;
the distance covered doubles with each round, and a long chain needs few.  Each round is three joins and two grouped minimums over the distinct edges,
and its result is written to the shared folder so the lineage does not grow with the number of
rounds.  The final label of a city is the smallest zip of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.text import normalize_text
from policybook.session import materialize


def city_zip_edges(book: Book) -> DataFrame:
    """Distinct (city, zip) edges from agents and clients."""
    return (
        book.agents.select(normalize_text("a_city").alias("city"), F.col("a_zip").alias("zip"))
        .unionByName(book.clients.select(normalize_text("c_city").alias("city"), F.col("c_zip").alias("zip")))
        .where(F.col("city").isNotNull() & F.col("zip").isNotNull())
        .distinct()
    )


def zip_city_regions(book: Book) -> DataFrame:
    """Per city: region_id (smallest zip of its component) and the number of cities in it."""
    edges = materialize(city_zip_edges(book), "regions")
    labels = materialize(edges.groupBy("city").agg(F.min("zip").alias("label")), "regions")
    while True:
        zip_labels = edges.join(labels, "city").groupBy("zip").agg(F.min("label").alias("label"))
        zip_labels = materialize(zip_labels, "regions")
        near = edges.join(zip_labels, "zip").groupBy("city").agg(F.min("label").alias("near"))
        new = materialize(near.join(zip_labels, F.col("near") == F.col("zip")).select("city", "label"), "regions")
        changed = new.join(labels.withColumnRenamed("label", "old"), "city").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("region_cities"))
    return labels.join(sizes, "label").select(
        "city", F.col("label").alias("region_id"), F.col("region_cities").cast("long").alias("region_cities")
    )
