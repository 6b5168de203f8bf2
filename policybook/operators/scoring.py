"""Learned scores: how likely a sale is to be cancelled, and which cover a client buys next.

Both are Spark ML pipelines trained on distributed DataFrames.

Cancellation risk: a sale is labelled cancelled when a cancel request names it.
Features come only from the sale and its product, agent and client rows - never
from the requests.  Sales whose purchase_id is divisible by 5 are held out of
training so their scores can be judged honestly.

Propensity: implicit-feedback matrix factorisation (ALS) of clients by lines of
cover, weighted by how many policies of each line a client bought; a client's
recommendations are the lines with the highest predicted preference that the
client does not hold yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.book import Book
from policybook.functions.text import normalize_text
from policybook.operators.common import distinct_sales
from policybook.operators.ids import assign_consecutive
from policybook.session import materialize

# Columns the cancellation model sees, all derived from the sale, product, agent and client.
RISK_FEATURES = ("type", "year", "amount_bucket", "rate", "same_city", "refund")
HOLD_OUT_MODULUS = 5


@dataclass(frozen=True)
class RiskModel:
    model: PipelineModel
    features: tuple[str, ...]


def sale_features(book: Book) -> DataFrame:
    """One row per distinct sale with the raw model features."""
    policy = book.policy.select("policy_id", normalize_text("type").alias("type"), F.col("commission_percentage").alias("rate"))
    agents = book.agents.select(F.col("a_id").alias("agent_id"), normalize_text("a_city").alias("_a_city"))
    clients = book.clients.select(F.col("c_id").alias("client_id"), normalize_text("c_city").alias("_c_city"))
    return (
        distinct_sales(book)
        .join(policy, "policy_id", "left")
        .join(agents, "agent_id", "left")
        .join(clients, "client_id", "left")
        .select(
            "purchase_id",
            F.coalesce("type", F.lit("UNKNOWN")).alias("type"),
            F.year("date_purchased").cast("string").alias("year"),
            F.col("amount").cast("double").alias("amount"),
            F.coalesce(F.col("rate").cast("double"), F.lit(0.0)).alias("rate"),
            F.coalesce((F.col("_a_city") == F.col("_c_city")).cast("double"), F.lit(0.0)).alias("same_city"),
            (F.col("amount") <= 0).cast("double").alias("refund"),
        )
    )


def cancel_labels(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """``label`` 1.0 for sales named by some cancel request, else 0.0."""
    named = requests.where(F.col("kind") == "cancel").select("purchase_id").where(F.col("purchase_id").isNotNull()).distinct()
    named = named.withColumn("label", F.lit(1.0))
    return sales.join(named, "purchase_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def held_out(df: DataFrame) -> DataFrame:
    return df.where(F.col("purchase_id") % HOLD_OUT_MODULUS == 0)


def labelled_sales(book: Book, requests: DataFrame) -> DataFrame:
    """One row per distinct sale: the raw features and the cancellation label."""
    return cancel_labels(sale_features(book), requests)


def fit_cancellation_model(data: DataFrame) -> RiskModel:
    """Fit on the rows of ``labelled_sales`` that are not held out.

    Once amounts are in buckets, sales take few different feature values.  Equal ones are
    grouped and weighted by their number, so the optimiser's passes read a small table while
    every sale still counts.  ``data`` is read twice and should be a written table.
    """
    train = data.where(F.col("purchase_id") % HOLD_OUT_MODULUS != 0)
    buckets = QuantileDiscretizer(inputCol="amount", outputCol="amount_bucket", numBuckets=10, handleInvalid="keep").fit(train)
    groups = buckets.transform(train).groupBy(*RISK_FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("sales"))
    stages = [
        StringIndexer(inputCols=["type", "year"], outputCols=["type_ix", "year_ix"], handleInvalid="keep"),
        OneHotEncoder(
            inputCols=["type_ix", "year_ix", "amount_bucket"],
            outputCols=["type_vec", "year_vec", "amount_vec"],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=["type_vec", "year_vec", "amount_vec", "rate", "same_city", "refund"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="sales", maxIter=50, regParam=0.001),
    ]
    learned = Pipeline(stages=stages).fit(materialize(groups, "risk-groups"))
    return RiskModel(PipelineModel([buckets, *learned.stages]), RISK_FEATURES)


def cancellation_risk_scores(data: DataFrame, model: RiskModel) -> DataFrame:
    """Every row of ``labelled_sales`` (or ``sale_features``) with its probability of being cancelled."""
    scored = model.model.transform(data)
    return scored.select("purchase_id", vector_to_array("probability")[1].alias("score"))


def policy_type_propensity(book: Book, top: int = 3, rank: int = 4, seed: int = 0) -> DataFrame:
    """Per client with purchases: up to ``top`` lines of cover they hold no policy of, best first.

    ALS needs int ids, so clients are numbered consecutively.  Lines of cover are numbered
    from the sorted list of those bought, which is as short as the catalog's list of lines.
    A client stays one row throughout, with at most that many lines in it.
    """
    types = book.policy.select("policy_id", normalize_text("type").alias("type"))
    # Counting per line first keeps a client with very many purchases out of a single list.
    bought = (
        distinct_sales(book)
        .where(F.col("client_id").isNotNull())
        .join(types, "policy_id", "inner")
        .groupBy("client_id", "type")
        .agg(F.count(F.lit(1)).cast("float").alias("bought"))
    )
    held = materialize(bought.groupBy("client_id").agg(F.collect_list(F.struct("type", "bought")).alias("held")), "propensity-held")
    names = held.select(F.explode("held.type").alias("type")).agg(F.array_sort(F.collect_set("type"))).first()[0]
    if not names:
        return book.spark.createDataFrame([], "c_id bigint, rank int, type string, score double")
    lines = F.lit(names)
    clients = assign_consecutive(held, ["client_id"], 0, "user").withColumn("user", F.col("user").cast("int"))
    ratings = clients.select("user", F.inline("held")).select(
        "user", (F.array_position(lines, F.col("type")) - 1).cast("int").alias("item"), "bought"
    )
    als = ALS(
        userCol="user", itemCol="item", ratingCol="bought", implicitPrefs=True, rank=rank, seed=seed,
        coldStartStrategy="drop", nonnegative=True,
    )
    return best_new_lines(clients, als.fit(ratings), lines, top)


def best_new_lines(clients: DataFrame, model: ALSModel, lines: Column, top: int) -> DataFrame:
    """Each client's ``top`` lines of cover by predicted preference, among those not in ``held``.

    Every line is scored within the client's row.  ``recommendForAllUsers`` would shuffle
    a row per client and line instead, and again to drop the lines already held.
    """
    learned = model.itemFactors.agg(
        F.collect_list(F.struct(F.element_at(lines, F.col("id") + 1).alias("type"), "features")).alias("learned")
    )

    def preference(line: Column) -> Column:
        return reduce(add, [F.col("features")[k] * line["features"][k] for k in range(model.rank)])

    new = F.filter("learned", lambda line: ~F.array_contains("held.type", line["type"]))
    # Ascending, so the preference is negated; ties go to the first line by name.
    ranked = F.sort_array(F.transform(new, lambda line: F.struct((-preference(line)).alias("neg"), line["type"].alias("type"))))
    return (
        clients.join(model.userFactors.withColumnRenamed("id", "user"), "user")
        .crossJoin(F.broadcast(learned))
        .select("client_id", F.posexplode(F.slice(ranked, 1, top)).alias("pos", "best"))
        .select(
            F.col("client_id").alias("c_id"),
            (F.col("pos") + 1).alias("rank"),
            F.col("best.type").alias("type"),
            (-F.col("best.neg")).cast("double").alias("score"),
        )
    )
