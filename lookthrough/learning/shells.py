"""Shell companies: a classifier learned from analysts' verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.learning.features import STRUCTURE
from lookthrough.plans.scratch import materialize, store

# Signs of real business, from the register and the last accounts.
SUBSTANCE_FEATURES = {
    "offshore": "is_offshore",
    "youth": "exp(-greatest(age_days, 0) / 1826)",
    "has_accounts": "coalesce(revenue, employees, equity) IS NOT NULL",
    "no_staff": "employees = 0",
    "staff": "ln(1 + greatest(employees, 0))",
    "no_revenue_given": "revenue IS NULL",
    "turnover": "ln(1d + greatest(revenue, 0))",
    "negative_equity": "equity < 0",
    "pass_through": "largest_holder * largest_holding * (1 - held_by_persons)",
}
# How many average verdicts a sector starts with, before any of its own is counted.
PRIOR_LABEL_COUNT = 20
REGULARISATION = 0.02


def score_shell_companies(
    companies: DataFrame, verdicts: DataFrame, as_of: date
) -> DataFrame:
    """``(party_id, shell_score)``: the probability that analysts would call a company a shell.

    ``companies`` has the structure features and the figures of the last accounts. Verdicts are
    few and some are wrong, so the model is a regularised logistic regression. Without verdicts
    of both kinds there is nothing to learn, and all companies get the same score.
    """
    substance = (
        f"coalesce(double({sql}), 0) AS {n}" for n, sql in SUBSTANCE_FEATURES.items()
    )
    features = companies.withColumn(
        "age_days", F.datediff(F.lit(as_of), "born_on")
    ).selectExpr("party_id", "sector", *STRUCTURE, *substance)
    labels = verdicts.selectExpr("party_id", "double(is_shell) AS label")
    training = store(features.join(labels, "party_id"), shells="count_if(label = 1)")
    shells = training.measures["shells"]
    base_rate = (shells + 1) / (training.rows + 2)
    if shells in (0, training.rows):
        return features.select("party_id", F.lit(base_rate).alias("shell_score"))

    smoothed = (F.sum("label") + PRIOR_LABEL_COUNT * base_rate) / (
        F.count("*") + PRIOR_LABEL_COUNT
    )
    rates = materialize(
        training.frame.groupBy("sector").agg(smoothed.alias("sector_rate"))
    )

    def with_sector_rate(rows: DataFrame) -> DataFrame:
        return rows.join(rates, "sector", "left").fillna({"sector_rate": base_rate})

    inputs = [*STRUCTURE, *SUBSTANCE_FEATURES, "sector_rate"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    examples = assembler.transform(with_sector_rate(training.frame)).select(
        "features", "label"
    )
    # With so few features, Newton's method needs only a handful of passes over the examples.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=1e-4
    )
    model = regression.fit(materialize(examples))
    # As a column expression the model is scored in generated code, without building vectors.
    log_odds = sum(
        F.col(name) * float(weight) for name, weight in zip(inputs, model.coefficients)
    )
    score = 1 / (1 + F.exp(-log_odds - model.intercept))
    return with_sector_rate(features).select("party_id", score.alias("shell_score"))
