"""Statistical models of move-out risk.

``churn_hazard_model`` fits a Cox proportional-hazards model.  Its covariates
are binary, so every subject falls into one of eight covariate patterns; Spark
reduces the leases to counts per (time, pattern), a table bounded by the number
of distinct days times eight whatever the data size, and Newton's method runs
on those sufficient statistics.

``churn_risk_scores`` trains a logistic regression with Spark MLlib
(distributed L-BFGS) on leases old enough to have an outcome, checks it on
held-out residents against a city-rate baseline, and scores active residents.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, days_between
from tenantscope.operators.churn import lease_term_months
from tenantscope.operators.facts import enrollment_rollup, property_rollup
from tenantscope.session import checkpoint_root
from tenantscope.sources.tables import Portfolio, table_order

AS_OF = "2025-01-31"
CITIES = ("Arlington", "Alexandria", "Washington")
HAZARD_TERMS = ("alexandria", "washington", "early")


def _cox_newton(rows, n_terms: int, max_iter: int = 50, tol: float = 1e-10) -> np.ndarray:
    """Breslow partial-likelihood maximisation over (time, x..., at_time, events) rows.

    A covariate is left out of the fit and reported as NaN where the data cannot
    identify its coefficient: it takes one value for every subject or for every
    event, or follows from the covariates before it.  All terms are NaN without
    events, or if the fit does not settle.
    """
    data = np.array(rows, dtype=float)
    if data.size == 0:
        return np.full(n_terms, np.nan)
    data = data[data[:, 1 + n_terms] > 0]
    beta = np.full(n_terms, np.nan)
    if data.size == 0 or data[:, 2 + n_terms].sum() == 0:
        return beta
    x_all = data[:, 1:1 + n_terms]
    events, patterns = x_all[data[:, 2 + n_terms] > 0], np.unique(x_all, axis=0)
    varying: list[int] = []
    for j in range(n_terms):
        design = np.column_stack([np.ones(len(patterns)), patterns[:, [*varying, j]]])
        if np.ptp(events[:, j]) > 0 and np.linalg.matrix_rank(design) == design.shape[1]:
            varying.append(j)
    if varying:
        fit_rows = np.column_stack([data[:, 0], x_all[:, varying], data[:, 1 + n_terms:3 + n_terms]])
        beta[varying] = _cox_fit(fit_rows, len(varying), max_iter, tol)
    return beta


def _cox_fit(data: np.ndarray, n_terms: int, max_iter: int, tol: float) -> np.ndarray:
    t, x, n, d = data[:, 0], data[:, 1:1 + n_terms], data[:, 1 + n_terms], data[:, 2 + n_terms]
    times = np.unique(t)
    idx = np.searchsorted(times, t)
    beta = np.zeros(n_terms)
    for _ in range(max_iter):
        w = n * np.exp(x @ beta)
        # Sums over each risk set {T >= t}: reverse cumulative sums over ordered times.
        s0_t = np.bincount(idx, weights=w, minlength=len(times))
        s1_t = np.stack([np.bincount(idx, weights=w * x[:, j], minlength=len(times)) for j in range(n_terms)], 1)
        s2_t = np.zeros((len(times), n_terms, n_terms))
        np.add.at(s2_t, idx, np.einsum("i,ij,ik->ijk", w, x, x))
        s0 = np.cumsum(s0_t[::-1])[::-1]
        s1 = np.cumsum(s1_t[::-1], 0)[::-1]
        s2 = np.cumsum(s2_t[::-1], 0)[::-1]
        d_t = np.bincount(idx, weights=d, minlength=len(times))
        dx = (d[:, None] * x).sum(0)
        ev = d_t > 0
        mean = s1[ev] / s0[ev, None]
        grad = dx - (d_t[ev, None] * mean).sum(0)
        hess = -(d_t[ev, None, None] * (s2[ev] / s0[ev, None, None]
                                         - np.einsum("ij,ik->ijk", mean, mean))).sum(0)
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if np.max(np.abs(step)) < tol:
            return beta
    return np.full(n_terms, np.nan)


def churn_hazard_model(p: Portfolio, as_of: str = AS_OF, early_days: int = 7) -> DataFrame:
    """Cox model of move-out risk: Alexandria and Washington against Arlington, and early activation."""
    a = as_date(as_of)
    # With an exchange of their own, the properties let adaptive execution split one that holds very many leases.
    props = property_rollup(p.properties.where(F.col("city").isin(list(CITIES))), "city").hint("rebalance")
    leases = p.leases.where(F.col("lease_start_date").isNotNull() & (F.col("lease_start_date") <= a)
                            & (F.col("move_out_date").isNull()
                               | (F.col("move_out_date") >= F.col("lease_start_date"))))
    event = F.col("move_out_date").isNotNull() & (F.col("move_out_date") <= a)
    time = F.when(event, days_between("lease_start_date", "move_out_date")) \
        .otherwise(F.datediff(a, F.col("lease_start_date")).cast("long"))
    fastest = enrollment_rollup(p.enrollments).select("resident_id", "e_fastest_lag")
    subjects = (leases.select("resident_id", "property_id", time.alias("t"), event.alias("ev"))
                .join(fastest, "resident_id", "left")
                .withColumn("early", F.coalesce((F.col("e_fastest_lag") <= early_days).cast("int"), F.lit(0))))
    stats = (subjects.join(props, "property_id")
             .groupBy("t", (F.col("city") == "Alexandria").cast("int").alias("alexandria"),
                      (F.col("city") == "Washington").cast("int").alias("washington"), "early")
             .agg(F.sum("p_rows").alias("n"), F.sum(F.when(F.col("ev"), F.col("p_rows")).otherwise(0)).alias("d")))
    rows = [tuple(r) for r in stats.select("t", *HAZARD_TERMS, "n", "d").collect()]
    beta = _cox_newton(rows, len(HAZARD_TERMS))
    spark = p.leases.sparkSession
    out = [(term, float(b), float(math.exp(b))) if np.isfinite(b) else (term, None, None)
           for term, b in zip(HAZARD_TERMS, beta)]
    return spark.createDataFrame(out, "term string, coefficient double, hazard_ratio double")


FEATURE_DAYS = 30


def _early_enrollments(p: Portfolio, days: int) -> DataFrame:
    """Per resident: enrollments and activations up to ``days`` after the first lease start.

    Cancellations are left out, as many fall on the move-out itself.  Enrollments are
    counted per day before the join, so a resident with very many brings few rows.
    """
    starts = (p.leases.where(F.col("resident_id").isNotNull()).groupBy("resident_id")
              .agg(F.date_add(F.min("lease_start_date"), days).alias("_until")))
    by_day = (p.enrollments.where(F.col("resident_id").isNotNull())
              .groupBy("resident_id", "enrollment_date", "activation_date").agg(F.count(F.lit(1)).alias("n")))
    n, activated = F.col("n"), F.col("activation_date") <= F.col("_until")
    return (by_day.join(starts, "resident_id").where(F.col("enrollment_date") <= F.col("_until")).groupBy("resident_id")
            .agg(F.sum("n").alias("e_rows"), F.sum(F.when(activated, n).otherwise(0)).alias("e_activated"),
                 F.min(F.when(activated, days_between("enrollment_date", "activation_date"))).alias("e_fastest_lag")))


def _resident_features(p: Portfolio, days: int = FEATURE_DAYS) -> DataFrame:
    """Per lease row: the features of the model, all known ``days`` after the lease start."""
    props = (p.properties.where(F.col("property_id").isNotNull())
             .groupBy("property_id").agg(F.max("city").alias("city"), F.max("unit_count").alias("unit_count")).hint("rebalance"))
    facts = _early_enrollments(p, days)
    df = (p.leases.where(F.col("resident_id").isNotNull())
          .select("*", table_order().alias("_pos"))
          .join(props, "property_id", "left")
          .join(facts, "resident_id", "left"))
    lag = F.col("e_fastest_lag")
    return df.select(
        "resident_id", "_pos", "lease_start_date", "move_out_date",
        F.coalesce((F.col("city") == "Alexandria").cast("double"), F.lit(0.0)).alias("f_alexandria"),
        F.coalesce((F.col("city") == "Washington").cast("double"), F.lit(0.0)).alias("f_washington"),
        F.coalesce(F.col("rent_amount").cast("double"), F.lit(0.0)).alias("f_rent"),
        F.col("rent_amount").isNull().cast("double").alias("f_rent_missing"),
        F.coalesce(lease_term_months().cast("double"), F.lit(0.0)).alias("f_term"),
        F.coalesce(F.col("e_rows").cast("double"), F.lit(0.0)).alias("f_enrollments"),
        F.coalesce(F.col("e_activated").cast("double"), F.lit(0.0)).alias("f_activated"),
        F.coalesce(F.least(lag, F.lit(365)).cast("double"), F.lit(365.0)).alias("f_lag"),
        lag.isNull().cast("double").alias("f_no_activation"),
        F.coalesce((lag <= 7).cast("double"), F.lit(0.0)).alias("f_early"),
        F.coalesce(F.col("unit_count").cast("double"), F.lit(0.0)).alias("f_units"),
        F.col("city").alias("city"),
    )


FEATURES = ("f_alexandria", "f_washington", "f_rent", "f_rent_missing", "f_term", "f_enrollments",
            "f_activated", "f_lag", "f_no_activation", "f_early", "f_units")


def churn_risk_scores(p: Portfolio, as_of: str = AS_OF, holdout: float = 0.2,
                      seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Return (scores, evaluation).

    Labelled leases started at least a year before ``as_of``; the label is a
    move-out within 365 days of the start.  Residents are split into training
    and held-out sets by a hash of their id, so all rows of one resident land on
    the same side.  ``evaluation`` holds the held-out AUC of the model and of
    the baseline that scores each resident by its city's training label rate.

    A portfolio without a lease to learn from has NULL scores.  An AUC is NULL unless some
    held-out residents left and others stayed.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Written once: training, evaluation and scoring all read this copy.
    checkpoint_root(p.leases.sparkSession)
    feats = _resident_features(p).checkpoint()
    a = as_date(as_of)
    d = days_between("lease_start_date", "move_out_date")
    labelled = (feats.where(F.col("lease_start_date") <= F.date_sub(a, 365))
                .withColumn("label", F.coalesce((d.between(0, 365)).cast("double"), F.lit(0.0))))
    bucket = (F.abs(F.xxhash64(F.lit(seed), F.col("resident_id"))) % 1000) < int(holdout * 1000)
    train = labelled.where(~bucket)
    test = labelled.where(bucket)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
    ])
    active = (feats.where(F.col("move_out_date").isNull())
              .groupBy("resident_id")
              .agg(F.max_by(F.struct(*FEATURES), "_pos").alias("_f"))
              .select("resident_id", *[F.col(f"_f.{c}").alias(c) for c in FEATURES]))
    spark = p.leases.sparkSession
    figures = "metric string, value double"
    if train.isEmpty():
        return (active.select("resident_id", F.lit(None).cast("double").alias("churn_score")),
                spark.createDataFrame([("heldout_auc", None), ("baseline_city_rate_auc", None)], figures))
    model = pipeline.fit(train)
    prob = vector_to_array(F.col("probability"))[1]
    # One row per city; adaptive execution broadcasts it once its measured size
    # is under the threshold, and otherwise shuffles both sides on city.
    city_rate = train.groupBy("city").agg(F.avg("label").alias("baseline"))
    scored_test = (model.transform(test).withColumn("score", prob)
                   .join(city_rate, test["city"].eqNullSafe(city_rate["city"]), "left")
                   .withColumn("baseline", F.coalesce(F.col("baseline"), F.lit(0.0))))
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    both = test.agg(F.count_distinct("label")).first()[0] == 2
    auc = lambda column: float(evaluator.setRawPredictionCol(column).evaluate(scored_test)) if both else None
    evaluation = spark.createDataFrame([("heldout_auc", auc("score")), ("baseline_city_rate_auc", auc("baseline"))], figures)
    scores = model.transform(active).select("resident_id", prob.alias("churn_score"))
    return scores, evaluation
