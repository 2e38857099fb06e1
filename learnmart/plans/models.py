"""Learned models over per-pair activity: final grade, failure risk and activity profiles.

Features come from the same per-pair aggregate as the marts, are materialised once in the
shared checkpoint folder (iterative training re-reads them many times), and the models are
Spark ML estimators, so training and scoring stay distributed. Splits and models are seeded,
so a rerun on the same data gives the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.operators.cleaning import VALID_GRADES, latest_log_export
from learnmart.operators.metrics import PAIR, TOTALS, avg_weekly_events_expr, consistency_expr, pair_profile
from learnmart.session import cut_lineage

SEED = 20260
HOLDOUT = 0.2
GRADE_FEATURES = [*TOTALS, "avg_weekly", "consistency", "weeks"]


@dataclass
class ModelReport:
    """Predictions plus the held-out quality figures of one training run."""

    predictions: DataFrame
    metrics: dict


def grade_features(clean: DataFrame) -> DataFrame:
    """Per pair: activity totals, weekly mean, consistency, week count and the latest grade."""
    p = pair_profile(clean)
    return p.select(*PAIR, *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in TOTALS],
                    F.coalesce(avg_weekly_events_expr().cast("double"), F.lit(0.0)).alias("avg_weekly"),
                    F.coalesce(consistency_expr().cast("double"), F.lit(0.0)).alias("consistency"),
                    F.col("weeks").cast("double").alias("weeks"),
                    F.col("latest.grade").alias("grade"))


def final_grade_model(clean: DataFrame, num_trees: int = 30, max_depth: int = 6) -> ModelReport:
    """Learn the final grade (2..5) from activity; predict it for pairs never graded.

    Reports held-out accuracy next to the majority-class baseline on the same held-out pairs.
    """
    feats = cut_lineage(grade_features(clean))
    assembler = VectorAssembler(inputCols=GRADE_FEATURES, outputCol="features")
    labelled = (feats.where(F.col("grade").isin(list(VALID_GRADES)))
                .withColumn("label", F.col("grade").cast("double")))
    train, test = labelled.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=SEED,
                                labelCol="label", featuresCol="features")
    model = rf.fit(assembler.transform(train))
    scored = model.transform(assembler.transform(test))
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    quality = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                         F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("base"),
                         F.count(F.lit(1)).alias("n")).first()
    unlabelled = feats.where(F.col("grade").isNull())
    preds = (model.transform(assembler.transform(unlabelled))
             .select(*PAIR, F.col("prediction").cast("int").alias("predicted_grade")))
    return ModelReport(preds, {"held_out_accuracy": quality["acc"], "majority_baseline": quality["base"],
                               "majority_grade": int(majority), "held_out_pairs": quality["n"]})


def early_weeks_features(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Per pair: ``s_all`` of its first ``weeks`` present weeks (each week's latest export, 0
    when the pair has fewer weeks), and the final grade of its latest graded row.

    One scan, two aggregates: per (pair, week) the latest export's ``s_all`` and the best graded
    tuple of the week; then per pair the first weeks (a list bounded by the weeks of a year)
    and the latest graded week's grade. Taking the latest week, then the best tuple within it,
    is the same lexicographic choice as over all rows at once.
    """
    rows = clean.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
    graded = F.when(F.col("grade").isNotNull(), F.struct("grade", "depart_id", "num_sem", "kurs"))
    per_week = rows.groupBy(*PAIR, "num_week").agg(
        F.max(F.struct("exported_at", "s_all"))["s_all"].alias("s_all"),
        F.max(graded).alias("best"))
    week_key = F.when(F.col("best").isNotNull(),
                      F.struct(F.col("num_week").isNull(), F.col("num_week"), F.col("best")))
    present = F.when(F.col("num_week").isNotNull(), F.struct("num_week", "s_all"))
    per_pair = per_week.groupBy(*PAIR).agg(
        F.slice(F.array_sort(F.collect_list(present)), 1, weeks).alias("w"),
        F.max(week_key)["best"]["grade"].alias("grade"))
    cols = [F.coalesce(F.get(F.col("w"), i)["s_all"], F.lit(0)).cast("double").alias(f"week{i + 1}")
            for i in range(weeks)]
    return per_pair.select(*PAIR, *cols, "grade")


def fail_risk_score(clean: DataFrame) -> ModelReport:
    """Probability of the failing grade 2 (versus 3..5) from the first four weeks of activity.

    Logistic regression on standardised weekly counts; reports held-out area under ROC.
    """
    feats = early_weeks_features(clean)
    labelled = cut_lineage(feats.where(F.col("grade").isin(list(VALID_GRADES)))
                            .withColumn("label", (F.col("grade") == 2).cast("double")))
    inputs = [f"week{i}" for i in range(1, 5)]
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw")
    train, test = labelled.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembler.transform(train))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    model = lr.fit(scaler.transform(assembler.transform(train)))

    def score(df):
        return model.transform(scaler.transform(assembler.transform(df)))

    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(score(test))
    preds = score(labelled).select(*PAIR, vector_to_array("probability")[1].alias("risk"))
    return ModelReport(preds, {"held_out_auc": auc})


PROFILE_COUNTERS = ["total_course_views", "total_quiz_views", "total_module_views", "total_submissions"]


def activity_profile_clusters(clean: DataFrame, k: int = 4) -> ModelReport:
    """Group pairs into ``k`` activity profiles by k-means on their counter mix.

    Features: each counter's share of the four counters, plus log(1 + total events), scaled.
    Reports the within-cluster cost and cluster sizes.
    """
    p = pair_profile(clean)
    parts = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in PROFILE_COUNTERS]
    total = parts[0] + parts[1] + parts[2] + parts[3]
    feats = cut_lineage(p.select(
        *PAIR, *[F.when(total > 0, x / total).otherwise(F.lit(0.0)).alias(f"share_{i}") for i, x in enumerate(parts)],
        F.log1p(F.greatest(F.coalesce(F.col("total_events"), F.lit(0)).cast("double"), F.lit(0.0))).alias("volume")))
    assembler = VectorAssembler(inputCols=[f"share_{i}" for i in range(4)] + ["volume"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembler.transform(feats))
    data = scaler.transform(assembler.transform(feats))
    model = KMeans(k=k, seed=SEED, maxIter=30, featuresCol="features", predictionCol="profile").fit(data)
    preds = model.transform(data).select(*PAIR, F.col("profile").cast("int").alias("profile"),
                                         *[f"share_{i}" for i in range(4)], "volume")
    return ModelReport(preds, {"training_cost": model.summary.trainingCost,
                               "cluster_sizes": list(model.summary.clusterSizes)})
