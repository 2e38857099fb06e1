"""Approximate reports within their stated error, and learned models above their quality bars."""

from pyspark.sql import functions as F

from learnmart.jobs import logs, models


def test_grade_model_beats_majority(spark, data_root):
    import os
    df = models.final_grade_model(spark, os.path.join(data_root, "sf0.01"))
    m = df.metrics
    assert m["held_out_accuracy"] >= m["majority_baseline"] + 0.05
    assert df.where(~F.col("predicted_grade").between(2, 5)).count() == 0


def test_fail_risk_auc(spark, data_root):
    import os
    df = models.fail_risk_score(spark, os.path.join(data_root, "sf0.01"))
    assert df.metrics["held_out_auc"] >= 0.6
    assert df.where(~F.col("risk").between(0, 1)).count() == 0


def test_profiles_cover_every_pair(spark, sf_dir):
    df = models.activity_profile_clusters(spark, sf_dir)
    pairs = logs.clean_user_logs(spark, sf_dir).where("userid IS NOT NULL AND courseid IS NOT NULL") \
        .select("userid", "courseid").distinct().count()
    assert df.count() == pairs
    assert df.select("profile").distinct().count() <= 4
