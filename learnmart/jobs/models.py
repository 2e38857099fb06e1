"""Learned-model queries: grade prediction, failure risk and activity profiles.

Each returns the model's per-pair output; the held-out quality figures are logged and kept on
the returned DataFrame's ``metrics`` attribute for callers that want them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from learnmart.operators.cleaning import clean_user_logs
from learnmart.plans import models
from learnmart.sources.tables import read_table

log = logging.getLogger(__name__)


def _report(name: str, report: models.ModelReport) -> DataFrame:
    log.info("%s: %s", name, report.metrics)
    df = report.predictions
    df.metrics = report.metrics
    return df


def final_grade_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted final grade (2..5) for every pair without a graded row."""
    clean = clean_user_logs(read_table(spark, tables_dir, "user_logs"))
    return _report("final_grade_model", models.final_grade_model(clean))


def fail_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of the failing grade for every graded pair, from its first four weeks."""
    clean = clean_user_logs(read_table(spark, tables_dir, "user_logs"))
    report = models.fail_risk_score(clean)
    return _report("fail_risk_score", report)


def activity_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile (cluster) of every student-course pair."""
    clean = clean_user_logs(read_table(spark, tables_dir, "user_logs"))
    return _report("activity_profile_clusters", models.activity_profile_clusters(clean))
