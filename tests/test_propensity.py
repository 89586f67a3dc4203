"""The dormancy model ranks held-out members well."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from memberlens.plans import propensity
from memberlens.sources.tables import Tables


def test_holdout_auc(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    scores = propensity.dormancy_scores(t.members, t.pos_lines)
    active_or_dormant = t.members.filter(F.col("membership_status").isin("active", "dormant")).count()
    assert scores.count() == active_or_dormant
    assert scores.filter((F.col("dormant_score") < 0) | (F.col("dormant_score") > 1)).count() == 0
    assert propensity.holdout_auc(scores, t.members) >= 0.75
