"""The ad-purchase report by two sets of rules, against NumPy."""

import numpy as np
from tabml.operators.metrics import roc_auc_ordinal


def test_ties_ranked_by_key(spark):
    rows = lambda labels: spark.createDataFrame([(i, 0.5, y) for i, y in enumerate(labels)], "id long, p double, y int")
    assert roc_auc_ordinal(rows([0, 1]), "p", "y", "id") == 1
    assert roc_auc_ordinal(rows([1, 0]), "p", "y", "id") == 0
    assert roc_auc_ordinal(rows([1, 1]), "p", "y", "id") == 0
