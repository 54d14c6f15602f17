"""Scoring with a fitted logistic regression as plain column arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic_probability(model: PipelineModel, features: Sequence[str]) -> Column:
    """The probability of label 1 by a pipeline that ends with a scaler (centred, to unit deviation) and a
    binomial logistic regression on the columns ``features``.

    ``transform`` would send the model to the tasks with its training summary, which holds the session. That
    fails once anything in the session has observed a DataFrame.
    """
    scaler, regression = model.stages[-2:]
    terms = [
        F.lit(float(weight / deviation)) * (F.col(name) - F.lit(float(mean)))
        for name, weight, mean, deviation in zip(features, regression.coefficients.toArray(), scaler.mean.toArray(), scaler.std.toArray(), strict=True)
        if deviation
    ]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(float(regression.intercept)))))
