import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from kpiforge.plans import churn
from kpiforge.plans.shoppers import shopper_orders_with_revenue


def test_churn_model_beats_chance_on_a_later_period(spark, sf001):
    orders = shopper_orders_with_revenue(spark, sf001).select("user_id", "created_at", "revenue")
    last = orders.agg({"created_at": "max"}).first()[0]
    test_cut = last - dt.timedelta(days=churn.HORIZON_DAYS)
    train_cut = test_cut - dt.timedelta(days=churn.HORIZON_DAYS)
    model = churn.fit_churn(churn.training_set(orders, train_cut))
    held_out = model.transform(churn.training_set(orders, test_cut))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.6, auc


def test_scores_every_buyer_once(spark, sf001):
    out = churn.churn_propensity(spark, sf001)
    rows = out.collect()
    assert len(rows) == len({r.user_id for r in rows}) > 0
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
