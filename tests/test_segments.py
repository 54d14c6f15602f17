import numpy as np

from kpiforge.plans import segments
from kpiforge.plans.shoppers import rfm_measures


def test_every_shopper_sits_in_its_nearest_segment(spark, sf001):
    features = segments.segment_features(rfm_measures(spark, sf001))
    model = segments.fit_segments(features)
    scored = model.transform(features).select("user_id", "features", "segment").collect()
    centers = np.array(model.stages[-1].clusterCenters())
    assert len({r.user_id for r in scored}) == len(scored)
    for r in scored:
        d = ((centers - r.features.toArray()) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9


def test_segments_cover_all_buyers_and_repeat(spark, sf001):
    a = segments.customer_segments_kmeans(spark, sf001)
    rows = a.collect()
    assert rows and {r.segment for r in rows} <= set(range(segments.SEGMENTS))
    assert len(rows) == rfm_measures(spark, sf001).count()
    b = {r.user_id: r.segment for r in segments.customer_segments_kmeans(spark, sf001).collect()}
    assert {r.user_id: r.segment for r in rows} == b
