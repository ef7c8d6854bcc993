import os

import numpy as np
from pyspark.sql import functions as F

from tweetlens.llm.additive_model import fit
from tweetlens.llm.quality import AdditiveModel, keep_good_job, quality_report_job, score_quality


def test_model_learns_single_and_joint_effects():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    labels = ((features[:, 0] > 0.6) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit(features[:4000], labels[:4000])
    assert ((model.score(features[4000:]) > 0.5) == labels[4000:]).mean() > 0.85


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet").where("quality is not null")
    rows = quality_report_job(spark, data).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    print(len(rows), good.predicted.mean(), 1 - bad.predicted.mean())
    assert good.predicted.mean() > 0.97 and bad.predicted.mean() < 0.25


def test_odd_and_missing_rows(spark, docs, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (2, 5), (None, 1), (99, 0)], "doc_id bigint, quality int")
    assert score_quality(odd_docs, AdditiveModel()).where("score = 0.5").count() == 8
    kept = keep_good_job(docs, labels)
    assert kept.columns == docs.columns
    assert keep_good_job(odd_docs, labels.where(F.lit(False))).count() == 8
    assert keep_good_job(no_docs, labels).count() == 0
