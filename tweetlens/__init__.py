"""tweetlens: sentiment analysis of short public posts on Apache Spark.

The package cleans and tokenises post text with native Spark SQL expressions,
learns Word2Vec document features, tunes logistic-regression and random-forest
classifiers, classifies by exact cosine nearest neighbours, evaluates and compares
models, and scores a live feed of posts with Structured Streaming.

Sub-packages:

* ``functions``  column expressions (cleaning steps, stop words, time stamps)
* ``operators``  DataFrame-to-DataFrame operators (cleaning, split, metrics, KNN, models)
* ``sources``    CSV readers and writers, the text-line stream source, compaction
* ``streaming``  stream scoring and stream aggregates
* ``plans``      end-to-end jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
