"""Word2Vec document features.

Word vectors are learned with MLlib's ``Word2Vec`` on cleaned token lists. A
document's features are the sum of its known tokens' vectors divided by the number
of all its tokens (unknown tokens count as zero vectors); an empty or all-unknown
list gives the zero vector. ``Word2VecModel.transform`` computes exactly that
inside the JVM, with the vocabulary broadcast once per executor.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_SIZE = 30
MIN_COUNT = 10


def fit_word2vec(sentences: DataFrame, input_col: str = "filtered", vector_size: int = VECTOR_SIZE,
                 min_count: int = MIN_COUNT, window_size: int = 5, step_size: float = 0.025,
                 max_iter: int = 1, max_sentence_length: int = 1000, num_partitions: int = 1,
                 seed: int = 42) -> Word2VecModel:
    """Learn word vectors from the non-null token lists of ``sentences``.

    ``num_partitions`` trades repeatability for speed: the same seed, rows, row
    order and partition count give the same vectors. Raises when no word reaches
    ``min_count``.
    """
    rows = sentences.where(F.col(input_col).isNotNull()).select(input_col)
    w2v = Word2Vec(
        vectorSize=vector_size, minCount=min_count, windowSize=window_size, stepSize=step_size,
        maxIter=max_iter, maxSentenceLength=max_sentence_length, numPartitions=num_partitions,
        seed=seed, inputCol=input_col, outputCol="features",
    )
    return w2v.fit(rows)


def word_vectors(model: Word2VecModel) -> DataFrame:
    """The vocabulary as a table: ``word, vector array<double>``."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed(model: Word2VecModel, df: DataFrame, input_col: str = "filtered",
          output_col: str = "features") -> DataFrame:
    """Add the mean word vector of ``input_col`` as ``output_col`` (an ML vector)."""
    return model.transform(df, {model.inputCol: input_col, model.outputCol: output_col})


def embed_as_array(model: Word2VecModel, df: DataFrame, input_col: str = "filtered",
                   output_col: str = "features") -> DataFrame:
    """Like :func:`embed` but the features are a plain ``array<double>`` column."""
    tmp = "__features_vec"
    out = embed(model, df, input_col, tmp)
    return out.withColumn(output_col, vector_to_array(tmp)).drop(tmp)
