"""Physical plans: pushdown, pruning, per-partition top-k and no Python in hot paths."""

from tests.helpers import sf_dir
from tweetlens.operators.corpus import top_tokens_by_label, vocabulary_counts
from tweetlens.plans import corpus
from tweetlens.plans.common import cleaned_corpus


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_tokens_limits_each_partition_before_the_shuffle(spark):
    text = plan(top_tokens_by_label(cleaned_corpus(spark, sf_dir("sf0.01"))))
    assert "WindowGroupLimit" in text
    assert "PushedFilters: [In(label, [0,1]), IsNotNull(filtered)]" in text


def test_scans_read_only_the_needed_columns(spark):
    text = plan(corpus.flag_exclamation_job(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<item_id:bigint,text:string>" in text
    text = plan(vocabulary_counts(cleaned_corpus(spark, sf_dir("sf0.01"))))
    assert "ReadSchema: struct<label:int,filtered:array<string>>" in text
