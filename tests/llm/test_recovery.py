"""Test that operators that shuffle, index or sample rows return the same result after executor loss."""

import pytest

from tallyloom.llm.alignment import align_tokens, count_linked_pairs
from tallyloom.llm.divergence import compute_source_divergence
from tallyloom.llm.language_model import LanguageModelConfig, fit_language_model
from tallyloom.llm.mixing import apply_mix, plan_mix
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.sharding import shuffle_into_shards
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.tokenizer_pair import Vocabularies
from tests.helpers import assert_same_rows

OPERATORS = {
    "mixing": lambda df: apply_mix(df, plan_mix(df, [5, 2, 1])),
    "near duplicates": drop_near_duplicates,
    "language model": lambda df: fit_language_model(
        df, LanguageModelConfig(classes=4, phases=1), lexicon_words=50
    ).score(df),
    "sharding": lambda df: shuffle_into_shards(df, 3),
    "repeats": remove_repeats,
    "alignment": lambda df: count_linked_pairs(align_tokens(df, Vocabularies.read())),
    "divergence": lambda df: compute_source_divergence(
        df.selectExpr("*", "'en' AS lang"), min_documents=2
    ),
}


def simulate_executor_loss(sc):
    """Drop the shuffle output and cached partitions of a local session's only executor."""
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in sc._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def count_map_outputs(sc):
    shuffle_statuses = (
        sc._jsc.sc().env().mapOutputTracker().shuffleStatuses().valuesIterator()
    )
    count = 0
    while shuffle_statuses.hasNext():
        count += shuffle_statuses.next().numAvailableMapOutputs()
    return count


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputes_same_result_after_executor_loss(
    spark, odd, nothing_broadcast, name
):
    result_df = OPERATORS[name](odd)
    expected = list(map(tuple, result_df.collect()))
    simulate_executor_loss(spark.sparkContext)
    assert expected and count_map_outputs(spark.sparkContext) == 0
    assert_same_rows(list(map(tuple, result_df.collect())), expected)
    assert count_map_outputs(spark.sparkContext) > 0
