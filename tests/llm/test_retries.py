"""Test that sharding, sampling and clustering are deterministic under task retries and shuffle output loss."""

import pytest

from mendwatch.llm.mixing import mix_documents
from mendwatch.llm.near_duplicates import near_duplicate_groups
from mendwatch.llm.sharding import shard_documents
from tests.comparison import collect_sorted_rows
from tests.faults import fail_first_attempt, drop_shuffle_output
from tests.llm.corpus import create_corpus_df, document, generate_text


@pytest.mark.parametrize(
    "operator", [mix_documents, near_duplicate_groups, shard_documents]
)
def test_results_are_unchanged_by_task_retries_and_shuffle_loss(
    spark, as_if_huge, operator
):
    texts = [generate_text(80, seed % 20) + " more" * (seed % 3) for seed in range(90)]
    docs_df = create_corpus_df(
        spark,
        [
            document(doc_id, text, source=f"s{doc_id % 2}")
            for doc_id, text in enumerate(texts)
        ],
    )
    expected = collect_sorted_rows(operator(docs_df))
    retried_df = operator(fail_first_attempt(docs_df))
    assert expected and collect_sorted_rows(retried_df) == expected
    assert drop_shuffle_output(spark) > 0
    assert collect_sorted_rows(retried_df) == expected
