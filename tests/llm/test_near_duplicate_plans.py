from random import Random

import pytest

from tests.llm.corpus import create_documents_df, words
from tests.support import recorded_work
from wardstar.llm.near_duplicates import drop_near_duplicates, jaccard_join


@pytest.mark.parametrize(
    ("operator", "count"), [(drop_near_duplicates, 1), (jaccard_join, 6)]
)
def test_text_and_bucket_tables_are_not_broadcast(spark, operator, count):
    base_text = " ".join(words(Random(7), 100))
    docs = create_documents_df(spark, [(i, f"{base_text} {i}") for i in range(6)])
    with recorded_work(spark) as execution:
        assert len(operator(docs).collect()) == count
    joins = [
        node
        for plan in execution.plans
        for node in plan.split("\n\n")
        if "Left keys" in node
    ]
    text_joins = [
        join
        for join in joins
        if any(key in join for key in ("digest#", "node#", "path#"))
    ]
    assert text_joins and not any("BroadcastHashJoin" in join for join in text_joins)
