import pytest

from answermill.llm.corpus import join_on_document_key, document_key, load
from answermill.workspace import stage
from tests.llm.support import get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_document_key_join_shuffles_each_side_once(
    spark, odd_corpus, shuffled_as_at_scale, how
):
    docs = load(spark, odd_corpus, "documents")
    assert (
        get_executed_plan(
            join_on_document_key(
                docs, stage(docs.select(document_key())), how, once=True
            )
        ).count("Exchange")
        == 2
    )
