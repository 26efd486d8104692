"""Test that selecting documents by key returns full rows and shuffles their text only once."""

from shelflife.llm.documents import document_key, select_documents_by_key
from shelflife.session import materialize
from tests.comparison import sort_rows, collect_sorted_rows, get_shuffle_columns
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame


def test_returns_one_row_per_key_occurrence_and_shuffles_text_once(
    spark, many_partitions
):
    docs = frame(spark, "documents", EDGE_CASE_DOCUMENTS)
    key = document_key("doc_id", "text")
    selected_keys = materialize(
        docs.filter("source IS NULL OR doc_id = 3").select(key.alias("key"))
    )
    selected_docs = select_documents_by_key(
        docs, key, selected_keys.union(selected_keys)
    )
    assert (
        len(get_shuffle_columns(selected_docs)) == 2
    ), "one shuffle for the texts and one for the keys"
    expected = [row for row in EDGE_CASE_DOCUMENTS if row[2] is None or row[0] == 3]
    assert collect_sorted_rows(selected_docs, "doc_id", "text", "source") == sort_rows(
        expected * 2
    )
