"""Test the predefined queries against reference SQL and on empty tables."""

import pytest

from answermill.llm import queries, queries_sql
from answermill.llm.__main__ import main
from tests.support import assert_matches_sql, read_table_rows

SQL_BY_QUERY = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.without_boilerplate: queries_sql.WITHOUT_BOILERPLATE,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}
QUERIES_WITHOUT_SQL = [
    queries.personal_data,
    queries.temperature_mixture,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.token_round_trip,
    queries.balanced_shards,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus).toArrow(), corpus, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(
        [
            "token_round_trip",
            "--corpus",
            odd_corpus,
            "--out",
            str(tmp_path / "tokens.parquet"),
        ]
    )
    assert len(read_table_rows(str(tmp_path), "tokens")) == len(
        read_table_rows(odd_corpus, "documents")
    )
