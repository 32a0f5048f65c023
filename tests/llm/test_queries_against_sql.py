import duckdb
import pytest

from spendmill.llm import queries, sql
from tests.support import assert_same_rows, collect_sorted

STATEMENTS = {
    queries.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    queries.host_rule_verdicts: sql.HOST_RULE_VERDICTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(STATEMENTS[query]).to_arrow_table()
    actual = query(spark, sample_folder).toArrow()

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))
