from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import edge_case_rows
from tests.support import NO_BROADCASTS, NO_COALESCING, collect_sorted, session_settings


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_folder) -> list[tuple]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return sorted(collect_sorted(table, "doc_id", "text", "source"))


@pytest.fixture(params=["odd", "empty"])
def rows(request) -> list[tuple]:
    return edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable broadcast joins and shuffle partition coalescing to simulate a large corpus."""
    with session_settings(spark, NO_BROADCASTS | NO_COALESCING):
        yield
