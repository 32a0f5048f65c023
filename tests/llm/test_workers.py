"""Tests for the size of the text batches and chunks passed to workers."""

import pyarrow as pa
import pytest

from spendmill.llm.workers import CHUNK_BYTES, map_batches, iter_text_chunks
from tests.support import session_settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    ("settings", "chunks"), [({}, 4), ({BATCH_BYTES_SETTING: str(CHUNK_BYTES)}, 1)]
)
def test_batch_size_uses_small_default_unless_configured(spark, settings, chunks):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    with session_settings(spark, settings):
        max_size = max(
            size
            for (size,) in map_batches(texts_df, get_batch_sizes, "size long").collect()
        )
    assert max_size == pytest.approx(chunks * CHUNK_BYTES, rel=0.05)


def test_chunking_preserves_order_and_never_splits_a_text():
    texts = ["", "a" * (3 * CHUNK_BYTES), "b", "c" * CHUNK_BYTES, ""]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})]))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
