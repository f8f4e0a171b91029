"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from bookloom.llm.corpus import ARROW_MAX_BATCH_BYTES_CONF, limit_arrow_batches


@pytest.fixture
def unlimited(spark):
    spark.conf.unset(ARROW_MAX_BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(ARROW_MAX_BATCH_BYTES_CONF)


def collect_batch_sizes(spark):
    """Return the row count of each Arrow batch when a single task processes 100 texts of 1,000 bytes each."""

    def count_rows(batches):
        return (pa.record_batch({"n": [batch.num_rows]}) for batch in batches)

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "rpad(string(id), 1000, 'x') AS text"
    )
    return [row.n for row in texts_df.mapInArrow(count_rows, "n bigint").collect()]


def test_limit_caps_batch_size_without_dropping_rows(unlimited):
    assert collect_batch_sizes(unlimited) == [100]
    limit_arrow_batches(unlimited, 10_000)
    batch_sizes = collect_batch_sizes(unlimited)
    assert sum(batch_sizes) == 100 and max(batch_sizes) <= 11


def test_existing_session_limit_is_not_overridden(unlimited):
    unlimited.conf.set(ARROW_MAX_BATCH_BYTES_CONF, "1mb")
    limit_arrow_batches(unlimited, 10_000)
    assert collect_batch_sizes(unlimited) == [100]
