import pytest
from pyspark.sql import functions as F

from flightbook.llm.batches import CHUNK_BYTES, configure_arrow_batch_size

TEXT_BYTES = CHUNK_BYTES // 4


@pytest.mark.parametrize("chosen, rows", [(None, 8), (3 * TEXT_BYTES, 3)])
def test_uses_small_arrow_batches_unless_size_is_configured(spark, chosen, rows):
    def count_rows(batches):
        for batch in batches:
            yield batch.from_pydict({"rows": [len(batch)]})

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    configure_arrow_batch_size(session)
    df = session.range(0, 24, 1, 1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "a")
    )
    batch_sizes = [row.rows for row in df.mapInArrow(count_rows, "rows long").collect()]
    assert sum(batch_sizes) == 24 and max(batch_sizes) in (rows, rows + 1)
