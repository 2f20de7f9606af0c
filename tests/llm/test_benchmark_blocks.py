"""Benchmarks of any size give one and the same result per row."""

from collections import Counter

import pytest

from stormline.llm import decontamination


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 20])
def test_rows_without_own_id_and_items_without_id(spark, block_bytes):
    rows = [(1, "one red fox"), (1, "two blue birds sing"), (None, "red fox"), (None, "nothing"), (None, None), (2, "red fox"), (2, "red fox")]
    items = [(7, "red fox"), (None, "blue birds"), (8, "not in any of the texts")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    want = [(1, 3, 2, 1), (1, 4, 2, 0), (None, 2, 2, 1), (None, 1, 0, 0), (None, 0, 0, 0), (2, 2, 2, 1), (2, 2, 2, 1)]
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"]) for r in found.collect()) == Counter(want)
