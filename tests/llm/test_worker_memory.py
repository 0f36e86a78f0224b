"""Worker memory tests. Python workers are reused across operators, so memory retained by one task affects later tasks."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from starloom.llm.tasks import SLICE_BYTES, make_column_udf

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Simulates a worker running one tokenization task on 600,000 synthetic words and prints the retained memory in MB.
WORKER_SCRIPT = """
import re, sys
from pathlib import Path
from unittest.mock import MagicMock, patch
import pyarrow as pa
from starloom.llm.tokens import token_pieces

def held_after(texts):
    for _ in run(iter([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])):
        pass
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) // 1024

docs = MagicMock()
with patch("starloom.llm.tasks._prepare", return_value=None):
    token_pieces(docs, sys.argv[1], 1024, 2)
run = docs.selectExpr().mapInArrow.call_args.args[0]
before = held_after(["first"])
print(held_after([" ".join(f"w{row}x{word}" for word in range(600)) for row in range(1000)]) - before)
"""


def get_max_batch_size(spark):
    def measure_batch_bytes(batch):
        return pa.array([batch.nbytes] * len(batch), pa.int64())

    texts_df = spark.range(4000, numPartitions=1).selectExpr(
        "rpad(id, 5000, 'x') AS text"
    )
    return max(
        size
        for (size,) in texts_df.select(
            make_column_udf(spark, measure_batch_bytes, "long")("text")
        ).collect()
    )


def test_limits_arrow_batch_size_for_long_texts(spark):
    assert get_max_batch_size(spark.newSession()) < 1.1 * SLICE_BYTES


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 3 * SLICE_BYTES)
    assert get_max_batch_size(session) > 2.9 * SLICE_BYTES


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the process's memory from /proc"
)
def test_tokenization_retains_little_worker_memory():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT, tokenizer_path],
        cwd=Path(__file__).parents[2],
    )
    assert int(retained_mb) < 90
