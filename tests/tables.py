"""Write small hand-made tables in the layout the jobs read (one parquet folder per table)."""

import os
import tempfile

SCHEMAS = {
    "play_lines": "line_id bigint, play_id bigint, line_no bigint, speaker string, text string",
    "word_requests": "request_id bigint, asked_at timestamp, query string, threshold int",
    "peer_adjacency": "line_id bigint, line string",
    "spam_train": "line_id bigint, collection string, line string",
    "spam_test": "line_id bigint, line string",
    "model_lines": "part_file string, line string",
}


def data_dir(spark, **tables):
    """A fresh folder holding ``<name>.parquet`` for each given table of rows."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def corpus_rows(texts):
    return [(i + 1, 1, i + 1, "X", t) for i, t in enumerate(texts)]
