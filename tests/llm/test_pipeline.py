"""Test that each pipeline stage's changes propagate downstream. The documents and email address are synthetic."""

import threading
from collections import Counter
from contextlib import contextmanager

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillcast.sources.tables import save_table


@contextmanager
def losing_shuffle_output(spark, every_seconds: float):
    """Simulate executor loss by periodically unregistering the only executor's shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: prose(n, 150 + 10 * n) for n in range(100, 160)}
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, text, None, "abc"[n % 3]) for n, text in clean_texts.items()),
    ]
    rows += [
        (200, clean_texts[159]),
        (201, clean_texts[159] + " more"),
        (202, "spam " * 99),
        (203, f"{prose(1, 90)} a@b.example"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[20]])).withColumn(
        "n_chars", F.length("text")
    )
    expected_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = save_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        stage_outputs.append(docs.collect())

    filtered, deduplicated, redacted, mixed, packed = stage_outputs
    assert {row.doc_id for row in filtered} == {*clean_texts, 200, 201, 203}
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 203]
    assert {row.doc_id: row.text for row in redacted} == clean_texts | {
        203: f"{prose(1, 90)} [EMAIL]"
    }
    assert all(row.n_chars == len(row.text) for row in redacted)
    n_words = [sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)]
    assert set(mixed) <= set(redacted) and abs(n_words[1] / n_words[0] - 1.5) < 0.01
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sequences_are_unchanged_after_shuffle_output_loss(spark, folders):
    expected = corpus_pipeline.run(spark, folders["small"]).collect()
    with losing_shuffle_output(spark, every_seconds=2):
        actual = corpus_pipeline.run(spark, folders["small"]).collect()
    assert expected
    assert_same_rows(actual, expected)
