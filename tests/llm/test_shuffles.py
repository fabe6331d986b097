"""Tests for shuffle file cleanup after materialization and for recovery from shuffle output lost before then."""

import time
from pathlib import Path
from random import Random

import pytest

from gridledger.llm.batches import eager_shuffle_cleanup
from gridledger.llm.language_model import score_documents, train_ngram_model
from gridledger.runtime.scratch import materialize
from tests.llm.support import make_corpus_df, generate_words
from tests.support import override_settings

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_statuses(spark) -> dict:
    """Return the MapOutputTracker's shuffle statuses (map output locations), keyed by shuffle ID."""
    entries = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().iterator()
    statuses = {}
    while entries.hasNext():
        entry = entries.next()
        statuses[entry._1()] = entry._2()
    return statuses


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def test_shuffle_files_are_deleted_after_materialization(spark):
    existing_files = list_shuffle_files(spark)
    deadline = time.monotonic() + 30
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(100).repartition(4, "id"))
    while list_shuffle_files(spark) - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    repartitioned_df = materialized_df.repartition(2, "id")
    assert len(repartitioned_df.collect()) == 100
    assert list_shuffle_files(spark) - existing_files


def test_cleanup_setting_is_restored_on_failure(spark):
    with pytest.raises(ZeroDivisionError), eager_shuffle_cleanup(spark):
        raise ZeroDivisionError
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_scores_are_unchanged_when_lost_map_outputs_are_recomputed(spark, tmp_path):
    rng = Random(4)
    docs_df = make_corpus_df(
        spark, [(doc_id, " ".join(generate_words(rng, 400))) for doc_id in range(300)]
    )
    model = train_ngram_model(docs_df, str(tmp_path / "model"), tokens_per_shard=10_000)
    existing_statuses = get_shuffle_statuses(spark)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scores_df = score_documents(docs_df.repartition(4, "doc_id"), model)
        expected = sorted(scores_df.collect())

    # Simulate executor loss by removing some of each shuffle's map outputs and keeping the rest.
    new_statuses = [
        status
        for shuffle_id, status in get_shuffle_statuses(spark).items()
        if shuffle_id not in existing_statuses
    ]
    for status in new_statuses:
        for map_index in range(0, status.numAvailableMapOutputs(), 2):
            status.removeMapOutput(
                map_index, spark._jsc.sc().env().blockManager().shuffleServerId()
            )
    assert len(new_statuses) == 3 and all(
        status.findMissingPartitions().nonEmpty() for status in new_statuses
    )
    assert sorted(scores_df.collect()) == expected
    assert all(status.findMissingPartitions().isEmpty() for status in new_statuses)
