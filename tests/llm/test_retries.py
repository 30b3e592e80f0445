"""Tests that results are unchanged when every task fails once midway and is retried."""

import pytest
from pyspark import TaskContext

from tests.llm.corpus import documents, generate_text
from trackpulse.llm import language_model, mapped, ngrams, packing, queries, repeats


@pytest.mark.parametrize(
    "query",
    [queries.score_perplexity, queries.remove_repeated_text, queries.pack_documents],
)
def test_task_retries_do_not_drop_or_duplicate_data(
    spark, tmp_path, monkeypatch, query
):
    texts = [generate_text(seed % 30, 80, line_words=9) for seed in range(40)]
    documents(spark, texts).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted(query(spark, str(tmp_path)).collect())
    original_regrouped = ngrams.regrouped
    original_save_arrays = mapped.save_arrays

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    def regroup_then_fail(*args):
        yield from original_regrouped(*args)
        fail_on_first_attempt()

    def save_then_fail(*args):
        original_save_arrays(*args)
        fail_on_first_attempt()

    for module in (language_model, ngrams, packing, repeats):
        monkeypatch.setattr(module, "regrouped", regroup_then_fail)
    monkeypatch.setattr(mapped, "save_arrays", save_then_fail)
    assert sorted(query(spark, str(tmp_path)).collect()) == expected
