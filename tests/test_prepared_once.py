"""Jobs that use prepared articles several times prepare them once."""

from __future__ import annotations

from datetime import datetime

import pytest

from wenfen.plans import preparation, profiling


@pytest.fixture(scope="module")
def articles(spark, tmp_path_factory) -> str:
    folder, day = str(tmp_path_factory.mktemp("articles")), datetime(2024, 1, 2)
    news = [(i, f"新闻 word{i % 3} word{i % 3} of", 1 + i % 2, "feed", day, day) for i in range(30)]
    spark.createDataFrame(news, "id long, text string, label int, feed string, published_at timestamp, fetched_at timestamp").write.parquet(f"{folder}/news_train.parquet")
    spark.createDataFrame([("新闻", 3)], "word string, freq int").write.parquet(f"{folder}/seg_dict.parquet")
    spark.createDataFrame([("list_a", 1, "of")], "list_name string, line_no int, line string").write.parquet(f"{folder}/stop_lists.parquet")
    return folder


@pytest.mark.parametrize("job", [preparation.tfidf_vectors, profiling.top_terms_by_class, profiling.stopword_coverage])
def test_result_reads_prepared_articles(spark, articles, job):
    result = job(spark, articles)
    assert result.count() > 0
    assert "prepare_tokens" not in result._jdf.queryExecution().toString()
