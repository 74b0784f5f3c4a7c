"""Incrementally load landed news responses into the article archive and the story table.

The cost of a run scales with the new data. Runs are append-only: each adds a numbered batch to the
archive, its response IDs to a ledger and its partial stories to the story table. The ledger and
story table track their last processed batch, so they can recover from the archive after a failure.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from marketsift.jobs.steps import step
from marketsift.operators.payloads import (
    get_responses_for_calls,
    deduplicate_calls,
    decode_articles,
)
from marketsift.operators.stories import merge_stories, story_versions
from marketsift.sources import schemas
from marketsift.sources.inputs import Inputs
from marketsift.sources.journals import Journal
from marketsift.sources.lake import Lake
from marketsift.sources.partitions import Partitioning
from marketsift.sources.scratch import materialize

# Batch number of the initial load, whose articles did not come from landed responses.
_BOOTSTRAP_BATCH_NO = 0


def story_table(lake: Lake) -> Journal:
    """Return the story table, with one row per symbol and story in the lake's archive."""
    return lake.journal("silver/stories", schemas.STORIES, merge_stories)


def _response_ledger(lake: Lake) -> Journal:
    return lake.journal(
        "ledgers/news_responses", "response_id bigint", lambda ids: ids.distinct()
    )


def _batch_partitioning() -> Partitioning:
    return Partitioning("batch_no", col("batch_no"))


def _list_stored_batches(lake: Lake) -> dict[int, str]:
    return {
        int(n): path
        for n, path in _batch_partitioning()
        .folders(lake.spark, lake.articles.path)
        .items()
    }


def _add_batch(articles: DataFrame, batch_no: int, lake: Lake) -> None:
    missing_columns = {
        name: lit(None)
        for name in lake.articles.columns
        if name not in articles.columns
    }
    batch = lake.articles.conform(
        articles.withColumns(missing_columns | {"batch_no": lit(batch_no)})
    )
    _batch_partitioning().overwrite(batch, lake.articles.path, emptied=())


def _sync_from_archive(
    journal: Journal,
    lake: Lake,
    first_batch: int,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Read only the batches the journal has not processed, transform them and append the result."""
    last_batch = int(journal.last_batch() or first_batch - 1)
    if pending_batches := {
        n: path for n, path in _list_stored_batches(lake).items() if n > last_batch
    }:
        reader = lake.spark.read.schema(lake.articles.schema).option(
            "basePath", lake.articles.path
        )
        articles = reader.parquet(*pending_batches.values())
        journal.append(journal.combine(transform(articles)), str(max(pending_batches)))


def bootstrap_archive(inputs: Inputs, lake: Lake) -> None:
    """Initialize the lake's archive and story table from the input articles.

    Run this before the first refresh. An existing archive is left unchanged.
    """
    if not _list_stored_batches(lake):
        _add_batch(inputs.read("news_articles"), _BOOTSTRAP_BATCH_NO, lake)
    _sync_from_archive(story_table(lake), lake, _BOOTSTRAP_BATCH_NO, story_versions)


def refresh_news(inputs: Inputs, lake: Lake) -> DataFrame:
    """Archive the articles from all new successful responses and return all stories.

    Failed or malformed responses produce no articles and do not affect other responses.
    """
    with step("archive responses"):
        ledger = _response_ledger(lake)
        successful_responses = inputs.read("news_payloads").where(isnull("error"))
        _sync_from_archive(ledger, lake, _BOOTSTRAP_BATCH_NO + 1, ledger.conform)
        calls = deduplicate_calls(successful_responses.select("response_id"))
        new_calls = materialize(
            calls.join(ledger.entries(), "response_id", "left_anti")
        )
        if not new_calls.isEmpty():
            batch_no = int(ledger.last_batch() or _BOOTSTRAP_BATCH_NO) + 1
            responses = get_responses_for_calls(successful_responses, new_calls)
            _add_batch(
                decode_articles(responses, None, "response_id", "fetched_at"),
                batch_no,
                lake,
            )
            ledger.append(new_calls, str(batch_no))
    with step("merge stories"):
        _sync_from_archive(story_table(lake), lake, _BOOTSTRAP_BATCH_NO, story_versions)
    return story_table(lake).read()
