"""Daily pipeline. Each step fully overwrites its output, so a failed run can simply be rerun."""

from pyspark.sql import DataFrame

from marketsift.jobs.ingest import ingest_prices, ingest_universe
from marketsift.jobs.reports import publish_reports
from marketsift.jobs.silver import build_prices, build_universe
from marketsift.jobs.steps import step
from marketsift.market import Market
from marketsift.settings import (
    DEFAULT_PROMPT_TEMPLATE,
    DEFAULTS,
    Settings,
    PromptTemplate,
)
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake


def refresh_lake(inputs: Inputs, lake: Lake, settings: Settings = DEFAULTS) -> None:
    """Ingest the landed members and prices, then rebuild both silver tables.

    The first error raises a ``StepError`` naming the step. Completed steps are not rolled back.
    """
    with step("ingest universe"):
        ingest_universe(inputs, lake)
    with step("ingest prices"):
        ingest_prices(inputs, lake)
    with step("build universe"):
        build_universe(
            lake.bronze_universe.read(), lake, settings.retire_former_members
        )
    with step("build prices"):
        build_prices(lake.bronze_prices.read(), lake)


def refresh_and_report(
    inputs: Inputs,
    lake: Lake,
    settings: Settings = DEFAULTS,
    prompt_template: PromptTemplate = DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """Refresh the lake, publish the day's reports under ``reports`` and return the briefs."""
    refresh_lake(inputs, lake, settings)
    with step("publish reports"):
        market = Market.from_lake(lake, settings)
        return publish_reports(
            market,
            inputs.read("news_payloads"),
            lake.path("reports"),
            wording=prompt_template,
        )
