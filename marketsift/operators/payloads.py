"""Parsing and validation of raw vendor responses. An invalid response affects only its own key."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from marketsift.functions import literal_array
from marketsift.functions.dates import parse_date
from marketsift.functions.json_bodies import (
    is_empty_payload,
    is_json,
    is_object_array,
    parse_records,
)
from marketsift.functions.numeric import is_true, parse_double, parse_long
from marketsift.operators.ranking import latest_per_key
from marketsift.operators.skew import with_lookup_join_hint
from marketsift.sources.schemas import PRICE_FIELDS
from marketsift.sources.scratch import materialize

# Ordering columns used to select the latest response to a request.
RESPONSE_ORDER = ("fetched_at", "response_id")
NEWS_RESPONSE_ORDER = ("succeeded", *RESPONSE_ORDER)
PRICE_REQUEST_KEY = ("symbol", "ingestion_date")

# Vendor JSON keys: array wrapper keys and record keys. Dicts map column names to vendor keys.
_BARS_KEY = "historical"
_ARTICLES_KEY = "items"
_MEMBER_KEYS = {
    "symbol": "symbol",
    "name": "name",
    "sector": "sector",
    "subsector": "subSector",
}
_EXTRA_MEMBER_KEYS = {"headquarter": "headQuarter", "founded": "founded"}
_REQUIRED_BAR_KEYS = ["date", "open", "high", "low", "close", "volume"]
_ADJUSTED_CLOSE_KEYS = ["adj_close", "adjClose", "close"]
_ARTICLE_KEYS = {
    "title": "title",
    "text": "text",
    "url": "url",
    "publisheddate": "publishedDate",
    "published_at": "published_at",
    "site": "site",
    "source": "source",
}


def validate_member_pages(responses: DataFrame) -> DataFrame:
    """Return the latest ``usable`` response per day and page, falling back to the latest overall.

    A response is usable if the call succeeded and the payload is a non-empty array of objects.
    """
    parsed = responses.withColumn("members", parse_records(col("payload")))
    is_usable = (
        isnull("error") & is_object_array(col("members")) & is_true(size("members") > 0)
    )
    validated = parsed.withColumn("usable", is_usable).drop("members")
    return latest_per_key(
        validated, ["ingestion_date", "page_no"], ["usable", *RESPONSE_ORDER]
    )


def parse_members(pages: DataFrame) -> DataFrame:
    """Parse usable pages into one snapshot row per member; unknown keys go to ``extra_fields``."""
    member = col("member")
    extra_fields = map_filter(member, lambda key, _: ~key.isin(*_MEMBER_KEYS.values()))
    return (
        pages.where("usable")
        .select(
            "ingestion_date", explode(parse_records(col("payload"))).alias("member")
        )
        .select(
            *(member[key].alias(name) for name, key in _MEMBER_KEYS.items()),
            extra_fields.alias("extra_fields"),
            "ingestion_date",
        )
    )


def fold_extra_fields(snapshots: DataFrame) -> DataFrame:
    """Convert universe snapshots with a column per vendor field to the ``parse_members`` schema."""
    known_cols = (*_MEMBER_KEYS, "ingestion_date")
    extra_cols = [name for name in snapshots.columns if name.lower() not in known_cols]
    keys = literal_array(
        (_EXTRA_MEMBER_KEYS.get(name, name) for name in extra_cols), "string"
    )
    values = array(*(col(name).cast("string") for name in extra_cols)).cast(
        "array<string>"
    )
    return snapshots.select(
        *(col(name).cast("string").alias(name) for name in _MEMBER_KEYS),
        map_from_arrays(keys, values).alias("extra_fields"),
        col("ingestion_date").cast("date"),
    )


def flatten_extra_fields(snapshots: DataFrame) -> DataFrame:
    """Extract the known ``extra_fields`` entries into columns, with null for missing fields."""
    extra_cols = (
        col("extra_fields")[key].alias(name) for name, key in _EXTRA_MEMBER_KEYS.items()
    )
    return snapshots.select(*_MEMBER_KEYS, *extra_cols, "ingestion_date")


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate redelivered calls, recording the number of deliveries in ``n_copies``."""
    return calls.groupBy(calls.columns).agg(count("*").alias("n_copies"))


def get_latest_price_calls(responses: DataFrame, members: DataFrame) -> DataFrame:
    """Return the latest call per member and day, with ``n_copies``, without reading payloads."""
    calls = deduplicate_calls(responses.select(*PRICE_REQUEST_KEY, *RESPONSE_ORDER))
    return latest_per_key(calls, PRICE_REQUEST_KEY, RESPONSE_ORDER).join(
        members, "symbol", "left_semi"
    )


def get_responses_for_calls(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one full response for each of the materialized ``calls``.

    The payload is by far the widest column. Payloads are selected by ID and never sorted, so
    retries and non-members cost only a scan.
    """
    is_duplicated = col("n_copies") > 1
    n_calls, n_duplicated = calls.agg(count("*"), count_if(is_duplicated)).first()
    call_lookup = with_lookup_join_hint(
        calls.select("response_id", "n_copies"), n_calls
    )
    matched = responses.join(call_lookup, "response_id")
    if n_duplicated:
        matched = matched.where(~is_duplicated).union(
            matched.where(is_duplicated).distinct()
        )
    return matched.select(responses.columns)


def expected_price_responses(
    responses: DataFrame, members: DataFrame, days: list[dt.date]
) -> DataFrame:
    """Return the latest response for every member and day, with nulls if none was received."""
    requests = members.select(
        "symbol", explode(literal_array(days, "date")).alias("ingestion_date")
    )
    calls = materialize(get_latest_price_calls(responses, members))
    unmatched = requests.join(calls, list(PRICE_REQUEST_KEY), "left_anti")
    return get_responses_for_calls(responses, calls).unionByName(
        unmatched, allowMissingColumns=True
    )


def _parse_bar(bar: Column) -> Column:
    """Parse a raw bar into a typed struct. Requires the response's ``keys`` column."""
    adj_close_key = coalesce(
        *(when(array_contains("keys", key), key) for key in _ADJUSTED_CLOSE_KEYS)
    )
    source_keys = {name: name for name in PRICE_FIELDS} | {"adj_close": adj_close_key}
    return struct(
        parse_date(bar["date"]).alias("date"),
        *(parse_double(bar[key]).alias(name) for name, key in source_keys.items()),
        parse_long(bar["volume"]).alias("volume"),
    )


def _has_bad_date(bar: Column) -> Column:
    return bar["date"].isNotNull() & parse_date(bar["date"]).isNull()


def validate_price_responses(responses: DataFrame) -> DataFrame:
    """Validate each response, returning either its typed ``bars`` or a rejection ``reason``.

    A key counts as present if any bar has it. The source of ``adj_close`` is chosen once per
    response, so adjusted and raw closes never mix. Only rejected rows keep their raw ``payload``.
    """
    payload = col("payload")
    raw_bars = col("raw_bars")
    missing_keys = array_except(lit(_REQUIRED_BAR_KEYS), "keys")
    parse_failure_reason = (
        when(~is_json(payload), "bad_json")
        .when(is_empty_payload(payload, _BARS_KEY), "no_bars")
        .otherwise("bad_shape")
    )
    rejection_reason = (
        when(isnull("response_id"), "no_response")
        .when(isnotnull("error"), "fetch_error")
        .when(raw_bars.isNull(), parse_failure_reason)
        .when(size(raw_bars) == 0, "no_bars")
        .when(~is_object_array(raw_bars), "bad_shape")
        .when(size(missing_keys) > 0, "missing_columns")
        .when(exists(raw_bars, _has_bad_date), "bad_date")
    )
    return (
        responses.withColumn("raw_bars", parse_records(payload, _BARS_KEY))
        .withColumn("keys", array_distinct(flatten(transform(raw_bars, map_keys))))
        .withColumn("reason", rejection_reason)
        .select(
            *PRICE_REQUEST_KEY,
            *RESPONSE_ORDER,
            "error",
            "reason",
            when(
                col("reason") == "missing_columns", array_join(missing_keys, ",")
            ).alias("missing_keys"),
            when(isnotnull("reason"), payload).alias("payload"),
            when(isnull("reason"), transform(raw_bars, _parse_bar)).alias("bars"),
        )
    )


def extract_accepted_bars(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode accepted bars into typed snapshot rows, using the symbol from the request."""
    return validated.select(
        "symbol", inline("bars"), "ingestion_date", *passthrough_cols
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation and should be quarantined."""
    return validated.where(isnotnull("reason")).drop("bars")


def get_latest_news_responses(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest successful response, else its latest one with a null payload."""
    succeeded = isnull("error")
    candidates = responses.select(
        "symbol",
        succeeded.alias("succeeded"),
        *RESPONSE_ORDER,
        when(succeeded, col("payload")).alias("payload"),
    )
    return latest_per_key(candidates, ["symbol"], NEWS_RESPONSE_ORDER)


def decode_articles(
    responses: DataFrame, limit: int | None, *passthrough_cols: str
) -> DataFrame:
    """Decode articles from the first ``limit`` elements of each payload, or from all if None.

    Each row includes its array index ``pos`` and its response's symbol and ``passthrough_cols``.
    """
    elements = parse_records(col("payload"), _ARTICLES_KEY)
    if limit is not None:
        elements = F.slice(elements, 1, limit)
    return (
        responses.select(
            "symbol", *passthrough_cols, posexplode(elements).alias("pos", "article")
        )
        .where(isnotnull("article"))
        .select(
            "symbol",
            "pos",
            *(col("article")[key].alias(name) for name, key in _ARTICLE_KEYS.items()),
            *passthrough_cols,
        )
    )


def decode_current_articles(responses: DataFrame, limit: int) -> DataFrame:
    """Decode each symbol's current news response into at most ``limit`` articles."""
    return decode_articles(get_latest_news_responses(responses), limit)
