"""Explicit table schemas. Jobs do not rely on schema inference."""

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")

_BAR_VALUES_DDL = "open double, high double, low double, close double, adj_close double, volume bigint"
_BAR_DDL = f"date date, {_BAR_VALUES_DDL}"
_MEMBER_DDL = "symbol string, name string, sector string, subsector string"
_API_CALL_DDL = (
    "payload string, error string, fetched_at timestamp, ingestion_date date"
)
_ARTICLE_DDL = """
    article_id bigint, symbol string, pos int, title string, text string, url string,
    publisheddate string, published_at string, site string, source string, fetched_at timestamp
"""

BRONZE_PRICES = f"symbol string, {_BAR_DDL}, ingestion_date date"
BRONZE_UNIVERSE = f"{_MEMBER_DDL}, extra_fields map<string,string>, ingestion_date date"
BRONZE_NEWS = f"{_ARTICLE_DDL}, response_id bigint, batch_no int"

SILVER_PRICES = f"symbol string, {_BAR_DDL}"
SILVER_UNIVERSE = "symbol string, company_name string, sector string, sub_sector string, is_active boolean"
SILVER_NEWS = """
    article_id bigint, symbol string, url string, title string, site string, sentiment int,
    published_ts timestamp, first_fetched_at timestamp, news_date date, n_versions bigint
"""
STORIES = """
    symbol string, story_key string, title string, site string, sentiment int,
    published_ts timestamp, first_fetched_at timestamp, news_date date, n_versions bigint,
    n_new_versions bigint, fetched_at timestamp, response_id bigint, article_id bigint, pos int,
    batch_no int
"""
STORY_SKETCHES = "sector string, fetch_date date, sketch binary"
MERGED_PRICES = f"{BRONZE_PRICES}, change_kind string"
BAR_VERSIONS = f"""
    symbol string, date date, version_no int, {_BAR_VALUES_DDL},
    known_from date, known_until date, n_snapshots int
"""
UNIVERSE_HISTORY = """
    symbol string, valid_from date, valid_to date, company_name string, sector string,
    sub_sector string, opened_by string, closed_by string
"""
SIGNALS = """
    symbol string, run_date date, ret_1d double, z_ret_1d double, rvol_60 double,
    is_52w_high boolean, is_52w_low boolean, above_200_prev boolean, above_200_curr boolean,
    flag_200d_cross_up boolean, flag_200d_cross_down boolean, flag_large_move boolean,
    flag_high_rvol boolean, flag_52w_high boolean, flag_52w_low boolean,
    event_flag_count int, interestingness_score double, passed boolean
"""
SCREENS = """
    run_date date, symbol string, signal_rank int, ret_1d double, z_ret_1d double, rvol_60 double,
    event_flag_count int, interestingness_score double
"""
REPORTS = """
    run_date date, symbol string, signal_rank int, n_articles int, summary string,
    file_name string, bundle string
"""

LEDGER = """
    symbol string, first_date date, periods array<string>, version string, ingestion_date date
"""

REJECTED_PAGES = f"page_no bigint, response_id bigint, {_API_CALL_DDL}"
REJECTED_PRICES = f"symbol string, response_id bigint, reason string, missing_keys string, {_API_CALL_DDL}"

# Input table schemas, keyed by table name.
INPUT_TABLES = {
    "member_payloads": f"response_id bigint, page_no bigint, {_API_CALL_DDL}",
    "price_payloads": f"response_id bigint, symbol string, {_API_CALL_DDL}",
    "news_payloads": f"response_id bigint, symbol string, {_API_CALL_DDL}",
    "bronze_prices": BRONZE_PRICES,
    "bronze_universe": f"{_MEMBER_DDL}, headquarter string, founded string, ingestion_date date",
    "news_articles": _ARTICLE_DDL,
    "article_labels": "article_id bigint, tone string",
    "article_themes": "article_id bigint, editor_theme string",
    "earnings_reports": """
        report_id bigint, symbol string, period_end date, announced_at timestamp,
        eps_actual double, eps_estimate double, ingestion_date date
    """,
    "screen_requests": """
        request_id bigint, requested_at timestamp, run_date string, min_score double, symbol string
    """,
}
