"""Schemas of the input tables. Additional input columns are passed through."""

from collections.abc import Sequence


def _build_ddl(columns: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in columns)


LEDGER_SCHEMA = "entity string, customer string, invoice string, txn_type string, outstanding decimal(14,2)"
INVOICE_LINES_SCHEMA = """
    account_entity string, source_entity string, customer string, invoice string, txn_type string,
    sales_order string, product string, price decimal(14,2), tax decimal(14,2), amount_due decimal(14,2)
"""
SERVICE_RATES_SCHEMA = "sales_order string, support_rate double, advisory_rate double"
LOOKUP_LISTS_SCHEMA = "list_name string, term string, detail string, as_of date, fund bigint, account bigint"
HOLDINGS_SCHEMA = """
    fund bigint, account bigint, price_date date, fund_type string, holder_code int, name1 string,
    shares double
"""

LISTING_PREDICTORS = """
    beds bedrooms bathrooms guests square_feet minimum_nights review_count reviews_per_month review_score
    building_age transit_km latitude longitude
""".split()
LISTINGS_SCHEMA = f"""
    listing_id bigint, host_id bigint, is_superhost string, verifications string, zipcode string,
    neighbourhood string, description string, price string, {_build_ddl(LISTING_PREDICTORS, "double")}
"""
LISTING_DAYS_SCHEMA = (
    "listing_id bigint, stay_date date, available string, price string"
)

BANK_CATEGORICAL_COLUMNS = ["county", "state_code", "age_band", "mutual"]
BANK_MEASURE_COLUMNS = """
    asset liability deposits core_deposits loans loss_reserve goodwill intangibles premises surplus
    tier1_capital money_market employees offices
    efficiency return_on_equity operating_margin loan_ratio interest_margin charge_off_rate asset_growth
    past_due_rate fee_share liquidity
    county_gdp_growth labor_force_change unemployment income_change population_growth education_growth
    home_price_change vacancy_rate
""".split()
FILINGS_SCHEMA = f"""
    filing_id bigint, cert bigint, report_date string, group_code int, {_build_ddl(BANK_CATEGORICAL_COLUMNS, "string")},
    net_asset double, value_change double, {_build_ddl(BANK_MEASURE_COLUMNS, "double")}
"""

SALES_AMOUNT_COLUMNS = [
    "ordered",
    "shipped",
    "refunded",
    "ordered_units",
    "shipped_units",
]
DAILY_SALES_SCHEMA = f"record_day date, manufacturer string, product_group string, {_build_ddl(SALES_AMOUNT_COLUMNS, 'string')}"

# Number of options per multi-select question, and number of levels per demographic code.
ANSWER_OPTION_COUNTS = {"services": 5, "interests": 10, "channels": 3}
ANSWER_CODE_COUNTS = {
    "age_code": 6,
    "gender_code": 3,
    "education_code": 6,
    "income_code": 7,
}
RATED_QUESTIONS, RATED_PRODUCTS = 4, 7
RATING_COLUMNS = [
    f"q{q + 1}_p{p + 1}" for q in range(RATED_QUESTIONS) for p in range(RATED_PRODUCTS)
]
ANSWERS_SCHEMA = f"""
    response_id bigint, survey_id bigint, {_build_ddl(list(ANSWER_OPTION_COUNTS), "string")},
    {_build_ddl([*ANSWER_CODE_COUNTS, *RATING_COLUMNS], "int")}
"""

REVIEWS_SCHEMA = """
    review_id bigint, category string, reviewer string, product string, review_date date, rating double,
    review_text string
"""
UPLOADS_SCHEMA = "file_id bigint, area string, file_path string, modified timestamp, n_bytes bigint, payload binary"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
QUESTIONS_SCHEMA = "item_id bigint, text string"

TABLE_SCHEMAS = {
    "ar_ledger": f"{LEDGER_SCHEMA}, reporting_entity string, aging_bucket string",
    "ar_lines": INVOICE_LINES_SCHEMA,
    "service_rates": SERVICE_RATES_SCHEMA,
    "lookup_lists": LOOKUP_LISTS_SCHEMA,
    "holdings": HOLDINGS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "listing_days": LISTING_DAYS_SCHEMA,
    "bank_quarters": FILINGS_SCHEMA,
    "daily_sales": DAILY_SALES_SCHEMA,
    "survey_answers": ANSWERS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "stored_files": UPLOADS_SCHEMA,
    "conversations": TURNS_SCHEMA,
    "benchmark": QUESTIONS_SCHEMA,
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "events": "user_id bigint, ts timestamp_ntz, event_type string",
    "pages": "page_id bigint, url string, html string",
}
