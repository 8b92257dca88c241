"""Column names and types of the input tables."""

from collections.abc import Mapping

ROW_ID = "row_id"
LABEL = "units_sold"
SERIES = ("pharmacy_name", "drug_id")
LINE_KEY = ("file_id", "line_no")

SALES_TYPES = {
    "pharmacy_name": "string",
    "province": "string",
    "drug_id": "string",
    "atc_code": "string",
    "sale_date": "date",
    "units_sold": "bigint",
    "available_stock": "bigint",
    "season": "string",
    "price_per_unit": "double",
    "promotion": "int",
    "effectiveness_rating": "int",
    "population_density": "string",
    "income_level": "string",
    "sale_timestamp": "timestamp_ntz",
    "stock_entry_timestamp": "timestamp_ntz",
    "expiration_date": "timestamp_ntz",
    "disease_outbreak": "double",
    "supply_chain_delay": "string",
    "competitor_count": "int",
    "time_on_market": "int",
    "holiday_week": "int",
    "availability_score": "double",
    "center_type": "string",
}
REQUIRED_COLUMNS = tuple(SALES_TYPES)[: tuple(SALES_TYPES).index("income_level") + 1]
TEXT_COLUMNS = tuple(name for name, dtype in SALES_TYPES.items() if dtype == "string")
NUMERIC_FACTORS = tuple(
    name
    for name, dtype in SALES_TYPES.items()
    if dtype in ("int", "bigint", "double") and name != LABEL
)

# Maps each column to its source name in CSV headers and JSON keys.
SOURCE_NAMES = {
    "pharmacy_name": "Pharmacy_Name",
    "province": "Province",
    "drug_id": "Drug_ID",
    "atc_code": "ATC_Code",
    "sale_date": "Date",
    "target_date": "Date",
    "start_date": "s-Date",
    "end_date": "E-Date",
    "units_sold": "units_sold",
    "available_stock": "available_stock",
    "season": "Season",
    "price_per_unit": "Price_Per_Unit",
    "promotion": "Promotion",
    "effectiveness_rating": "Effectiveness_Rating",
    "population_density": "Population_Density",
    "income_level": "Income_Level",
    "sale_timestamp": "sale_timestamp",
    "stock_entry_timestamp": "stock_entry_timestamp",
    "expiration_date": "expiration_date",
    "disease_outbreak": "Disease_Outbreak",
    "supply_chain_delay": "Supply_Chain_Delay",
    "competitor_count": "Competitor_Count",
    "time_on_market": "Time_On_Market",
    "holiday_week": "Holiday_Week",
    "availability_score": "Availability_Score",
    "center_type": "Center_Type",
}

# Request fields arrive as strings. These groups determine how each one is parsed.
REQUEST_TEXT_FIELDS = (
    "pharmacy_name",
    "province",
    "drug_id",
    "atc_code",
    "season",
    "supply_chain_delay",
)
REQUEST_LEVEL_FIELDS = ("population_density", "income_level")
REQUEST_NUMERIC_FIELDS = (
    "available_stock",
    "price_per_unit",
    "promotion",
    "disease_outbreak",
    "effectiveness_rating",
    "competitor_count",
    "time_on_market",
    "holiday_week",
)
REQUEST_DATE_FIELDS = ("start_date", "end_date")
REQUEST_TIMESTAMP_FIELDS = ("target_date", "expiration_date", "stock_entry_timestamp")
REQUEST_FIELDS = (
    *REQUEST_TEXT_FIELDS,
    *REQUEST_LEVEL_FIELDS,
    *REQUEST_NUMERIC_FIELDS,
    *REQUEST_DATE_FIELDS,
    *REQUEST_TIMESTAMP_FIELDS,
)

REQUEST_TYPES = {
    "request_id": "bigint",
    "batch_id": "bigint",
    "record_index": "int",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(REQUEST_FIELDS, "string"),
}
MARKET_REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "province": "string",
    "population_density": "string",
    "income_level": "string",
    "drug_categories": "array<string>",
}
TABLE_TYPES = {
    "pharmacy_sales": {ROW_ID: "bigint", **SALES_TYPES},
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "range_requests": REQUEST_TYPES,
    "point_requests": REQUEST_TYPES,
    "request_payloads": {
        "payload_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "market_requests": MARKET_REQUEST_TYPES,
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Return a DDL schema string for the given column types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
