"""Column groups and explicit schemas. Input schemas are never inferred."""

RECORD_KEY = ("source", "source_ref")
EVENT_KEY = ("isin", "caev", "ex_date")

# Fields reported in a source record, and fields a golden record inherits from the surviving record.
RECORD_FIELDS = (
    "isin",
    "event_code",
    "ex_date",
    "record_date",
    "pay_date",
    "gross_rate",
    "currency",
)
EVENT_FIELDS = ("record_date", "pay_date", "gross_rate", "currency")

# Record versions are ordered by these columns, nulls first. Field values break timestamp ties.
VERSION_ORDER = ("received_ts", *RECORD_FIELDS)

CSV_COLUMNS = ("source_ref", *RECORD_FIELDS, "received_ts")
RECORD_COLUMNS = ("source", *CSV_COLUMNS)
LINEAGE_COLUMNS = ("source_file", "ingest_ts")

LINEAGE_SCHEMA = "source_file string, ingest_ts timestamp"
CSV_LINE_SCHEMA = ", ".join(f"{column} string" for column in CSV_COLUMNS)
BRONZE_CSV_SCHEMA = f"{CSV_LINE_SCHEMA}, {LINEAGE_SCHEMA}"
MESSAGE_FILES_SCHEMA = f"{LINEAGE_SCHEMA}, file_text string"
BRONZE_MESSAGES_SCHEMA = (
    "source_file string, message_no int, block string, ingest_ts timestamp"
)
SILVER_SCHEMA = (
    "source string, source_ref string, isin string, event_code string, ex_date date, record_date date, "
    f"pay_date date, gross_rate decimal(18,6), currency string, received_ts timestamp, {LINEAGE_SCHEMA}"
)

LEI_RESPONSES_SCHEMA = "request_id bigint, isin string, fetched_ts timestamp, http_status int, response_body string"
INSTRUMENT_SNAPSHOTS_SCHEMA = "isin string, instrument_name string, currency string, instrument_type string, snapshot_date date"

EXTRACTED_TERMS_SCHEMA = (
    "struct<isin: string, issuer: string, sspa_code: string, currency: string, coupon_pct_pa: string, "
    "strike_pct: string, barrier_pct: string, initial_fixing_date: string, final_fixing_date: string, "
    "redemption_date: string>"
)
TERM_SHEET_FILES_SCHEMA = "file_path string, ingest_ts timestamp, file_bytes binary"
TERM_SHEET_PARSES_SCHEMA = "file_path string, ingest_ts timestamp, response_json string"
TERM_EXTRACTIONS_SCHEMA = f"file_path string, terms {EXTRACTED_TERMS_SCHEMA}"
TERM_LABELS_SCHEMA = (
    "file_path string, keyed_ts timestamp, isin string, issuer string, sspa_code string, currency string, "
    "coupon_pct double, strike_pct double, barrier_pct double, initial_fixing date, final_fixing date, "
    "redemption date"
)
