"""Configuration for the corporate-action pipeline: feed definitions and mastering rules per event family."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from assayline import schemas
from assayline.functions.identifiers import valid_currency_sql, valid_isin_sql

# The alert fires when the percentage of records passing all validation rules falls below this threshold.
STP_THRESHOLD = 80

# A published event is replaced only when one of these columns changes.
WATCHED_COLUMNS = ("gross_rate", "pay_date", "lei")


@dataclass(frozen=True)
class Feed:
    """A source of corporate actions, and the archive table that holds its past deliveries."""

    source: str
    archive_table: str

    @property
    def folder(self) -> str:
        return self.source.lower()

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.folder}"


@dataclass(frozen=True)
class MessageFeed(Feed):
    """A source that delivers files of MT564 messages."""

    bronze_schema = schemas.BRONZE_MESSAGES_SCHEMA


@dataclass(frozen=True)
class CsvFeed(Feed):
    """A source that delivers CSV files with a header row."""

    separator: str
    date_format: str

    bronze_schema = schemas.BRONZE_CSV_SCHEMA


# The three sources and their file formats.
DEPOSITARY = MessageFeed("DEPOSITARY", "depositary_files")
ISSUER = CsvFeed("ISSUER", "issuer_feed", separator=";", date_format="dd/MM/yyyy")
EXCHANGE = CsvFeed("EXCHANGE", "exchange_feed", separator=",", date_format="yyyyMMdd")
FEEDS = (DEPOSITARY, ISSUER, EXCHANGE)
SOURCES = tuple(feed.source for feed in FEEDS)

# Validation rules in reporting order, mapping each reason code to its SQL failure condition.
RECORD_RULES = {
    "ISIN_INVALID": f"NOT {valid_isin_sql('isin')}",
    "UNMAPPED_EVENT": "caev IS NULL",
    "DATE_MISSING": "ex_date IS NULL OR record_date IS NULL OR pay_date IS NULL",
    "DATE_ORDER": "record_date < ex_date OR pay_date < record_date",
    "EX_DATE_WEEKEND": "weekday(ex_date) >= 5",
    "RATE_INVALID": "caev IS NOT NULL AND (gross_rate > 0) IS NOT TRUE",
    "CCY_INVALID": f"NOT {valid_currency_sql('currency')}",
}


@dataclass(frozen=True)
class EventFamily:
    """Mastering configuration for a group of event types. All families share the same mastering job.

    Attributes:
        event_codes: Per-source mapping from source event code to standard event type (CAEV).
        priorities: The rank of each source. Lower ranks take precedence, and unranked sources come last.
        rules: Mapping from reason code to SQL failure condition.
        compared: The columns that must match across the valid source records for an event.
        event_key: The columns that identify an event.
        skip_unmapped: Skip records with unmapped codes instead of quarantining them, leaving them to other families.
        keep_unkeyed: Treat each row without a source reference as a distinct record.
        own_fields: Family-specific string fields, each mapped to the tag that precedes it in a message. They are
            null for CSV feeds, can be used in rules, and act as the final tie-breakers between versions.
        golden_fields: The standard fields copied from the surviving record to the golden record, in addition to
            ``own_fields``.
    """

    event_codes: Mapping[str, Mapping[str, str]]
    priorities: Mapping[str, int]
    rules: Mapping[str, str]
    compared: Sequence[str] = ("gross_rate",)
    event_key: Sequence[str] = schemas.EVENT_KEY
    skip_unmapped: bool = False
    keep_unkeyed: bool = False
    own_fields: Mapping[str, str] = field(default_factory=dict)
    golden_fields: Sequence[str] = schemas.EVENT_FIELDS

    @property
    def version_order(self) -> list[str]:
        return [*schemas.VERSION_ORDER, *self.own_fields]

    @property
    def silver_schema(self) -> str:
        return ", ".join(
            [schemas.SILVER_SCHEMA, *(f"`{name}` string" for name in self.own_fields)]
        )


# Event code mappings and source priorities for cash dividends and liquidations.
CASH_EVENTS = EventFamily(
    event_codes={
        "DEPOSITARY": {"DVCA": "DVCA", "LIQU": "LIQU"},
        "ISSUER": {"CASH_DIV": "DVCA", "LIQUIDATION": "LIQU"},
        "EXCHANGE": {"10": "DVCA"},
    },
    priorities={"DEPOSITARY": 1, "ISSUER": 2, "EXCHANGE": 3},
    rules=RECORD_RULES,
)

# The issuer is the authoritative source for coupons, which may fall on weekends and are reconciled on pay date.
INTEREST_PAYMENTS = EventFamily(
    event_codes={
        "DEPOSITARY": {"INTR": "INTR"},
        "ISSUER": {"INTEREST": "INTR"},
        "EXCHANGE": {"20": "INTR"},
    },
    priorities={"ISSUER": 1, "DEPOSITARY": 2, "EXCHANGE": 3},
    rules={
        code: rule
        for code, rule in RECORD_RULES.items()
        if code not in ("UNMAPPED_EVENT", "EX_DATE_WEEKEND")
    },
    compared=("pay_date",),
    skip_unmapped=True,
)

# Splits have no rate or currency. Their messages carry a mandatory/voluntary indicator and a confirmation status.
STOCK_SPLITS = EventFamily(
    event_codes={
        "DEPOSITARY": {"SPLF": "SPLF"},
        "ISSUER": {"SPLIT": "SPLF"},
        "EXCHANGE": {"30": "SPLF"},
    },
    priorities=CASH_EVENTS.priorities,
    rules={
        code: RECORD_RULES[code]
        for code in ("ISIN_INVALID", "DATE_MISSING", "DATE_ORDER", "EX_DATE_WEEKEND")
    }
    | {"UNCONFIRMED": "processing_status = 'PREU'"},
    compared=("record_date",),
    skip_unmapped=True,
    own_fields={"participation": ":22F::CAMV//", "processing_status": ":25D::PROC//"},
    golden_fields=("record_date", "pay_date"),
)
