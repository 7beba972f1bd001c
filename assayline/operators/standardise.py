"""Convert source formats to the standard record schema. Every step is stateless, so it also works on streams."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, CsvFeed, EventFamily, Feed, MessageFeed
from assayline.functions.parsing import (
    digits_to_rate,
    parse_date,
    parse_timestamp,
    parse_rate,
)
from assayline.functions.text import has_content, replace_literal
from assayline.schemas import LINEAGE_COLUMNS

# MT564 fields to extract: the tag, and the regex for the value that must directly follow it.
MESSAGE_FIELDS = {
    "source_ref": (":20C::CORP//", r"\S+"),
    "official_ref": (":20C::COAF//", r"\S+"),
    "function": (":23G:", r"\S*"),
    "event_code": (":22F::CAEV//", r"\S+"),
    "isin": (":35B:ISIN ", r"\S+"),
    "ex_date": (":98A::XDTE//", r"\d{8}"),
    "record_date": (":98A::RDTE//", r"\d{8}"),
    "pay_date": (":98A::PAYD//", r"\d{8}"),
    "currency": (":92F::GRSS//", "[A-Z]{3}"),
    "gross_rate": (":92F::GRSS//[A-Z]{3}", r"[\d,.]+"),
}
MESSAGE_DATE_FORMAT = "yyyyMMdd"
MESSAGE_SEPARATOR = "\n-\n"

_DATES = ("ex_date", "record_date", "pay_date")


def split_messages(files_df: DataFrame) -> DataFrame:
    """Split message files into one numbered row per message, delimited by lines containing only a hyphen."""
    blocks = F.split(replace_literal("file_text", "\r\n", "\n"), MESSAGE_SEPARATOR)
    messages_df = files_df.select(
        *LINEAGE_COLUMNS,
        F.posexplode(F.filter(blocks, has_content)).alias("position", "block"),
    )
    return messages_df.selectExpr(
        "source_file", "position + 1 AS message_no", "block", "ingest_ts"
    )


def message_field(name: str) -> Column:
    """Extract a field's first well-formed value from the message ``block``, or an empty string if there is none."""
    tag, value_pattern = MESSAGE_FIELDS[name]
    return F.regexp_extract("block", f"{tag}({value_pattern})", 1)


def parse_messages(
    messages_df: DataFrame, feed: MessageFeed, *extra_cols: Column
) -> DataFrame:
    """Parse MT564 messages into records. Messages have no timestamp, so ``received_ts`` is the ingestion time."""
    return messages_df.select(
        F.lit(feed.source).alias("source"),
        message_field("source_ref").alias("source_ref"),
        F.upper(message_field("isin")).alias("isin"),
        message_field("event_code").alias("event_code"),
        *(
            parse_date(message_field(name), MESSAGE_DATE_FORMAT).alias(name)
            for name in _DATES
        ),
        digits_to_rate(message_field("gross_rate")).alias("gross_rate"),
        message_field("currency").alias("currency"),
        F.col("ingest_ts").alias("received_ts"),
        *LINEAGE_COLUMNS,
        *extra_cols,
    )


def normalise_lines(lines_df: DataFrame, feed: CsvFeed) -> DataFrame:
    """Clean and cast raw CSV values. Unparseable values become null here and fail validation later."""
    return lines_df.select(
        F.lit(feed.source).alias("source"),
        F.trim("source_ref").alias("source_ref"),
        F.upper(F.trim("isin")).alias("isin"),
        F.trim("event_code").alias("event_code"),
        *(parse_date(name, feed.date_format).alias(name) for name in _DATES),
        parse_rate("gross_rate").alias("gross_rate"),
        F.upper(F.trim("currency")).alias("currency"),
        parse_timestamp("received_ts").alias("received_ts"),
        *LINEAGE_COLUMNS,
    )


def to_bronze(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return one unparsed row per message or CSV line in a feed's deliveries."""
    return split_messages(raw_df) if isinstance(feed, MessageFeed) else raw_df


def to_silver(
    bronze_by_feed: Mapping[Feed, DataFrame], family: EventFamily = CASH_EVENTS
) -> DataFrame:
    """Standardise and union the bronze rows of all feeds, keeping duplicates and invalid records."""
    family_cols = [
        F.nullif(
            F.regexp_extract("block", rf"{re.escape(tag)}(\S+)", 1), F.lit("")
        ).alias(name)
        for name, tag in family.own_fields.items()
    ]
    null_cols = {name: F.lit(None).cast("string") for name in family.own_fields}

    def standardise(feed: Feed, df: DataFrame) -> DataFrame:
        if isinstance(feed, MessageFeed):
            return parse_messages(df, feed, *family_cols)
        return normalise_lines(df, feed).withColumns(null_cols)

    return reduce(
        DataFrame.unionByName,
        (standardise(feed, df) for feed, df in bronze_by_feed.items()),
    )
