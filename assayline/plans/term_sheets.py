"""Term sheet jobs. Text, extracted strings and validated terms are written to separate tables for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayline.operators.documents import (
    select_document_texts,
    extract_parsed_elements,
    read_elements,
    with_text,
)
from assayline.operators.review import (
    build_display_fields,
    explain_checks,
    summarise_routing,
    build_verdicts,
)
from assayline.operators.terms import (
    ACCEPTED,
    TERMS,
    attach_extractions,
    extract_by_label,
    route_terms,
)
from assayline.sources.landing import Landing
from assayline.sources.warehouse import Run, Warehouse

TEXT_TABLE = "term_sheet_texts"
EXTRACTED_TABLE = "term_sheet_extracted"
ROUTED_TABLE = "term_sheet_checked"
STAGE_TABLES = (TEXT_TABLE, EXTRACTED_TABLE, ROUTED_TABLE)

_TERM_STATES = ", ".join(
    f"""struct('{term.name}' AS name, coalesce(extracted.terms.{term.extracted_as} = '', true) AS missing,
               checked.{term.name} IS NULL AS untyped)"""
    for term in TERMS
)

# No validation check uses the issuer or product code, so a missing value in either never causes a failure.
FAILED_STAGES_SQL = f"""
    SELECT file_path, ts_id, text_length,
           filter(states, term -> term.missing).name AS missing_terms,
           filter(states, term -> term.untyped AND NOT term.missing).name AS untyped_terms,
           errors, route,
           CASE WHEN route = '{ACCEPTED}' THEN NULL
                WHEN coalesce(text_length, 0) = 0 THEN 'PARSING'
                WHEN size(array_except(missing_terms, array('issuer', 'sspa_code'))) > 0 THEN 'EXTRACTION'
                WHEN size(untyped_terms) > 0 THEN 'TYPING'
                ELSE 'CHECKS' END AS failed_stage
    FROM (
        SELECT file_path, checked.ts_id, length(ts_text) AS text_length, array({_TERM_STATES}) AS states, errors, route
        FROM {ROUTED_TABLE} AS checked
        LEFT JOIN {EXTRACTED_TABLE} AS extracted USING (file_path)
        LEFT JOIN {TEXT_TABLE} USING (file_path)
    )
"""


def route_files(landing: Landing, run: Run) -> DataFrame:
    """Read the landed HTML and text files, extract terms by label, then validate and route each document."""
    with landing.many_small_files():
        documents = run.store(
            TEXT_TABLE, with_text(read_elements(landing.read_documents()))
        )
    extracted = run.store(
        EXTRACTED_TABLE,
        extract_by_label(documents.select("file_path", "ts_id", "elements")),
    )
    return run.store(ROUTED_TABLE, route_terms(extracted))


def route_extractions(parses: DataFrame, extractions: DataFrame, run: Run) -> DataFrame:
    """Validate and route model-extracted terms. A parsed document with no extraction fails every check."""
    tables = run.store_all(
        {
            TEXT_TABLE: select_document_texts(extract_parsed_elements(parses)),
            EXTRACTED_TABLE: attach_extractions(parses, extractions),
        }
    )
    return run.store(ROUTED_TABLE, route_terms(tables[EXTRACTED_TABLE]))


def trace_failed_stages(warehouse: Warehouse) -> DataFrame:
    """Register the three stage tables as temp views and return each document's failed stage, if any."""
    for name, df in zip(STAGE_TABLES, warehouse.read_together(*STAGE_TABLES)):
        df.createOrReplaceTempView(name)
    return warehouse.spark.sql(FAILED_STAGES_SQL)


def store_review_report(routed: DataFrame, run: Run) -> dict[str, DataFrame]:
    """Write the four review report tables without modifying the routed documents."""
    return run.store_all(
        {
            "review_verdicts": build_verdicts(routed),
            "review_fields": build_display_fields(routed),
            "review_checks": explain_checks(routed),
            "review_totals": summarise_routing(routed),
        }
    )
