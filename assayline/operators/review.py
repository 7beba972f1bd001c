"""Build the analyst review report for routed term sheets as DataFrames that any front end can render."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.markup import remove_tags, extract_table_rows
from assayline.functions.text import strip
from assayline.operators.rules import passed
from assayline.operators.terms import TERM_RULES, TERMS, Term

# Swiss structured product (SSPA) categories, keyed by four-digit code.
PRODUCT_NAMES = {
    "1230": "Barrier Reverse Convertible",
    "1260": "Express Certificate",
    "1300": "Tracker Certificate",
    "1320": "Bonus Certificate",
    "2100": "Warrant",
    "2210": "Mini-Future",
    "2300": "Constant Leverage Certificate",
}

# Report text and display formats.
DEFAULT_TITLE = "Structured product"
ACCEPTED_VERDICT = "Accepted automatically"
ACCEPTED_DETAIL = "All %d checks passed"
REVIEW_VERDICT = "Sent to analyst review"
REVIEW_DETAIL = "%d of %d checks failed"
MISSING_VALUE = "not found"
COUPON_FORMAT = "%.2f%% p.a."
PERCENT_FORMAT = "%.4f%%"
DATE_FORMAT = "dd MMM yyyy"


class Explanation(NamedTuple):
    """A check's pass and failure message templates, the terms they quote and the terms flagged on failure."""

    flags: tuple[str, ...]
    quotes: tuple[str, ...]
    on_pass: str
    on_failure: str


_DATES = ("initial_fixing", "final_fixing", "redemption")
EXPLANATIONS = {
    "ISIN_INVALID": Explanation(
        flags=("isin",),
        quotes=("isin",),
        on_pass="The ISIN (%s) is well formed and its check digit agrees.",
        on_failure="The ISIN (%s) fails the test of form and check digit.",
    ),
    "CCY_INVALID": Explanation(
        flags=("currency",),
        quotes=("currency",),
        on_pass="The currency (%s) is a code of three capitals.",
        on_failure="The currency (%s) fails, as it must be a code of three capitals.",
    ),
    "COUPON_IMPLAUSIBLE": Explanation(
        flags=("coupon_pct",),
        quotes=("coupon_pct",),
        on_pass="The coupon (%s) is plausible.",
        on_failure="The coupon (%s) fails, as it must be above 0 and at most 30 percent.",
    ),
    "BARRIER_NOT_BELOW_STRIKE": Explanation(
        flags=("barrier_pct",),
        quotes=("barrier_pct", "strike_pct"),
        on_pass="The barrier (%s) lies under the strike (%s).",
        on_failure="The barrier (%s) fails, as it must lie under the strike (%s).",
    ),
    "DATES_MISSING_OR_ORDER": Explanation(
        flags=_DATES,
        quotes=_DATES,
        on_pass="Initial fixing (%s), final fixing (%s) and redemption (%s) follow one another.",
        on_failure="Initial fixing (%s), final fixing (%s) and redemption (%s) fail to follow one another.",
    ),
}


def product_name(code_col: str = "sspa_code") -> Column:
    """Return the product category name for the code's digits, or the code itself if it has no digits."""
    digits = F.regexp_replace(code_col, r"\D", "")
    names_by_code = F.map_from_arrays(
        F.lit(list(PRODUCT_NAMES)), F.lit(list(PRODUCT_NAMES.values()))
    )
    fallback_name = F.when(digits != "", F.concat(F.lit("SSPA "), digits))
    return F.coalesce(F.try_element_at(names_by_code, digits), fallback_name, code_col)


def product_title() -> Column:
    """Return the title used to display and group documents."""
    return F.coalesce(F.nullif(product_name(), F.lit("")), F.lit(DEFAULT_TITLE)).alias(
        "title"
    )


def build_verdicts(routed_df: DataFrame) -> DataFrame:
    """Return one summary row per document with its product, verdict and number of failed checks."""
    num_checks = len(TERM_RULES)
    num_failed = F.size("errors")
    return routed_df.select(
        "file_path",
        "ts_id",
        "isin",
        product_name().alias("product_name"),
        product_title(),
        num_failed.alias("failed_checks"),
        F.when(passed(), ACCEPTED_VERDICT).otherwise(REVIEW_VERDICT).alias("verdict"),
        F.when(passed(), ACCEPTED_DETAIL % num_checks)
        .otherwise(F.format_string(REVIEW_DETAIL, num_failed, F.lit(num_checks)))
        .alias("detail"),
    )


def build_display_fields(routed_df: DataFrame) -> DataFrame:
    """Return one row per document and term with its label, display value and whether a check flagged it."""
    field_structs = (
        F.struct(
            F.lit(term.name).alias("field"),
            F.lit(term.label).alias("label"),
            _format_term(term).alias("display_value"),
            _is_flagged(term).alias("flagged"),
        )
        for term in TERMS
    )
    return routed_df.select("file_path", "ts_id", F.inline(F.array(*field_structs)))


def explain_checks(routed_df: DataFrame) -> DataFrame:
    """Return one row per document and check with its result, the checked terms and a message with their values."""
    formatted_df = routed_df.select(
        "file_path",
        "ts_id",
        "errors",
        *(_format_term(term).alias(term.name) for term in TERMS),
    )
    check_structs = []
    for check_no, (code, explanation) in enumerate(EXPLANATIONS.items(), start=1):
        has_passed = ~F.array_contains("errors", code)
        template = F.when(has_passed, explanation.on_pass).otherwise(
            explanation.on_failure
        )
        check_structs.append(
            F.struct(
                F.lit(check_no).alias("check_no"),
                F.lit(code).alias("check_code"),
                has_passed.alias("passed"),
                F.lit(list(explanation.flags)).alias("checked_fields"),
                F.printf(template, *explanation.quotes).alias("message"),
            )
        )
    return formatted_df.select("file_path", "ts_id", F.inline(F.array(*check_structs)))


def build_evidence_rows(documents_df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Match the rows of each parsed document's first table on page one to terms by label prefix."""
    table_content = F.expr(
        "get(filter(elements, element -> element.type = 'table' AND element.page_id = 0), 0).content"
    )
    labels = F.transform(
        extract_table_rows(table_content),
        lambda cells: strip(remove_tags(F.get(cells, 0))),
    )
    tables_df = documents_df.select("file_path", labels.alias("labels")).join(
        routed_df, "file_path"
    )
    table_rows_df = tables_df.select(
        "file_path",
        "errors",
        F.posexplode_outer("labels").alias("position", "row_label"),
    )

    term_matches = (
        F.when(
            F.startswith("folded_label", F.lit(term.label.lower())),
            F.struct(
                F.lit(term.name).alias("field"), _is_flagged(term).alias("flagged")
            ),
        )
        for term in TERMS
    )
    lowercased_df = table_rows_df.withColumn("folded_label", F.lower("row_label"))
    matched_df = lowercased_df.select(
        "*", F.inline(F.array_compact(F.array(*term_matches)))
    )
    return matched_df.selectExpr(
        "file_path", "position + 1 AS row_no", "row_label", "field", "flagged"
    )


def summarise_routing(routed_df: DataFrame) -> DataFrame:
    """Return a single row counting all documents, those accepted automatically and those sent to review."""
    return routed_df.agg(
        F.count("*").alias("documents"),
        F.count_if(passed()).alias("accepted"),
        F.count_if(~passed()).alias("review"),
    )


def count_failures_by_product(routed_df: DataFrame) -> DataFrame:
    """Count documents per product title and check: those failing it, those failing only it, and the product total."""
    count_structs = (
        F.expr(f"""named_struct('check_code', '{code}',
                             'failed_documents', count_if(array_contains(errors, '{code}')),
                             'only_failure', count_if(errors = array('{code}')))""")
        for code in TERM_RULES
    )
    product_counts_df = routed_df.groupBy(product_title()).agg(
        F.array(*count_structs).alias("checks"), F.count("*").alias("product_documents")
    )
    return product_counts_df.select(
        "title", F.inline("checks"), "product_documents"
    ).filter("failed_documents > 0")


def _format_term(term: Term) -> Column:
    if term.name == "sspa_code":
        text = product_name()
    elif term.name == "coupon_pct":
        text = F.format_string(COUPON_FORMAT, term.name)
    elif term.kind == "percent":
        text = F.regexp_replace(
            F.format_string(PERCENT_FORMAT, term.name), r"\.?0*%", "%"
        )
    elif term.kind == "date":
        text = F.date_format(term.name, DATE_FORMAT)
    else:
        text = F.col(term.name)
    return F.when(F.isnull(term.name), MISSING_VALUE).otherwise(text)


def _is_flagged(term: Term) -> Column:
    codes = [
        code
        for code, explanation in EXPLANATIONS.items()
        if term.name in explanation.flags
    ]
    return F.arrays_overlap("errors", F.lit(codes)) if codes else F.lit(False)
