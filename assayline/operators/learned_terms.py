"""Train and apply a layout-independent term extraction model using analyst labels.

Every token that looks like an ISIN, a currency, a number or a date is a candidate. A candidate that matches its
document's label for a term is a positive example of that term. For each context in which a candidate appears
("the last valuation falls on _", "Zinssatz _"), the model counts the positive examples of each term.
Prediction selects the highest-scoring candidate for each term, giving longer contexts more weight.

Training is one aggregation and prediction is one join. Predicted values always come from the document itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.markup import remove_tags
from assayline.functions.parsing import parse_percent
from assayline.functions.text import decode_utf8, matches
from assayline.operators.skew import look_up_salted

# Maps each learned term to the kind of candidate token that can hold its value.
LEARNED_TERMS = {
    "isin": "identifier",
    "currency": "code",
    "coupon_pct": "number",
    "strike_pct": "number",
    "barrier_pct": "number",
    "initial_fixing": "day",
    "final_fixing": "day",
    "redemption": "day",
}
CONTEXT_WORDS = 6
MIN_SCORE = 0.3

_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d?\.\d\d?\.\d{4}": "d.M.yyyy",
    r"\d\d?/\d\d?/\d{4}": "d/M/yyyy",
    r"\d\d? (?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{4}": "d MMM yyyy",
    r"\d\d? (?:jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)[a-z]+ \d{4}": "d MMMM yyyy",
}
_NUMBER_PATTERN = r"\d+(?:[.,]\d+)?"
_TOKEN_PATTERN = "|".join([r"\p{L}[\p{L}\d]*", *_DATE_FORMATS, _NUMBER_PATTERN, "%"])
_TOKEN_KIND_PATTERNS = {
    "code": "[a-z]{3}",
    "number": _NUMBER_PATTERN,
    "identifier": r"[a-z]{2}[a-z\d]{8,10}\d",
    "day": r"\d.*",
}
_PASSAGE_END_PATTERN = (
    r"\n|(?i:</(?:tr|p|h\d|li|div)>|<br\s*/?>)|[.;] +(?=\p{Lu}\p{Ll})"
)


def find_candidates(files: DataFrame) -> DataFrame:
    """Return one row per candidate token, with its ``kind``, position and weighted ``contexts``.

    Contexts are limited to the token's own table row, line or sentence.
    """
    passages = F.posexplode(
        F.split(decode_utf8("file_bytes"), _PASSAGE_END_PATTERN)
    ).alias("passage_no", "passage")
    token_array = F.regexp_extract_all(
        F.lower(remove_tags("passage", " ")), F.lit(_TOKEN_PATTERN), 0
    )
    tokenised = files.select("file_path", passages).withColumn("tokens", token_array)
    tokens = tokenised.select(
        "*", F.posexplode_outer("tokens").alias("token_no", "token")
    )

    preceding_sql = f"slice(tokens, greatest(token_no - {CONTEXT_WORDS}, 0) + 1, least(token_no, {CONTEXT_WORDS}))"
    candidates = tokens.filter(
        matches("token", "|".join(_TOKEN_KIND_PATTERNS.values()))
    ).withColumns(
        {
            "kind": F.coalesce(
                *(
                    F.when(matches("token", pattern), kind)
                    for kind, pattern in _TOKEN_KIND_PATTERNS.items()
                )
            ),
            "before": F.regexp_replace(
                F.concat_ws(" ", F.lit("^"), F.expr(preceding_sql)),
                r" [a-z]*+\d\S*",
                " #",
            ),
            "after": F.expr("coalesce(get(tokens, token_no + 1), '$')"),
        }
    )
    return candidates.select(
        "file_path",
        "passage_no",
        "token_no",
        "token",
        "kind",
        _context_features().alias("contexts"),
    )


def train_term_model(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per kind and context, with its ``support`` and the share of it attributed to each term.

    Both are smoothed to down-weight rare contexts and stored as integer thousandths, so sums are order-independent.
    """
    ground_truth = labels.select("file_path", F.struct(*LEARNED_TERMS).alias("keyed"))
    candidates = find_candidates(
        files.join(ground_truth, "file_path", "left_semi")
    ).join(ground_truth, "file_path")
    label_matches = {
        term: _parse_token(kind, "token") == F.col(f"keyed.{term}")
        for term, kind in LEARNED_TERMS.items()
    }
    examples = candidates.withColumns(label_matches).select(
        "kind", *LEARNED_TERMS, F.inline_outer("contexts")
    )
    return examples.groupBy("kind", "context").agg(
        F.expr("1000 * count(*) DIV (count(*) + 1)").alias("support"),
        *(
            F.expr(f"1000 * count_if({term}) DIV (count(*) + 1)").alias(term)
            for term in LEARNED_TERMS
        ),
    )


def predict_terms(files: DataFrame, model: DataFrame) -> DataFrame:
    """Return each file's top-scoring candidate per term (earliest on ties), or null if none reaches ``MIN_SCORE``."""
    contexts = (
        find_candidates(files).select("*", F.inline_outer("contexts")).drop("contexts")
    )
    context_stats = look_up_salted(
        contexts, model, ["kind", "context"], spread_by="file_path"
    )
    scores = context_stats.groupBy("file_path", "passage_no", "token_no", "token").agg(
        *(
            F.expr(f"sum(weight * {term}) / sum(weight * support)").alias(term)
            for term in LEARNED_TERMS
        )
    )
    best_tokens = (
        F.expr(
            f"min_by(token, struct(-{term}, passage_no, token_no)) FILTER (WHERE {term} >= {MIN_SCORE})"
        ).alias(term)
        for term in LEARNED_TERMS
    )
    predictions = (
        scores.filter(F.greatest(*LEARNED_TERMS) >= MIN_SCORE)
        .groupBy("file_path")
        .agg(*best_tokens)
    )
    parsed = predictions.withColumns(
        {term: _parse_token(kind, term) for term, kind in LEARNED_TERMS.items()}
    )
    return files.select("file_path").join(parsed, "file_path", "left")


def _parse_token(kind: str, column: str) -> Column:
    """Parse a token column into typed values of the given kind."""
    if kind == "day":
        dates = (
            F.when(matches(column, pattern), F.try_to_date(column, fmt))
            for pattern, fmt in _DATE_FORMATS.items()
        )
        return F.coalesce(*dates)
    return F.when(
        matches(column, _TOKEN_KIND_PATTERNS[kind]),
        parse_percent(column) if kind == "number" else F.upper(column),
    )


def _context_features() -> Column:
    """Build weighted features: a bias term, the token, the next token and preceding n-grams of increasing length."""
    features = [
        (F.lit("any"), 1),
        (F.concat(F.lit("is "), "token"), 10),
        (F.concat(F.lit("then "), "after"), 10),
    ]
    for n in range(1, CONTEXT_WORDS + 1):
        features.append(
            (
                F.concat(F.lit(f"last {n} "), F.substring_index("before", " ", -n)),
                10 * 2**n,
            )
        )
    return F.array(
        *(
            F.struct(context.alias("context"), F.lit(weight).alias("weight"))
            for context, weight in features
        )
    )
