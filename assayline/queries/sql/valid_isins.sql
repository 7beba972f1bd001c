-- The identifiers in any input that pass the ISO 6166 test.
SELECT isin
FROM (
    SELECT isin,
           reverse(array_to_string([ascii(symbol) - IF(symbol >= 'A', 55, 48) FOR symbol IN string_split(isin, '')],
               '')) AS digits
    FROM (
        SELECT isin FROM silver_records
        UNION SELECT upper(trim(isin, ' ')) FROM instrument_snapshots
        UNION SELECT terms.isin FROM term_extractions
        UNION SELECT isin FROM term_sheet_label_extraction
    )
    WHERE regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]')
)
WHERE list_sum([IF(place % 2 = 1, ascii(digits[place]) - 48, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(digits[place]) - 47])
                FOR place IN range(1, length(digits) + 1)]) % 10 = 0
