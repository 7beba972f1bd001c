SELECT isin, entity_name, caev, ex_date, gross_rate, currency, golden_source, lei FROM golden_with_lei
