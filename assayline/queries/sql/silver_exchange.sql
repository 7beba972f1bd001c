SELECT * FROM typed_csv_lines WHERE source = 'EXCHANGE'
