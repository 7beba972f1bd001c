SELECT * FROM checked_records WHERE len(errors) = 0
