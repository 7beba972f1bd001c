SELECT * EXCLUDE (block) FROM parsed_messages
