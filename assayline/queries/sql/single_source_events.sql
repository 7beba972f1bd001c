SELECT * FROM event_sources WHERE len(sources) = 1
