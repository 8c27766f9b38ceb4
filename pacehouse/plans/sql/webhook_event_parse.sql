SELECT DISTINCT * EXCLUDE (payload, authorized, event_seconds) FROM {{parsed_calls}}
