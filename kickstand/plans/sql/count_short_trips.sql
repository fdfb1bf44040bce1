SELECT short_rows AS count FROM ${audit_trips}
