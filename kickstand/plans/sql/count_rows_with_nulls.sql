SELECT rows_with_nulls AS count FROM ${audit_trips}
