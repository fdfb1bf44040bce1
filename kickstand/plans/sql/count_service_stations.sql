SELECT service_rows AS count FROM ${audit_trips}
