SELECT docked_rows AS count FROM ${audit_trips}
