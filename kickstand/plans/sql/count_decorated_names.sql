SELECT decorated_rows AS count FROM ${audit_trips}
