SELECT * EXCLUDE (invalid_rows, validation_pct) FROM {audit_quality_report}
