SELECT table_name, row_key FROM ${check_required_values}
UNION SELECT table_name, row_key FROM ${check_column_widths}
UNION SELECT table_name, row_key FROM ${check_ranges_and_dates}
UNION SELECT table_name, row_key FROM ${check_enum_labels}
UNION SELECT table_name, row_key FROM ${check_foreign_keys}
