"""Data quality: validation rules derived from the schema, and violation reports."""
