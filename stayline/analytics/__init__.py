"""Value, churn, risk, billing and usage reports, implemented as DataFrame transformations."""
