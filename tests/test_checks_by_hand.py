"""Test data quality checks against hand-computed results. All invalid values are synthetic."""

from tests.support import assert_matches_csv


def test_required_values_check_flags_only_nulls(given):
    run = given(
        customer_intake="""intake_id, customer_name, signup_date
            1, "", never
            2, _, _
            2, _, _""",
        payment_intake="intake_id, payment_date, amount \n 3, 2024-06-01, _",
    )
    expected = """table_name, rule, row_key
        customer_intake, customer_name, 2
        customer_intake, signup_date, 2
        payment_intake, amount, 3"""
    assert_matches_csv(run("check_required_values"), expected)


def test_column_width_check_uses_code_points_and_rounded_numbers(given):
    run = given(
        customer_intake=f"intake_id, phone \n 1, {'🌿' * 20} \n 2, {'0' * 21}",
        payment_intake="intake_id, amount \n 3, 99999999.9949 \n 4, -99999999.995",
        usage_intake="""intake_id, data_usage_gb, call_minutes
            5, nan, -2147483648.5
            6, 99999999.994, 2147483647.5""",
    )
    expected = (
        "rule, row_key \n phone, 2 \n amount, 4 \n data_usage_gb, 5 \n call_minutes, 6"
    )
    assert_matches_csv(run("check_column_widths"), expected)


def test_range_check_uses_inclusive_bounds_and_strict_parsing(given):
    run = given(
        customer_intake="""intake_id, age, signup_date
            1, 042, 2024-02-29
            2, " 51", 2023-02-29
            3, 17, 2024-6-3
            4, 100, _""",
        usage_intake="intake_id, satisfaction_score \n 5, 10 \n 6, 0 \n 7, _",
        subscription_intake="""intake_id, start_date, end_date
            8, 2024-01-02, 2024-01-02
            9, 2024-01-02, 2024-01-01""",
    )
    expected = """rule, row_key
        age, 2
        age, 3
        signup_date, 2
        signup_date, 3
        satisfaction_score, 6
        valid_dates, 9"""
    assert_matches_csv(run("check_ranges_and_dates"), expected)


def test_enum_check_requires_exact_match(given):
    run = given(
        services="service_id, service_type \n 1, TV \n 2, tv \n 3, _",
        payment_intake='intake_id, payment_status \n 4, "Failed " \n 5, "" \n 5, ""',
    )
    expected = 'row_key, bad_value \n 2, tv \n 4, "Failed " \n 5, ""'
    assert_matches_csv(run("check_enum_labels"), expected)


def test_foreign_key_check_allows_nulls(given):
    run = given(
        customers="customer_id \n 1",
        payments="payment_id, customer_id \n 1, 1 \n 2, _ \n 3, 9",
        subscription_changes="change_id, subscription_id, service_id \n 4, 7, 8 \n 4, 7, 8",
    )
    expected = """table_name, rule, row_key, missing_id
        payments, customer_id, 3, 9
        subscription_changes, subscription_id, 4, 7
        subscription_changes, service_id, 4, 8"""
    assert_matches_csv(run("check_foreign_keys"), expected)


def test_unique_key_conflicts_include_stored_rows_but_not_redeliveries(given):
    run = given(
        customers="customer_id, email \n 1, a@example.com",
        customer_intake="""intake_id, email
            1, a@example.com
            2, A@example.com
            2, A@example.com""",
        usage_intake="""intake_id, customer_id, record_date
            3, 1, 2024-06-01 00:00
            4, 1, 2024-06-01 23:59
            5, _, 2024-06-01
            6, _, 2024-06-01""",
    )
    expected = """rule, row_key, occurrences
        email, 1, 2
        intake_id, 2, 2
        customer_date, 3, 2
        customer_date, 4, 2"""
    assert_matches_csv(run("check_unique_keys"), expected)


def test_duplicate_primary_key_appears_in_every_report(spark, given, tmp_path):
    run = given(
        customers="""customer_id, customer_name, signup_date
            1, One, 2024-01-01
            1, Other, 2024-01-01
            _, "", 2024-01-01""",
        payments="payment_id, customer_id, payment_date, amount \n 1, 1, 2024-01-01, 5",
    )
    key_report_df = run("check_primary_keys", output_dir=str(tmp_path))
    expected = """table_name, null_keys, distinct_keys, repeated_keys, surplus_rows, is_valid
        customers, 1, 1, 1, 1, false
        payments, 0, 1, 0, 0, true"""
    assert_matches_csv(key_report_df.filter("row_count > 0"), expected)
    assert key_report_df.filter("is_valid").count() == 6
    duplicate_ids_df = spark.read.parquet(f"{tmp_path}/repeated_ids/*")
    assert_matches_csv(
        duplicate_ids_df, "table_name, row_key, occurrences \n customers, 1, 2"
    )

    audit_df = run("stored_rule_audit").filter(
        "broken_count > 0 OR rule = 'unique:payment_id'"
    )
    expected = """rule, broken_count, row_count
        required:customer_id, 1, 3
        unique:customer_id, 1, 3
        unique:payment_id, 0, 1"""
    assert_matches_csv(audit_df, expected)
    profile_df = run("column_profile").filter("row_count = 3 AND null_count < 3")
    expected = """column_name, null_count, distinct_count
        customer_id, 1, 1
        customer_name, 0, 3
        signup_date, 0, 1"""
    assert_matches_csv(profile_df, expected)
    assert_matches_csv(run("table_counts"), "record_count \n 3 \n 0 \n 0 \n 1")


def test_detects_conflicting_churn_signals(given):
    run = given(
        subscriptions="""subscription_id, start_date, is_active, churn_date, churn_reason
            1, 2024-01-01, true, 2024-06-30, moved
            2, 2024-01-01, false, 2024-07-01, _
            3, 2024-01-01, _, _, ""
            4, 2024-01-01, false, 2023-12-31, moved"""
    )
    expected = """subscription_id, conflict
        1, active_after_churn
        2, inactive_without_churn
        2, churn_without_reason
        3, reason_without_churn
        4, churn_before_start"""
    assert_matches_csv(run("churn_signal_conflicts"), expected)
