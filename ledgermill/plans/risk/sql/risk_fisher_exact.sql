WITH counts AS (${risk_state_counts})
SELECT * FROM (${risk_exact_test_of_counts})
