-- Fisher's test for each row of the relation "counts". "moved" is the table's bottom right cell.
WITH
    weights AS (
        SELECT
            *,
            -lgamma(hacked_once + moved + 1) - lgamma(hacked_multiple - moved + 1)
            - lgamma(never_hacked - moved + 1) - lgamma(moved + 1) AS weight
        FROM (
            SELECT *, unnest(generate_series(0, least(hacked_multiple, never_hacked))) AS moved
            FROM counts
        )
    ),
    scaled AS (
        SELECT *, max(weight) OVER cohort AS peak, arg_min(weight, moved) OVER cohort AS seen
        FROM weights
        WINDOW cohort AS (PARTITION BY category, chain)
    ),
    tested AS (
        SELECT
            category,
            chain,
            seen - peak - ln(sum(exp(weight - peak)))
            + ln(sum(if(weight <= seen + 1e-7, exp(least(weight - seen, 1)), 0))) AS log_p
        FROM scaled
        GROUP BY category, chain, seen, peak
    )
SELECT
    category,
    chain,
    round(log_p / ln(10), 8) + 0.0 AS log10_p_value,
    round(exp(log_p), 12) < 0.05 AS significant,
    0 / nullif(hacked_multiple * never_hacked, 0) AS odds_ratio,
    (hacked_once + 0.5)::DOUBLE * 0.5 / (hacked_multiple + 0.5) / (never_hacked + 0.5)
        AS odds_ratio_haldane
FROM counts JOIN tested USING (category, chain)
