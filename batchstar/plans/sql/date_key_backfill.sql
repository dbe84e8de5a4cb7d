SELECT *, false AS backfilled
FROM legacy_dim_date
WHERE date_sk IS NOT NULL OR date_value IS NULL
UNION ALL
SELECT (SELECT coalesce(max(date_sk), 0) FROM legacy_dim_date)
    + row_number() OVER (ORDER BY date_value, day_of_week, month_num, quarter_num, year_num),
    * EXCLUDE (date_sk), true
FROM legacy_dim_date
WHERE date_sk IS NULL AND date_value IS NOT NULL
