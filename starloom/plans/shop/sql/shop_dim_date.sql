SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, day(full_date)::INT AS "day", month(full_date)::INT AS "month",
       monthname(full_date) AS month_name, quarter(full_date)::INT AS "quarter", year(full_date)::INT AS "year",
       (isodow(full_date) > 5)::INT AS is_weekend, (full_date BETWEEN '2026-02-18' AND '2026-03-19')::INT AS is_ramadan
FROM (
    SELECT unnest(generate_series(coalesce(min(order_date), '2025-01-01'), coalesce(max(order_date), '2026-05-25'),
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM shop_clean_orders
)
