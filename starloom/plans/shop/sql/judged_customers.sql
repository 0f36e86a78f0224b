-- Every raw customer row with its cleaned values and whether it is kept.
WITH typed AS (
    SELECT c.row_no, customer_id, or_unknown(full_name) AS full_name, or_unknown(phone) AS phone, p.city, p.region,
           customer_id IS NOT NULL AND c.row_no = min(c.row_no) OVER (PARTITION BY customer_id) AS kept,
           NOT coalesce(regexp_matches(strip(email), '@[^@]*\.[^@]*$'), false) AS bad_email,
           if(bad_email, 'unknown_email_' || customer_id || '@shop.invalid', lower(strip(email))) AS usable_email,
           read_date(registration_date) AS registered_on, read_date(birth_date) AS born_on, match_key(gender) AS gender_key
    FROM shop_customers c
    JOIN standard_place_names p ON p.source = 'customer' AND p.row_no = c.row_no
)
SELECT *, row_no > min(row_no) FILTER (kept) OVER (PARTITION BY usable_email) AS repeated_email,
       2026 - year(born_on) - (strftime(born_on, '%m%d') > '0526')::INT AS years
FROM typed
