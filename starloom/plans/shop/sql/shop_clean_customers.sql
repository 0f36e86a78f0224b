SELECT customer_id, full_name,
       if(repeated_email, 'duplicate_email_' || customer_id || '@shop.invalid', usable_email) AS email,
       phone, city, region, coalesce(registered_on, DATE '2025-01-01') AS registration_date,
       CASE WHEN gender_key IN ('m', 'male', 'homme') THEN 'Male'
            WHEN gender_key IN ('f', 'female', 'femme') THEN 'Female' ELSE 'Unknown' END AS gender,
       born_on AS birth_date,
       CASE WHEN years >= 55 THEN '55+' WHEN years >= 45 THEN '45-54' WHEN years >= 35 THEN '35-44'
            WHEN years >= 25 THEN '25-34' WHEN years >= 18 THEN '18-24' WHEN years < 18 THEN 'Under 18'
            ELSE 'Unknown' END AS age_group
FROM judged_customers
WHERE kept
