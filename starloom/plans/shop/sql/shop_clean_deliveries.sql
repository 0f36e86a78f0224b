SELECT order_id, delivery_id, city AS delivery_city, region AS delivery_region, status AS delivery_status,
       carrier AS shipping_company,
       if(shipped_on >= order_date, shipped_on, order_date + 1) AS shipped_date,
       if(coalesce(delivered_on < order_date, status = 'delivered'), shipped_date + 3, delivered_on) AS delivered_date,
       (delivered_date - order_date)::INT AS delivery_delay_days
FROM judged_deliveries
WHERE removal IS NULL
