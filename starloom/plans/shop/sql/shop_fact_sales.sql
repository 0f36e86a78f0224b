WITH lines AS (
    SELECT *, sum(total_amount) OVER (PARTITION BY order_id) AS order_total,
           order_item_id = min(order_item_id) OVER (PARTITION BY order_id, product_id) AS takes_return
    FROM priced_lines
)
SELECT row_number() OVER (ORDER BY order_item_id) AS sales_key, l.order_id, order_item_id, customer_key, product_key,
       date_key, region_key, payment_key, delivery_key, quantity, unit_price, discount_rate, total_amount,
       coalesce(quotient(pay.amount_paid::DECIMAL(20,2) * total_amount, order_total), 0)::DECIMAL(12,2) AS amount_paid,
       (back.return_id IS NOT NULL)::INT AS is_returned, coalesce(refund_amount, 0)::DECIMAL(12,2) AS refund_amount,
       delivery_delay_days, order_status, return_reason
FROM lines l
LEFT JOIN shop_clean_payments pay ON pay.order_id = l.order_id
LEFT JOIN shop_clean_deliveries ship ON ship.order_id = l.order_id
LEFT JOIN shop_clean_returns back ON back.order_id = l.order_id AND back.product_id = if(takes_return, l.product_id, NULL)
JOIN shop_dim_customer c ON c.customer_id = l.customer_id
JOIN shop_dim_product p ON p.product_id = l.product_id
JOIN shop_dim_date ON full_date = order_date
JOIN shop_dim_region r ON r.city = coalesce(ship.delivery_city, 'Unknown') AND r.region = coalesce(ship.delivery_region, 'Unknown')
JOIN shop_dim_payment m ON m.payment_method = coalesce(pay.payment_method, 'Unknown')
                       AND m.payment_status = coalesce(pay.payment_status, 'unknown')
JOIN shop_dim_delivery d ON d.delivery_status = coalesce(ship.delivery_status, 'unknown')
                        AND d.shipping_company = coalesce(ship.shipping_company, 'Unknown')
                        AND d.delivery_city = r.city AND d.delivery_region = r.region
