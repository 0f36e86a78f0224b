-- The standard city and region of every raw customer and delivery row.
WITH written AS (
    SELECT 'customer' AS source, row_no, city, region FROM shop_customers
    UNION ALL
    SELECT 'delivery', row_no, delivery_city, delivery_region FROM shop_deliveries
), city_names AS (
    SELECT match_key(name) AS spelling, arg_min(nom_ville_standard, row_no) AS city, arg_min(region_admin, row_no) AS region
    FROM (SELECT *, unnest(list_append(coalesce(alias_ville, []), nom_ville_standard)) AS name FROM ref_regions)
    WHERE strip(name) <> ''
    GROUP BY 1
), region_names AS (
    SELECT match_key(name) AS spelling, arg_min(region_admin, row_no) AS region
    FROM (SELECT *, unnest(list_append(coalesce(alias_region, []), region_admin)) AS name FROM ref_regions)
    WHERE strip(name) <> ''
    GROUP BY 1
)
SELECT w.source, w.row_no,
       coalesce(c.city, or_unknown(w.city)) AS city,
       CASE WHEN r.region IS NOT NULL THEN r.region
            WHEN match_key(or_unknown(w.region)) = 'unknown' THEN coalesce(c.region, 'Unknown')
            ELSE strip(w.region) END AS region
FROM written w
LEFT JOIN city_names c ON c.spelling = match_key(w.city)
LEFT JOIN region_names r ON r.spelling = match_key(w.region)
