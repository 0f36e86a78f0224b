WITH latest AS (
    SELECT *, coalesce(lower(strip(email)), '') AS email_norm, read_date(date_inscription) AS signed_up,
           read_date(date_naissance) AS born, floor((DATE '2026-05-26' - born) / 365)::INT AS years
    FROM client_cells
    QUALIFY row_number() OVER (PARTITION BY email_norm ORDER BY signed_up DESC NULLS FIRST, row_no DESC) = 1
)
SELECT row_no, id_client, nom, prenom, email_norm,
       if(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), email, NULL) AS email,
       CASE WHEN lower(strip(sexe)) IN ('m', 'male', 'homme', 'h', '1') THEN 'm'
            WHEN lower(strip(sexe)) IN ('f', 'female', 'femme', '0') THEN 'f' ELSE 'inconnu' END AS sexe,
       if(years BETWEEN 16 AND 100, born, NULL) AS date_naissance, if(years BETWEEN 16 AND 100, years, NULL) AS age,
       CASE WHEN age > 65 THEN '65+' WHEN age > 55 THEN '55-64' WHEN age > 45 THEN '45-54' WHEN age > 35 THEN '35-44'
            WHEN age > 25 THEN '25-34' WHEN age > 18 THEN '18-24' WHEN age > 0 THEN '<18' ELSE 'Unknown' END AS tranche_age,
       ville, telephone, signed_up AS date_inscription, canal_acquisition
FROM latest
