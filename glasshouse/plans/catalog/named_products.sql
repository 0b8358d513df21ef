-- The products with the genus and species keys of their names.
SELECT * EXCLUDE (tokens), tokens[1] AS genus,
       CASE WHEN lower(tokens[2]) NOT LIKE '%grp' THEN tokens[1] || ' ' || tokens[2] ELSE tokens[1] END AS genus_species
FROM (SELECT *, regexp_extract_all(combined_product, '[^' || $white_space || ']+') AS tokens FROM products)
