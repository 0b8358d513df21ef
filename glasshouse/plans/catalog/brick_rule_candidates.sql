-- uses: named_products, plant_taxonomy
WITH grouped AS (
    SELECT product_id, coalesce(plant_registration_number, '') AS plant_registration_number, genus AS name_genus,
           genus_species AS name_species, gpc_application, coalesce(genusspecies_name, '') AS group_species,
           coalesce(genus_name, '') AS group_genus, brick_code_through_group_code AS default_code
    FROM named_products JOIN product_groups USING (group_code)
), planted AS (
    SELECT * FROM grouped JOIN plant_taxonomy USING (plant_registration_number)
), wanted (product_id, rule, match_on_x, name, application) AS (
    SELECT product_id, 1, 'GS', genus_species, gpc_application FROM planted
    UNION ALL SELECT product_id, 2, 'GS', group_species, gpc_application FROM planted
    UNION ALL SELECT product_id, 3, 'G', latin_genus_name, gpc_application FROM planted
    UNION ALL SELECT product_id, 4, 'G', group_genus, gpc_application FROM planted
    UNION ALL SELECT product_id, 5, 'GS', name_species, gpc_application FROM grouped
    UNION ALL SELECT product_id, 6, 'G', name_genus, NULL FROM grouped
        SEMI JOIN product_groups g ON g.genusspecies_name = name_species AND g.gpc_application = grouped.gpc_application
), offers AS (
    SELECT product_id, rule, brick_code
    FROM wanted JOIN bricks b ON b.match_on_x = wanted.match_on_x AND coalesce(b.genus_species, '') = name
    WHERE rule = 6 OR b.gpc_application = application
    UNION SELECT product_id, 7, default_code FROM grouped
    UNION SELECT product_id, 8, if(group_code < 10700000, 10006502, if(group_code > 20000000, 10006679, 10006547))
    FROM products
)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY rule, brick_code) = 1 AS chosen
FROM offers WHERE brick_code IS NOT NULL
