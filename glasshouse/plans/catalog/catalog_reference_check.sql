-- uses: plant_taxonomy
WITH numbered AS (
    SELECT product_id, plant_registration_number FROM products WHERE plant_registration_number <> ''
), resolved AS (
    SELECT product_id, count(nullif(latin_species_name, '')) AS species_names, count(DISTINCT genus_species) AS names
    FROM numbered JOIN plant_taxonomy USING (plant_registration_number)
    GROUP BY product_id
)
SELECT product_id, 'no_group' AS problem FROM products WHERE group_code IS NULL
UNION ALL SELECT product_id, 'unknown_group' FROM products ANTI JOIN product_groups USING (group_code)
    WHERE group_code IS NOT NULL
UNION ALL SELECT product_id, 'no_plant' FROM products WHERE coalesce(plant_registration_number, '') = ''
UNION ALL SELECT product_id, 'unknown_plant' FROM numbered ANTI JOIN plants USING (plant_registration_number)
UNION ALL SELECT product_id, 'unknown_genus' FROM numbered SEMI JOIN plants USING (plant_registration_number)
    ANTI JOIN resolved USING (product_id)
UNION ALL SELECT product_id, 'no_species' FROM resolved WHERE species_names = 0
UNION ALL SELECT product_id, 'ambiguous_plant' FROM resolved WHERE names > 1
