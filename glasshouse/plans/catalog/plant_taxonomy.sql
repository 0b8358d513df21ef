WITH p AS (
    SELECT coalesce(plant_registration_number, '') AS number, coalesce(genus_id, '') AS genus_id,
           coalesce(species_id, '') AS species_id
    FROM plants
), g AS (
    SELECT coalesce(genus_id, '') AS genus_id, coalesce(latin_genus_name, '') AS name FROM genera
), s AS (
    SELECT coalesce(plant_registration_number, '') AS number, coalesce(species_id, '') AS species_id,
           coalesce(latin_species_name, '') AS name
    FROM species
)
SELECT p.number AS plant_registration_number, p.genus_id, g.name AS latin_genus_name, p.species_id,
       s.name AS latin_species_name,
       CASE WHEN s.name LIKE '%Grp' THEN g.name ELSE g.name || ' ' || coalesce(s.name, '') END AS genus_species
FROM p JOIN g USING (genus_id) LEFT JOIN s USING (number, species_id)
