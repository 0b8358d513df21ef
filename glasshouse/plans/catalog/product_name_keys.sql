-- uses: named_products
SELECT product_id, genus_species, genus, gpc_application
FROM named_products LEFT JOIN product_groups ON genusspecies_name = genus_species
