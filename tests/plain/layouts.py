"""Schemas and names of the exchanged files, defined independently of the library so tests catch errors in either."""

# Data type and maximum length of each registry field.
REGISTRY_FORMATS = {
    "sector_code": ("N", 1),
    "gln_code_requester": ("N", 13),
    "fh_registration_nr": ("N", 7),
    "fha_registration_nr": ("N", 7),
    "auction_registration_nr": ("N", 8),
    "chamber_registration_number": ("N", 8),
    "coc_branch_number": ("N", 12),
    "phytosanitary_registration_number": ("N", 10),
    "company_role_code": ("A", 1),
    "company_location_level_code": ("N", 1),
    "company_name": ("AN", 70),
    "alternative_company_name": ("AN", 70),
    "street_name": ("AN", 35),
    "street_number": ("AN", 9),
    "street_number_suffix": ("AN", 6),
    "postal_identification_code": ("AN", 9),
    "city_name": ("AN", 35),
    "country_name_code": ("AN", 3),
    "country_prod_code": ("AN", 3),
    "gln_company_address_code": ("N", 13),
    "gln_company_address_code_organisation": ("N", 13),
    "entry_date": ("N", 8),
    "expiry_date": ("N", 8),
    "change_date_time": ("N", 12),
    "request_date_time": ("N", 12),
}
GLN_FEED_FORMATS = {"record_id": ("N", 3), **REGISTRY_FORMATS}

# File name prefix of each code list, followed by per-list overrides of the default columns (code, omschrijving).
LIST_PREFIXES = {
    "Product": "CP",
    "Plant": "CT",
    "Genus": "CG",
    "Species": "CS",
    "Cultivar": "CC",
    "FeatureType": "CE",
    "FeatureValue": "CV",
    "Name": "CN",
    "NameType": "CM",
    "ProductGroup": "CO",
    "FeatureGroup": "CU",
    "ProductFeature": "CF",
    "RegulatoryFeatureType": "CY",
    "Application": "CA",
    "RegulationType": "CR",
    "Language": "CL",
}
_LIST_SPECIFIC_COLUMNS = {
    "CP": ["product_id", "group_code", "plant_registration_number", "combined_product"],
    "CT": ["plant_registration_number", "genus_id", "species_id"],
    "CG": ["genus_id", "latin_genus_name"],
    "CS": ["plant_registration_number", "species_id", "latin_species_name"],
    "CE": ["kenmerktype_id", "omschrijving"],
    "CV": ["kenmerkwaarde_id", "kenmerktype_id", "omschrijving"],
}
_DATE_COLUMNS = ["entry_date", "expiry_date", "change_date_time"]
SNAPSHOT_LAYOUTS = {
    prefix: [
        "code_list_id",
        *_LIST_SPECIFIC_COLUMNS.get(prefix, ["code", "omschrijving"]),
        *_DATE_COLUMNS,
    ]
    for prefix in LIST_PREFIXES.values()
    if prefix != "CL"
}

# Mutation file headers, in order, mapped to column names.
MUTATION_COLUMNS = {
    "Code_list_id": "code_list_id",
    "GLN": "gln",
    "Bedrijfsnaam": "bedrijfsnaam",
    "xxx_registration_nr": "xxx_registration_nr",
    "yyy_registration_number": "yyy_registration_number",
    "zzz_registration_number": "zzz_registration_number",
    "company_level_code": "company_level_code",
    "company_role_code": "company_role_code",
    "entry_date": "entry_date",
    "expire_date": "expire_date",
    "change_date_time": "change_date_time",
    "GLN_company_addres_code_organisation": "gln_company_addres_code_organisation",
    "KvK": "kvk",
    "Alternatieve naam/handelsnaam": "alternatieve_naam",
    "Straat": "straat",
    "Huisnr": "huisnr",
    "Toevoeging": "toevoeging",
    "Postcode": "postcode",
    "Plaats": "plaats",
    "Landcode": "landcode",
    "Status": "status",
    "Opmerking": "opmerking",
}

# Dutch catalog headers mapped to English column names, per sheet.
_COMMON_COLUMN_NAMES = {
    "codelijst": "code_list_id",
    "registratie_autoriteit": "registrar_id",
    "gewas_id": "plant_registration_number",
    "geslacht_id": "genus_id",
    "soort_id": "species_id",
    "ingangsdatum": "entry_date",
    "eindigingsdatum": "expiry_date",
    "wijzigings_tijdstip": "change_date_time",
    "gecombineerd_product": "combined_product",
    "latijnse_soortnaam": "latin_species_name",
    "naam": "latin_genus_name",
    "latijnse_geslachtsnaam": "latin_genus_name",
}
COLUMN_NAMES_BY_SHEET = {
    "Gewas": _COMMON_COLUMN_NAMES,
    "Geslacht": _COMMON_COLUMN_NAMES,
    "Soort": _COMMON_COLUMN_NAMES
    | {"naam": "latin_species_name", "latijnse_geslachtsnaam": "latin_species_name"},
    "Product": _COMMON_COLUMN_NAMES
    | {"groepscode": "group_code", "productid": "product_id"},
}

# File names of the two manually maintained lookup tables.
LOOKUP_FILES = {
    "_import_Groups_With_Genus_Species.txt": "groups",
    "_import_Bricks_With_Genus_Species.txt": "bricks",
}
