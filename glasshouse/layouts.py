"""Field names, formats and code list definitions for the data exchange files."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

# Run date used to label job output when the caller doesn't provide one.
DEFAULT_RUN_DATE = date(2025, 6, 30)

# A table's initial load uses data received before this date; later data is merged incrementally.
DEFAULT_CUTOVER = date(2025, 1, 1)

# Report placeholders for a missing country or customer type, and for a missing date.
UNKNOWN = "onbekend"
NO_DATE = "NaT"


class FieldFormat(NamedTuple):
    """A field's type and maximum length. Kind N allows digits, A allows ASCII letters and AN allows any character."""

    kind: str
    max_length: int


# Formats of the 25 fields in a company or location record, in file order.
REGISTRY_FORMATS = {
    "sector_code": FieldFormat("N", 1),
    "gln_code_requester": FieldFormat("N", 13),
    "fh_registration_nr": FieldFormat("N", 7),
    "fha_registration_nr": FieldFormat("N", 7),
    "auction_registration_nr": FieldFormat("N", 8),
    "chamber_registration_number": FieldFormat("N", 8),
    "coc_branch_number": FieldFormat("N", 12),
    "phytosanitary_registration_number": FieldFormat("N", 10),
    "company_role_code": FieldFormat("A", 1),
    "company_location_level_code": FieldFormat("N", 1),
    "company_name": FieldFormat("AN", 70),
    "alternative_company_name": FieldFormat("AN", 70),
    "street_name": FieldFormat("AN", 35),
    "street_number": FieldFormat("AN", 9),
    "street_number_suffix": FieldFormat("AN", 6),
    "postal_identification_code": FieldFormat("AN", 9),
    "city_name": FieldFormat("AN", 35),
    "country_name_code": FieldFormat("AN", 3),
    "country_prod_code": FieldFormat("AN", 3),
    "gln_company_address_code": FieldFormat("N", 13),
    "gln_company_address_code_organisation": FieldFormat("N", 13),
    "entry_date": FieldFormat("N", 8),
    "expiry_date": FieldFormat("N", 8),
    "change_date_time": FieldFormat("N", 12),
    "request_date_time": FieldFormat("N", 12),
}
REGISTRY_CELLS = tuple(REGISTRY_FORMATS)
REGISTRY_FEEDS = ("company", "location")

# Each line of the emailed GLN feed is a registry record prefixed with a record type.
GLN_FEED_FORMATS = {"record_id": FieldFormat("N", 3), **REGISTRY_FORMATS}

# Maps the 22 headers of the mutation import layout to column names, in file order.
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

RECORD_DATES = ("entry_date", "expiry_date", "change_date_time")

# Change timestamps use yyyyMMddHHmm, so they can be sorted lexicographically.
CHANGE_TIME_DIGITS = 12


class CodeList(NamedTuple):
    """A code list's name in the code list service and its list-specific columns."""

    name: str
    own_columns: tuple[str, ...] = ("code", "omschrijving")

    @property
    def layout(self) -> tuple[str, ...]:
        """The columns of a snapshot file, in order."""
        return ("code_list_id", *self.own_columns, *RECORD_DATES)


# Code lists keyed by their two-letter file name prefix.
CODE_LISTS = {
    "CA": CodeList("Application"),
    "CC": CodeList("Cultivar"),
    "CE": CodeList("FeatureType", ("kenmerktype_id", "omschrijving")),
    "CF": CodeList("ProductFeature"),
    "CG": CodeList("Genus", ("genus_id", "latin_genus_name")),
    "CL": CodeList("Language"),
    "CM": CodeList("NameType"),
    "CN": CodeList("Name"),
    "CO": CodeList("ProductGroup"),
    "CP": CodeList(
        "Product",
        ("product_id", "group_code", "plant_registration_number", "combined_product"),
    ),
    "CR": CodeList("RegulationType"),
    "CS": CodeList(
        "Species", ("plant_registration_number", "species_id", "latin_species_name")
    ),
    "CT": CodeList("Plant", ("plant_registration_number", "genus_id", "species_id")),
    "CU": CodeList("FeatureGroup"),
    "CV": CodeList(
        "FeatureValue", ("kenmerkwaarde_id", "kenmerktype_id", "omschrijving")
    ),
    "CY": CodeList("RegulatoryFeatureType"),
}

# The Language list is only available from the service; all other lists are also delivered as snapshot files.
SNAPSHOT_LISTS = {
    prefix: code_list
    for prefix, code_list in CODE_LISTS.items()
    if code_list.name != "Language"
}
