"""Botanical name keys and column name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.text import ColumnOrName, normalize_text, empty_if_null, words


def extract_genus(product_name: ColumnOrName) -> Column:
    """Return the first word of a product name, or null if the name is blank."""
    return F.get(words(product_name), 0)


def genus_species_key(product_name: ColumnOrName) -> Column:
    """Return the first two words, or only the first if the second is missing or is a cultivar group ('...grp')."""
    genus = extract_genus(product_name)
    second_word = F.get(words(product_name), 1)
    species = F.when(
        ~second_word.rlike(r"(?i)grp\z"), F.concat(F.lit(" "), second_word)
    )
    return F.concat(genus, empty_if_null(species))


def botanical_name(genus: Column, species: Column) -> Column:
    """Concatenate genus and species, or return only the genus for a cultivar group ('...Grp').

    A missing species leaves a trailing space, which prevents the name from matching a genus-only key.
    """
    return F.when(species.endswith("Grp"), genus).otherwise(
        F.concat(genus, F.lit(" "), empty_if_null(species))
    )


def column_name(header: ColumnOrName) -> Column:
    """A raw header as an identifier: ' Genus-species name*' gives 'genusspecies_name'."""
    return F.regexp_replace(
        F.translate(normalize_text(header), " ", "_"), r"[^\p{L}\p{N}_]", ""
    )
