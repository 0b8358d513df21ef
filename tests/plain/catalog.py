import tempfile
from collections import Counter
from pathlib import Path

from glasshouse.sources.tables import column_names
from tests.plain.drives import load_drive_catalogs
from tests.plain.formats import strip
from tests.support import InputDataBuilder, run_sql, read_table_rows


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def genus_spelling_suggestions(data_dir):
    known_genera = {
        strip(genus["latin_genus_name"])
        for genus in read_table_rows(data_dir, "genera")
    } - {""}
    product_names = (
        strip(product["combined_product"])
        for product in read_table_rows(data_dir, "products")
    )
    for word, product_count in Counter(
        name.split()[0] for name in product_names if name
    ).items():
        if word not in known_genera:
            letters = set(word.lower())
            candidates = (
                genus
                for genus in known_genera
                if len(letters - set(genus.lower())) <= 2
            )
            distances = (
                (edit_distance(word.lower(), genus.lower()), genus)
                for genus in candidates
            )
            distance, genus = min(
                (pair for pair in distances if pair[0] <= 2), default=(None, None)
            )
            yield {
                "word": word,
                "product_count": product_count,
                "suggestion": genus,
                "distance": distance,
            }


def _classify_tables(tables):
    with tempfile.TemporaryDirectory() as temp_dir:
        builder = InputDataBuilder(Path(temp_dir))
        for table, rows in tables.items():
            columns = column_names(table)
            builder.add(
                table,
                *({column: row.get(column) for column in columns} for row in rows)
            )
        return run_sql(temp_dir, "catalog_classify_products")


def catalog_workbook_classification(data_dir):
    """Classify each drive's products separately, using the row number as the product ID."""
    for drive_key, tables in load_drive_catalogs(data_dir):
        loaded_products = [
            row | {"product_id": row["row_no"]}
            for row in tables["products"]
            if row["status"] == "loaded"
        ]
        classifications = {
            row.pop("product_id"): row
            for row in _classify_tables({**tables, "products": loaded_products})
        }
        for row in tables["products"]:
            yield drive_key | row | classifications.get(
                row["row_no"], {"brick_code": None, "matched_rule": None}
            )


def product_reclassification(data_dir):
    """Classify all products before and after the upsert and yield those whose brick code changed."""
    before = {
        row["product_id"]: row for row in run_sql(data_dir, "catalog_classify_products")
    }
    lookups = {
        name: read_table_rows(data_dir, name)
        for name in ("plants", "genera", "species", "product_groups", "bricks")
    }
    after = _classify_tables(
        {**lookups, "products": run_sql(data_dir, "product_api_upsert")}
    )
    for new_row in after:
        old_row = before.get(new_row["product_id"], {})
        if old_row.get("brick_code") != new_row["brick_code"]:
            yield {
                "product_id": new_row["product_id"],
                "change": "moved" if old_row else "new",
                "old_brick_code": old_row.get("brick_code"),
                "old_rule": old_row.get("matched_rule"),
                "new_brick_code": new_row["brick_code"],
                "new_rule": new_row["matched_rule"],
            }
