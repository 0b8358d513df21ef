"""Tests for the ML jobs, evaluated on held-out rows. The firms and their corrupted records are synthetic."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from statistics import mean, median

import pyarrow.dataset as ds
import pytest

from glasshouse.models.agreement import count_pairs_per_pattern
from glasshouse.models.bricks import (
    BRICK_MODEL_PATH,
    brick_suggestions,
    train_brick_model,
    predict_bricks,
)
from glasshouse.models.deliveries import delivery_anomaly_scores
from glasshouse.models.linkage import _canonicalize_names, company_record_linkage
from glasshouse.models.prices import (
    PRICE_MODEL_PATH,
    subscription_price_model,
    with_expected_price,
)
from glasshouse.plans.registry.cleaning import GLN, KVK
from glasshouse.sources.tables import read_table
from tests.samples import (
    make_certificate_row,
    make_certificate_page,
    make_gln_mail,
    make_mutation_mail,
)
from tests.support import make_attachment, records, values


def split_train_test(rows):
    train, test = (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )
    assert 0.15 <= len(test) / (len(train) + len(test)) <= 0.25
    return train, test


def test_brick_model_outperforms_majority_class_baseline(spark, data_dir, store):
    suggestions_df = brick_suggestions(spark, data_dir, store.root)
    rows = records(suggestions_df)
    train, test = split_train_test(rows)
    label_counts = Counter(row["label"] for row in train)
    accuracy = mean(row["suggested_code"] == row["label"] for row in test)
    baseline_accuracy = mean(
        row["label"] == label_counts.most_common(1)[0][0] for row in test
    )
    assert accuracy >= baseline_accuracy + 0.2
    assert all(
        row["suggested_code"] in label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    assert values(store.read("reports/brick_model_accuracy")) == [
        pytest.approx((len(test), accuracy, baseline_accuracy))
    ]

    inference_df = read_table(spark, data_dir, "products").join(
        suggestions_df, "product_id", "left_semi"
    )
    columns = ("product_id", "suggested_code")
    assert values(
        predict_bricks(inference_df, store.read(BRICK_MODEL_PATH)), *columns
    ) == values(suggestions_df, *columns)


def test_brick_predictions_are_null_without_training_data(spark):
    products_df = spark.createDataFrame(
        [(1, "Rosa", None)], "product_id bigint, combined_product string, label bigint"
    )
    assert values(
        predict_bricks(products_df, train_brick_model(products_df.limit(0)))
    ) == [(1, None, None, None)]


def test_price_model_outperforms_median_baseline(spark, data_dir, store):
    rows = records(subscription_price_model(spark, data_dir, store.root))
    train, test = split_train_test(rows)
    median_price = median(row["price"] for row in train)
    model_mae = mean(abs(row["price"] - row["expected_price"]) for row in test)
    baseline_mae = mean(abs(row["price"] - median_price) for row in test)
    assert model_mae <= 0.6 * baseline_mae
    assert all(0 < row["expected_price"] < float("inf") for row in rows)
    assert values(store.read("reports/price_model_error")) == [
        pytest.approx((len(test), model_mae, baseline_mae), rel=0.01)
    ]

    unseen_df = spark.sql(
        "SELECT 1 subscription_id, 'new' naam_dienst, 'new' relatietype, 'new' landcode"
    )
    assert values(
        with_expected_price(unseen_df, store.read(PRICE_MODEL_PATH)), "expected_price"
    ) == [pytest.approx(median_price, rel=0.05)]


def test_price_predictions_are_null_without_training_data(spark, data):
    data.add("subscriptions", {"netto_prijs": -1.0}, {"netto_prijs": float("nan")})
    assert values(subscription_price_model(spark, data.path)) == [
        (1, None, "estimate", None),
        (2, None, "estimate", None),
    ]


def test_injected_anomalies_rank_first(spark, data):
    rng = random.Random(10)

    def make_delivery_rows(delivery_id, row_count, **overrides):
        return [
            {
                "delivery_id": delivery_id,
                "city_name": rng.choice(["Veen"] * 9 + [None]),
                **overrides,
            }
            for _ in range(row_count)
        ]

    normal_rows = [
        row
        for delivery_id in range(40)
        for row in make_delivery_rows(delivery_id, rng.randint(20, 40))
    ]
    data.add(
        "registry_rows",
        *normal_rows,
        *make_delivery_rows(50, 30, city_name=" "),
        *make_delivery_rows(51, 30, **{KVK: "1,2E+7"}),
        *make_delivery_rows(52, 900),
    )
    scores_df = delivery_anomaly_scores(spark, data.path)
    expected = [
        (50, "blank_city_name"),
        (51, "rows_with_type_findings"),
        (52, "log_row_count"),
    ]
    assert (
        values(scores_df.filter("position <= 3"), "delivery_id", "measure") == expected
    )
    assert values(scores_df.filter("needs_review"), "delivery_id") == [50, 51, 52]


def test_agreement_pattern_counts_match_brute_force(spark):
    rng = random.Random(11)
    rows = [tuple(rng.choices([None, "a", "a", "b"], k=3)) for _ in range(60)]
    expected_counts = Counter(
        sum(
            2**bit
            for bit in range(3)
            if left[bit] is not None and left[bit] == right[bit]
        )
        for left, right in combinations(rows, 2)
    )
    actual_counts = count_pairs_per_pattern(
        spark.createDataFrame(rows, "x string, y string, z string"), ["x", "y", "z"]
    )
    assert actual_counts.tolist() == [expected_counts[pattern] for pattern in range(8)]


def append_check_digit(number):
    digits = f"952{number:09}"
    return digits + str(
        -sum(int(digit) * (1, 3)[index % 2] for index, digit in enumerate(digits)) % 10
    )


def test_corrupted_records_are_linked_to_correct_firm(spark, data, store):
    """Every firm appears in all four sources. One in ten reuses another's name; a third share a dummy KvK number."""
    rng = random.Random(12)
    registry_rows = []
    gln_lines = []
    mutation_lines = ["GLN,Bedrijfsnaam,KvK,Huisnr,Postcode"]
    certificate_rows = []
    for firm in range(150):
        if firm % 10 != 9:
            name = "Kwekerij " + "".join(rng.choices("abcdefghiklmnoprstuv", k=9))
        gln = append_check_digit(firm)
        postcode = f"{2000 + firm} AB"
        kvk = "12345678" if firm % 3 == 0 else f"0{rng.randrange(10**6, 10**7)}"
        address = {
            "street_name": "Dijk",
            "street_number": "7",
            "postal_identification_code": postcode,
            "city_name": "Veen",
        }
        registry_rows.append(
            {GLN: gln, KVK: f"{kvk}.0", "company_name": f"{name} B.V.", **address}
        )
        gln_lines.append(f"{gln};;;;{kvk.lstrip('0')};7;{name.upper()}")
        mutation_lines.append(f'"9,52E+12",{name} BV,{kvk},7,{postcode.lower()}')
        certificate_rows.append(
            make_certificate_row(
                f"C{firm}",
                f"{name[:-3]}x{name[-2:]}\nDijk 7\n{postcode} Veen\n\nNL\n\nNo",
            )
        )
    data.add("registry_rows", *registry_rows)
    data.add(
        "mail_messages",
        make_gln_mail(*gln_lines),
        make_mutation_mail(make_attachment("a.csv", "\n".join(mutation_lines))),
    )
    data.add("fetched_pages", make_certificate_page(*certificate_rows))

    firms_df = company_record_linkage(spark, data.path, store.root)
    firm_id_by_record = dict(values(store.read("firm_links"), "record_id", "firm_id"))
    predicted_id_sets = [
        {
            firm_id_by_record[record_id]
            for record_id in (
                f"registry/{n}",
                f"gln_feed/1/{n}",
                f"mutation/2/1/{n + 1}",
                f"certificate/1/{n}",
            )
        }
        for n in range(1, 151)
    ]
    assert (
        all(len(ids) == 1 for ids in predicted_id_sets)
        and len(set.union(*predicted_id_sets)) == 150
    )
    assert values(firms_df, "gln", "company_name") == [
        (row[GLN], row["company_name"]) for row in registry_rows
    ]


def test_records_are_deduplicated_before_linkage(spark, data, store):
    firms = [
        {
            GLN: append_check_digit(firm),
            KVK: str(10**7 + firm),
            "company_name": f"Kwekerij {firm}",
        }
        for firm in range(10)
    ]
    data.add("registry_rows", *firms * 100)
    data.add("mail_messages")
    data.add("fetched_pages")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))

    assert (
        values(company_record_linkage(spark, data.path, store.root), "registry_records")
        == [100] * 10
    )
    row_counts = [
        ds.dataset(path).count_rows()
        for path in set(checkpoint_dir.glob("step-*")) - existing_checkpoints
    ]
    assert [count for count in row_counts if count > 100] == [1000, 1000]


def test_name_typos_are_corrected_at_any_position(spark):
    def get_deletion_variants(name):
        return {name[:index] + name[index + 1 :] for index in range(len(name) + 1)}

    canonical_name = "kwekerij"
    typos = {
        canonical_name[:index] + inserted + canonical_name[index + num_deleted :]
        for index in range(9)
        for inserted in ("", "x", "xy")
        for num_deleted in (0, 1, 2)
    }
    typos = sorted(typos - {canonical_name} | {"wekerijx", "xkwekeri", "kwekerji"})
    rows = [
        (node, typo, *name_and_count)
        for node, typo in enumerate(typos)
        for name_and_count in ((canonical_name, 2), (typo, 1))
    ]
    names_df = spark.createDataFrame(
        rows, "node long, postcode string, name string, records long"
    )
    actual = values(
        _canonicalize_names(names_df).filter("records = 1"), "postcode", "name"
    )
    assert actual == [
        (
            typo,
            (
                canonical_name
                if get_deletion_variants(typo) & get_deletion_variants(canonical_name)
                else typo
            ),
        )
        for typo in typos
    ]


def test_locations_and_duplicate_registrations_are_linked_to_correct_firm(
    spark, data, store
):
    """Each firm has two locations and all share one holding company. Some register twice or use a dummy KvK number."""
    rng, rows, true_labels = random.Random(13), [], []

    def add_registry_row(firm, site, feed, parent, kvk, **overrides):
        rows.append(
            {
                "feed": feed,
                GLN: append_check_digit(site),
                KVK: kvk,
                "gln_company_address_code_organisation": parent
                and append_check_digit(parent),
                "company_name": "".join(
                    random.Random(firm).choices("abcdefghiklmnoprstuv", k=9)
                ),
                "street_number": "7",
                "postal_identification_code": f"{1000 + site} AB",
                **overrides,
            }
        )
        true_labels.append(firm)

    for firm in range(10, 1500, 10):
        kvk = "12345678" if firm % 50 == 0 else str(rng.randrange(10**7, 10**8))
        add_registry_row(firm, firm, "company", 10, kvk)
        add_registry_row(firm, firm, "company", 10, kvk, street_number="9")
        add_registry_row(firm, firm + 1, "location", firm, None)
        add_registry_row(
            firm,
            firm + 2,
            "location",
            firm if firm % 50 == 0 else 10,
            kvk,
            company_name="Loods",
        )
        if firm % 70 == 0:
            add_registry_row(
                firm, firm + 3, "company", None, kvk, company_name=f"Formerly {firm}"
            )
    data.add("registry_rows", *rows)
    data.add("mail_messages")
    data.add("fetched_pages")

    company_record_linkage(spark, data.path, store.root)
    firm_id_by_record = dict(values(store.read("firm_links"), "record_id", "firm_id"))
    predicted_labels = [
        firm_id_by_record[f"registry/{row_id}"] for row_id in range(1, len(rows) + 1)
    ]
    correct_pairs, predicted_pairs, true_pairs = (
        sum(size * (size - 1) for size in Counter(labels).values())
        for labels in (
            zip(predicted_labels, true_labels),
            predicted_labels,
            true_labels,
        )
    )
    assert (
        correct_pairs / predicted_pairs >= 0.99 and correct_pairs / true_pairs >= 0.98
    )
