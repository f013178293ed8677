"""Evaluate models on held-out rows and on injected patterns. All injected rows are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tendertrace.learning import categories
from tendertrace.plans import models, sql
from tendertrace.storage.store import Store
from tests import seed
from tests.building import contract, make_registry_row, write_tables
from tests.comparing import rows, run_sql
from tests.worked_examples import make_tenders

ML_JOBS = [
    models.category_classifier,
    models.expected_value_model,
    models.supplier_segments,
    models.bidding_communities,
    models.supplier_anomaly_ranking,
]


def test_category_classifier_is_accurate_and_saved_model_is_reusable(
    spark, sample_tables, tmp_path
):
    predictions = models.category_classifier(
        spark, sample_tables, target=tmp_path
    ).collect()
    assert all(row.predicted and 0 <= row.confidence <= 1 for row in predictions)
    accuracy = np.mean(
        [row.predicted == row.category for row in predictions if row.category]
    )
    assert accuracy >= 0.8

    snapshot = Store(spark, tmp_path).snapshot()
    assert snapshot.read("category_accuracy").first().accuracy == pytest.approx(
        accuracy
    )
    subjects = spark.createDataFrame(
        [("Compra de hortaliças",), ("COMPRA DE HORTALIÇAS",)], "subject string"
    )
    lower, upper = rows(
        categories.predict(
            PipelineModel.load(snapshot.notes["category_model"]), subjects
        ).drop("subject")
    )
    assert lower == upper


def test_expected_value_model_outperforms_geometric_mean_baseline(
    spark, sample_tables, tmp_path
):
    predictions = models.expected_value_model(
        spark, sample_tables, target=tmp_path
    ).collect()
    [(mean_log_value,)] = run_sql(sql.get_statement("mean_log_value"), sample_tables)[1]
    log_values = np.log([float(row.total_value) for row in predictions])
    log_ratios = np.array([row.log_ratio for row in predictions])
    assert log_ratios == pytest.approx(
        log_values - np.log([row.expected_value for row in predictions])
    )

    rmse = math.sqrt(np.mean(log_ratios**2))
    assert rmse <= 0.85 * math.sqrt(np.mean((log_values - mean_log_value) ** 2))
    assert Store(spark, tmp_path).read(
        "price_error"
    ).first().rms_log_ratio == pytest.approx(rmse)


def test_category_and_value_predictions_have_no_target_leakage(spark, tmp_path):
    facts = [
        contract(
            "only example",
            "a",
            "s",
            100,
            "2025-01-01",
            subject="paper",
            category="Office",
        ),
        contract(
            "dear", "a", "s", 10_000, "2026-01-01", subject="paper", category="Works"
        ),
        contract("blank", "a", "s", 1, "2026-01-01", method_id=None),
    ]
    tables = write_tables(tmp_path, facts=facts)
    assert rows(models.category_classifier(spark, tables), "predicted") == [
        ("Office",),
        ("Office",),
    ]
    predicted_values = [
        row.expected_value
        for row in models.expected_value_model(spark, tables).collect()
    ]
    assert predicted_values == pytest.approx([100, 100])
    assert rows(models.supplier_segments(spark, tables), "n_contracts", "segment") == [
        (3, 0)
    ]


def test_empty_training_set_yields_no_predictions(spark, seed_tables):
    assert (
        rows(models.category_classifier(spark, seed_tables), "predicted", "confidence")
        == [(None, None)] * 10
    )
    assert models.expected_value_model(spark, seed_tables).isEmpty()


def test_segments_explain_most_of_the_variance(spark, sample_tables, tmp_path):
    suppliers = models.supplier_segments(
        spark, sample_tables, target=tmp_path
    ).collect()
    features = np.array(
        [
            [*np.log([s.n_contracts, s.n_agencies, s.mean_value]), s.small_share]
            for s in suppliers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([supplier.segment for supplier in suppliers])
    assert set(segments) <= set(range(6))
    within_cluster_sse = sum(
        ((features[segments == s] - features[segments == s].mean(axis=0)) ** 2).sum()
        for s in set(segments)
    )
    assert within_cluster_sse <= 0.4 * (features**2).sum()
    assert dict(
        rows(Store(spark, tmp_path).read("segment_centres"), "segment", "n_suppliers")
    ) == Counter(segments)


def test_bidding_rings_stay_separate_despite_shared_hub_bidder(spark, tmp_path):
    rng = Random(0)
    rings = [[f"ring{ring}-{member}" for member in range(4)] for ring in range(5)]
    tenders = [
        [*ring, f"passer-by {rng.random()}", *["giant"] * (tender_index < 2)]
        for ring in rings
        for tender_index in range(6)
    ]
    tenders.append(rings[0])
    bids = [
        {
            "tender_id": str(tender_id),
            "supplier_id": bidder,
            "won": bidder == bidders[tender_id % 4],
        }
        for tender_id, bidders in enumerate(tenders)
        for bidder in bidders
    ]
    suppliers = [
        {"supplier_id": name} for name in ("silent partner", "ring0-3", "idle")
    ]
    manual_links = [{"src": "ring0-3", "dst": "silent partner"}]
    tables = write_tables(
        tmp_path, bids=bids, suppliers=suppliers, manual_links=manual_links
    )

    rows_by_supplier = {
        row.supplier_id: row
        for row in models.bidding_communities(spark, tables).collect()
    }
    communities = [
        {rows_by_supplier[member].community_id for member in ring} for ring in rings
    ]
    assert all(len(labels) == 1 for labels in communities) and len(
        set.union(*communities)
    ) == len(rings)
    partner = rows_by_supplier["silent partner"]
    assert {partner.community_id} == communities[0]
    assert (
        partner.n_joint_tenders,
        partner.n_joint_wins,
        partner.n_closed_tenders,
    ) == (7, 7, 1)
    assert all(
        row.community_size == 1
        for name, row in rows_by_supplier.items()
        if name.startswith(("passer-by", "idle"))
    )


def test_supplier_with_all_risk_indicators_ranks_first(spark, tmp_path):
    ids = [f"{number:08d}000100" for number in range(30)]
    anomalous_id, linked_id = ids[17], ids[3]
    facts = [
        contract(f"usual {tax_id}", seed.INSTITUTE, tax_id, 50_000, "2026-01-01")
        for tax_id in ids[1:]
    ]
    facts += [
        contract(f"piece {day}", seed.INSTITUTE, anomalous_id, 9900, f"2026-02-0{day}")
        for day in range(1, 6)
    ]
    tables = seed.TABLES | {
        "facts": facts,
        "suppliers": [{"supplier_id": tax_id} for tax_id in ids],
        "registry": [
            make_registry_row(tax_id, "A", "1") for tax_id in (anomalous_id, linked_id)
        ],
        "bids": [
            {"tender_id": "t", "supplier_id": tax_id, "won": tax_id == anomalous_id}
            for tax_id in ids[1:]
        ],
    }
    ranking = (
        models.supplier_anomaly_ranking(spark, write_tables(tmp_path, **tables))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in ranking] == list(range(1, 31))
    assert [row.supplier_id for row in ranking[:2]] == [anomalous_id, linked_id]
    assert (ranking[-1].supplier_id, ranking[-1].score, ranking[-1].main_reason) == (
        ids[0],
        0,
        None,
    )


@pytest.mark.parametrize("job", ML_JOBS)
def test_edge_case_and_empty_tables_yield_one_valid_row_per_key(
    spark, awkward_tables, empty_tables, job
):
    assert job(spark, empty_tables).isEmpty()
    actual = rows(job(spark, awkward_tables))
    assert len({row[0] for row in actual}) == len(actual) > 0
    assert all(
        math.isfinite(value)
        for row in actual
        for value in row
        if isinstance(value, float)
    )


def test_term_outside_top_thousand_affects_predicted_price(spark, tmp_path):
    common_terms = " ".join(f"w{number}" for number in range(1500))
    facts = [
        contract(str(n), "a", "s", 100, "2025-01-01", subject=common_terms)
        for n in range(80)
    ]
    facts += [
        contract(
            f"gold {n}", "a", "s", 10**6, "2025-01-01", subject=f"{common_terms} gold"
        )
        for n in range(40)
    ]
    facts += [
        contract(subject[-4:], "a", "s", 1, "2026-01-01", subject=subject)
        for subject in (common_terms, f"{common_terms} gold")
    ]
    prices = dict(
        rows(
            models.expected_value_model(spark, write_tables(tmp_path, facts=facts)),
            "contract_id",
            "expected_value",
        )
    )
    assert prices["gold"] > 100 * prices["1499"]


def test_bipartite_graph_converges_to_one_community(spark, tmp_path):
    bidder_pairs = [[f"left {a}", f"right {b}"] for a in range(3) for b in range(4)]
    result = models.bidding_communities(
        spark, write_tables(tmp_path, bids=make_tenders(*bidder_pairs * 2))
    )
    assert set(rows(result, "community_id", "community_size")) == {("left 0", 7)}
