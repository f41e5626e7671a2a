"""Test that models beat simple baselines on held-out data and handle small or empty inputs."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from claimcloak.errors import ReleaseError
from claimcloak.models import listing, placeholders, practice_types, queries, specialty
from claimcloak.models.training import cross_fit, fit_logistic
from claimcloak.operators.frames import literal_frame
from claimcloak.sources.warehouse import read_records, read_table
from tests.support import collect_sorted_rows, select


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_affiliation_scores_beat_claim_count_baseline_and_are_deterministic(
    spark, sample_dir, capsys
):
    pairs_sql = """
        SELECT npi, tin, bool_or(ein IS NOT NULL), count(DISTINCT clm_id)
        FROM organisation_records
        LEFT JOIN (SELECT npi, ein, ein AS tin FROM enrollments) USING (npi, tin)
        WHERE npi IS NOT NULL GROUP BY npi, tin
    """
    expected = sorted(select(sample_dir, pairs_sql))
    predictions = collect_sorted_rows(queries.predict_affiliation(spark, sample_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in expected]

    _, _, labels, scores = zip(*predictions, strict=True)
    assert 0 <= min(scores) < max(scores) <= 1
    baseline_auc = area_under_curve(labels, [row[3] for row in expected])
    assert area_under_curve(labels, scores) > baseline_auc + 0.05
    assert "held-out providers" in capsys.readouterr().out
    assert (
        collect_sorted_rows(queries.predict_affiliation(spark, sample_dir))
        == predictions
    )


def test_cross_fit_does_not_leak_labels_within_a_unit(spark):
    def compute_scores(flipped_unit):
        rows = [
            (n // 2, n, n / 10, (n > 20) != (n // 2 == flipped_unit)) for n in range(40)
        ]
        examples_df = literal_frame(
            spark, rows, "unit int, row int, x double, y boolean"
        )
        fit = partial(fit_logistic, features=["x"], outcome="y")
        scored_df = cross_fit(examples_df, "unit", 2, fit, "chance")
        return [probability for *_, probability in collect_sorted_rows(scored_df)]

    original_scores = compute_scores(None)
    flipped_scores = compute_scores(0)
    assert flipped_scores[:2] == pytest.approx(
        original_scores[:2]
    ) and flipped_scores != pytest.approx(original_scores)


def test_listing_forecast_beats_constant_baseline(spark, sample_dir):
    outcomes_sql = """
        SELECT tin, count(DISTINCT bene_id) FILTER (early), count(DISTINCT bene_id) > 10
        FROM (
            SELECT *, clm_thru_dt < '2025-04-01' AND date_trunc('quarter', load_ts) = '2025-01-01'
                   AS early
            FROM records WHERE year(clm_thru_dt) = 2025 AND tin <> '000000000'
        )
        GROUP BY tin HAVING bool_or(early)
    """
    predictions = collect_sorted_rows(queries.predict_listing(spark, sample_dir))
    assert [row[:3] for row in predictions] == sorted(select(sample_dir, outcomes_sql))
    labels, scores = np.array([row[2:] for row in predictions], float).T
    assert np.mean((scores - labels) ** 2) < 0.7 * labels.var()


def test_forecast_ignores_records_loaded_after_march(spark, awkward_dir, tmp_path):
    records_df = read_records(spark, awkward_dir, "clm_thru_dt", "load_ts")
    listing.train_listing_model(records_df, 2024, str(tmp_path))
    snapshot_df = records_df.where(col("load_ts").cast("date") < date(2025, 4, 1))
    full_forecast_df, snapshot_forecast_df = (
        listing.forecast(df, 2025, str(tmp_path)) for df in (records_df, snapshot_df)
    )
    assert (
        collect_sorted_rows(full_forecast_df.drop("listed"))
        == collect_sorted_rows(snapshot_forecast_df.drop("listed"))
        != []
    )


def test_specialty_imputation_beats_top_service_family_baseline(spark, sample_dir):
    top_family_sql = """
        SELECT npi, specialty, first(family ORDER BY lines DESC, family)
        FROM providers
        JOIN (
            SELECT npi, left(service_cd, 1) AS family, count(*) AS lines
            FROM carrier_lines WHERE service_cd IS NOT NULL GROUP BY ALL
        ) USING (npi)
        GROUP BY ALL
    """
    expected = sorted(select(sample_dir, top_family_sql))
    label_counts_by_family = defaultdict(Counter)
    for _, label, family in expected:
        label_counts_by_family[family][label] += label is not None
    predictions = collect_sorted_rows(queries.impute_specialty(spark, sample_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in expected]
    assert {row[2] for row in predictions} <= {row[1] for row in expected} - {None}
    num_correct = sum(label == prediction for _, label, prediction in predictions)
    assert num_correct > 1.1 * sum(
        max(counts.values()) for counts in label_counts_by_family.values()
    )


def test_only_labelled_provider_is_not_predicted_from_its_own_label(spark):
    lines_df = literal_frame(
        spark, [(npi, "A1") for npi in range(12)], "npi int, service_cd string"
    )
    labels = [(npi, "it's rare" if npi == 0 else None) for npi in range(12)]
    providers_df = literal_frame(spark, labels, "npi int, specialty string")
    predictions = collect_sorted_rows(
        specialty.predict_specialties(lines_df, providers_df)
    )
    assert predictions[0] == (0, "it's rare", None)
    assert {prediction for *_, prediction in predictions} == {None, "it's rare"}


def test_practice_clustering_converges_and_is_deterministic(
    spark, sample_dir, database
):
    counts_sql = """
        WITH coded AS (FROM carrier_lines WHERE service_cd <> '' AND tax_num <> '000000000')
        SELECT tax_num, left(service_cd, 1), count(*) FROM coded
        WHERE tax_num IN (SELECT tax_num FROM coded GROUP BY 1 HAVING count(DISTINCT bene_id) > 10)
        GROUP BY ALL
    """
    service_mix = (
        pd.DataFrame(select(sample_dir, counts_sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    profiles = service_mix.div(service_mix.sum(axis=1), axis=0).to_numpy()
    lines_df = read_table(spark, sample_dir, "carrier_lines")
    clustered_rows = collect_sorted_rows(
        practice_types.cluster_practices(lines_df, database)
    )
    tins, line_counts, cluster_ids, distances = map(
        np.array, zip(*clustered_rows, strict=True)
    )

    assert list(tins) == list(service_mix.index) and list(line_counts) == list(
        service_mix.sum(axis=1)
    )
    assert set(cluster_ids) == set(range(12))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(12)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(cluster_ids)), cluster_ids]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.99
    saved_rows = collect_sorted_rows(database.read(practice_types.TYPES_TABLE))
    assert np.array([row[-1] for row in saved_rows]) == pytest.approx(centroids)

    rerun_rows = collect_sorted_rows(
        practice_types.cluster_practices(lines_df.repartition(5), database)
    )
    assert [row[2] for row in rerun_rows] == list(cluster_ids)


def test_clustering_raises_when_not_converged(spark, sample_dir, database, monkeypatch):
    monkeypatch.setattr(practice_types, "FIRST_ITERATIONS", 0)
    monkeypatch.setattr(practice_types, "MAX_STARTS", 1)
    monkeypatch.setattr(practice_types, "MIN_SETTLED_SHARE", 1.0)
    with pytest.raises(ReleaseError, match="settled"):
        practice_types.cluster_practices(
            read_table(spark, sample_dir, "carrier_lines"), database
        )
    assert database.table_names() == []


def test_placeholders_are_detected_by_behaviour_regardless_of_value(spark, sample_dir):
    # Replace the all-zero placeholder with a synthetic TIN that looks valid.
    records_df = read_records(spark, sample_dir, "npi").replace(
        "000000000", "314159265", "tin"
    )
    members_df, providers_df = (
        read_table(spark, sample_dir, name) for name in ("members", "providers")
    )
    ranked_rows = placeholders.rank_placeholders(
        records_df, members_df, providers_df
    ).collect()
    expected_tins = {"314159265", "999999999", "", " " * 9, "UNKNOWN", "unknown"}
    assert {row.tin for row in ranked_rows[: len(expected_tins)]} == expected_tins
    assert {row.tin for row in ranked_rows if row.is_candidate} == expected_tins


@pytest.mark.parametrize("warehouse", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.predict_affiliation,
        queries.predict_listing,
        queries.impute_specialty,
        queries.cluster_practice_types,
        queries.detect_placeholder_identifiers,
    ],
)
def test_models_handle_small_or_empty_training_data(spark, request, warehouse, query):
    rows = query(spark, request.getfixturevalue(warehouse)).collect()
    assert bool(rows) == (warehouse == "awkward_dir")
    assert all(np.isfinite(row.asDict().get("score", 0.0)) for row in rows)
