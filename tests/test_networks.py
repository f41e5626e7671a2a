"""Tests for successors, similar panels and care networks. All keys and identifiers are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.networks import queries
from claimcloak.networks.care import build_care_networks, build_pooled_release
from claimcloak.networks.shared_patients import find_similar_panels
from claimcloak.networks.successors import find_successors
from claimcloak.operators import cohorts
from claimcloak.operators.frames import literal_frame
from tests.support import make_records_df, collect_sorted_rows, select


@pytest.mark.parametrize("max_spread", [3, 30, 256])
def test_successors_match_brute_force_with_hot_providers(spark, max_spread):
    rng = random.Random(4)
    npis_by_tin, start_days = {}, {}
    for index in range(1, 150):
        tin = f"{index:09d}"
        hot_npis = {npi for npi in (0, 1) if rng.random() < 0.7}
        npis_by_tin[tin] = hot_npis | set(
            rng.sample(range(2, 14), rng.randrange(not hot_npis, 5))
        )
        start_days[tin] = rng.randrange(40) * 30 + rng.randrange(2)
    claim_rows = [
        (tin, npi, date(1969, 1, 1) + timedelta(start_days[tin] + day_offset))
        for tin in npis_by_tin
        for npi in npis_by_tin[tin]
        for day_offset in (0, 30)
    ]

    expected = []
    for old_tin in npis_by_tin:
        candidates = [
            (
                -len(npis_by_tin[old_tin] & npis_by_tin[new_tin]),
                start_days[new_tin] - start_days[old_tin] - 30,
                new_tin,
            )
            for new_tin in npis_by_tin
        ]
        eligible = [
            row
            for row in candidates
            if 1 <= row[1] <= 90 and -2 * row[0] >= len(npis_by_tin[old_tin])
        ]
        if eligible:
            negated_overlap, gap_days, new_tin = min(eligible)
            expected.append(
                (
                    old_tin,
                    new_tin,
                    gap_days,
                    -negated_overlap,
                    len(npis_by_tin[old_tin]),
                )
            )
    records_df = literal_frame(
        spark, claim_rows, "tin string, npi bigint, clm_thru_dt date"
    )
    result_df = find_successors(records_df, max_spread=max_spread)
    assert len(expected) > 50 and collect_sorted_rows(result_df) == expected


def test_similar_panels_match_brute_force_with_many_hot_patients(spark):
    rng = random.Random(5)
    panels = {
        f"t{index:02d}": {
            bene_id for bene_id in range(70) if rng.random() < weight / (bene_id + 1)
        }
        for index, weight in enumerate([3, 6, 12, 30] * 12)
    }
    listed_panels = {tin: panel for tin, panel in panels.items() if len(panel) > 10}
    scored_pairs = [
        (
            a,
            b,
            len(listed_panels[a] & listed_panels[b])
            / len(listed_panels[a] | listed_panels[b]),
        )
        for a, b in combinations(listed_panels, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.5]
    result_df = find_similar_panels(make_records_df(spark, panels), max_spread=14)
    assert len(expected) > 50 and collect_sorted_rows(result_df) == expected


def brute_force_networks(panels):
    def get_patients(network, max_panel_size=float("inf")):
        return set().union(
            *(panels[tin] for tin in network if len(panels[tin]) <= max_panel_size)
        )

    networks, is_first_round = {frozenset([tin]) for tin in panels}, True
    while True:
        patients = {network: get_patients(network) for network in networks}
        pool_sizes = {
            network: len(get_patients(network, max_panel_size=10))
            for network in networks
        }
        network_by_tin = {tin: network for network in networks for tin in network}
        for network in networks:
            candidates = [
                (
                    not is_first_round and not pool_sizes[other],
                    -Fraction(overlap**2, len(patients[other])),
                    min(other),
                )
                for other in networks - {network}
                if (overlap := len(patients[network] & patients[other]))
            ]
            if candidates and (is_first_round or 0 < pool_sizes[network] <= 10):
                merged = (
                    network_by_tin[min(network)] | network_by_tin[min(candidates)[2]]
                )
                network_by_tin.update(dict.fromkeys(merged, merged))
        if set(network_by_tin.values()) == networks:
            return networks
        networks, is_first_round = set(network_by_tin.values()), False


def get_member_sets(networks_df):
    tins_by_network = defaultdict(set)
    for row in networks_df.collect():
        tins_by_network[row.network_tin].add(row.tin)
    return set(map(frozenset, tins_by_network.values()))


def test_networks_match_brute_force_when_cohort_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(cohorts, "MAX_COHORTS", 8)
    rng = random.Random(7)
    panels = {
        f"{index:09d}": {-rank for rank in range(1, 7) if rng.random() < 0.8 / rank}
        | set(rng.sample(range(600), rng.choice([1, 1, 2, 3, 12])))
        for index in range(1, 120)
    }
    result_df = build_care_networks(make_records_df(spark, panels), max_spread=4)
    assert get_member_sets(result_df) == brute_force_networks(panels)


def test_similarity_threshold_is_inclusive_for_listed_tins(spark):
    panels = {
        "a": range(12),
        "b": range(4, 16),
        "c": range(9, 21),
        "twin of c": [*range(9, 21), 9, None],
        "unlisted": range(10),
        "000000000": range(12),
    }
    pairs_df = find_similar_panels(make_records_df(spark, panels))
    assert collect_sorted_rows(pairs_df) == [("a", "b", 0.5), ("c", "twin of c", 1.0)]


def test_national_laboratory_and_hot_patient_do_not_merge_local_networks(spark):
    rng = random.Random(6)
    panels = {
        f"{town}{office:08d}": [-1, *rng.sample(range(town * 100, town * 100 + 20), 8)]
        for town in range(1, 6)
        for office in range(6)
    }
    laboratory_panel = {
        "900000000": [bene_id for bene_id in range(100, 600) if bene_id % 3 == 0]
    }
    towns_by_network = defaultdict(set)
    for row in build_care_networks(
        make_records_df(spark, panels | laboratory_panel)
    ).collect():
        assert row.reportable
        if row.tin in panels:
            towns_by_network[row.network_tin].add(row.tin[0])
    assert all(len(towns) == 1 for towns in towns_by_network.values())


@pytest.fixture(scope="module")
def network_rows(spark, sample_dir):
    return queries.care_networks(spark, sample_dir)


@pytest.fixture(scope="module")
def networks(network_rows):
    rows_by_network = defaultdict(list)
    for row in network_rows.collect():
        rows_by_network[row.network_tin].append(row)
    return rows_by_network


def test_networks_match_brute_force_and_only_isolated_pools_are_unreportable(
    network_rows, networks, sample_dir
):
    panels = defaultdict(set)
    for tin, bene_id in select(
        sample_dir, "SELECT tin, bene_id FROM organisation_records"
    ):
        if bene_id is not None:
            panels[tin].add(bene_id)
    assert sorted(row.tin for rows in networks.values() for row in rows) == sorted(
        panels
    )
    assert get_member_sets(network_rows) == brute_force_networks(panels)

    for rows in networks.values():
        tins = {row.tin for row in rows}
        patients = set().union(*(panels[tin] for tin in tins))
        pool = set().union(*(panels[tin] for tin in tins if len(panels[tin]) <= 10))
        expected_summary = (
            min(tins),
            len(tins),
            len(patients),
            len(pool),
            len(pool) > 10,
        )
        assert all(row[1:] == (len(panels[row.tin]), *expected_summary) for row in rows)
        if 0 < len(pool) <= 10:
            assert not any(
                patients & panels[other_tin] for other_tin in panels.keys() - tins
            )


def test_networks_cluster_by_state_without_address_data(networks, sample_dir):
    state_by_tin = dict(
        select(
            sample_dir,
            "SELECT tin, mode(state_cd) FROM records LEFT JOIN members USING (bene_id) GROUP BY 1",
        )
    )
    num_tins = sum(map(len, networks.values()))
    num_in_modal_state = sum(
        max(Counter(state_by_tin[row.tin] for row in rows).values())
        for rows in networks.values()
    )
    assert num_in_modal_state / num_tins > 0.65
    assert max(map(len, networks.values())) < num_tins / 10


def test_pooled_release_covers_nearly_all_suppressed_organisations(
    network_rows, networks
):
    suppressed_counts = {
        tin: sum(row.cnt_bene_id <= 10 for row in networks[tin]) for tin in networks
    }
    expected = [
        (
            python_token(tin, "key/care networks", FULL_MODULUS),
            suppressed_counts[tin],
            first_row.pooled_people,
        )
        for tin, (first_row, *_) in networks.items()
        if first_row.pooled_people > 10
    ]
    published_rows = collect_sorted_rows(
        build_pooled_release(network_rows, Tokenizer("key"))
    )
    assert published_rows == sorted(expected)
    assert sum(row[1] for row in published_rows) > 0.95 * sum(
        suppressed_counts.values()
    )
