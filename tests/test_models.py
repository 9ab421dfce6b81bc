"""Tests that ML jobs beat their baselines on held-out rows and do not leak those rows into training."""

import math
from collections import defaultdict
from datetime import datetime
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from outfall.models.address_matching import address_match_model
from outfall.models.anomalies import read_anomaly_scores
from outfall.models.resolution import premises_resolution
from outfall.models.seasons import seasonal_profile_clusters
from outfall.models.unit_types import unit_type_model
from outfall.models.use_estimates import monthly_use_forecast, winter_average_estimate
from outfall.plans.addresses.standard import standard_addresses
from outfall.plans.usage.monthly import account_monthly_use
from outfall.sources.schemas import ACCOUNT, READ_COLUMNS, SCHEMAS
from outfall.sources.tables import read_table
from tests.support import to_multiset, lot, collect_records, get_sql_rows, table_rows

ESTIMATES = [
    (unit_type_model, "score"),
    (monthly_use_forecast, "predicted_use"),
    (winter_average_estimate, "estimate"),
    (seasonal_profile_clusters, "cluster_no"),
    (address_match_model, "score"),
    (read_anomaly_scores, "score"),
]


def load_tables_with_overrides(spark, folder, table_name, **column_exprs):
    """Load all tables from the folder, overriding columns of one table with SQL expressions."""
    tables = {name: read_table(spark, folder, name) for name in SCHEMAS}
    return tables | {
        table_name: tables[table_name].withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )
    }


def index_by_key(rows, column, keys=ACCOUNT):
    return {tuple(row[key] for key in keys): row[column] for row in rows}


def median_absolute_error(rows, label_col, prediction_col):
    return median(
        abs(float(row[label_col]) - float(row[prediction_col])) for row in rows
    )


def test_unit_type_model_separates_classes(spark, sample):
    rows = collect_records(unit_type_model(spark, sample))
    non_residential_scores, residential_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if row["held_out"] and row["unit_type"] == unit_type
            ]
        )
        for unit_type in ("NON-RESIDENTIAL", "RESIDENTIAL")
    )
    assert (non_residential_scores[:, None] > residential_scores).mean() >= 0.8
    assert all(
        (row["predicted_type"] == "NON-RESIDENTIAL") == (row["score"] >= 0.5)
        for row in rows
    )

    relabelled_tables = load_tables_with_overrides(
        spark, sample, "lots", misc_2="if(lot_no % 5 = 0, 'COMMERCIAL', misc_2)"
    )
    assert index_by_key(
        collect_records(unit_type_model(spark, relabelled_tables)), "score"
    ) == pytest.approx(index_by_key(rows, "score"))


def test_forecast_beats_carry_forward_baseline(spark, sample):
    rows = collect_records(monthly_use_forecast(spark, sample))
    monthly_rows = sorted(row[:5] for row in get_sql_rows(sample, account_monthly_use))
    assert index_by_key(rows, "carried_use") == {
        row[:2]: row[4] for row in monthly_rows if row[2:4] < (2024, 8)
    }
    eval_rows = [row for row in rows if row["actual_use"] is not None]
    assert index_by_key(eval_rows, "actual_use").items() <= {
        (row[:2], row[4]) for row in monthly_rows if row[2:4] == (2024, 8)
    }
    assert median_absolute_error(
        eval_rows, "actual_use", "predicted_use"
    ) < 0.9 * median_absolute_error(eval_rows, "actual_use", "carried_use")

    perturb_future_expr = (
        "if(reading_year * 100 + reading_period >= 202408, 777, consumption)"
    )
    rerun_rows = collect_records(
        monthly_use_forecast(
            spark,
            load_tables_with_overrides(
                spark, sample, "meter_reads", consumption=perturb_future_expr
            ),
        )
    )
    assert index_by_key(rerun_rows, "predicted_use") == pytest.approx(
        index_by_key(rows, "predicted_use")
    )


def test_winter_estimate_halves_flat_default_error(spark, sample):
    rows = collect_records(winter_average_estimate(spark, sample))
    eval_rows = [
        row | {"flat": 5}
        for row in rows
        if row["held_out"] and (row["stored_average"] or 0) > 0
    ]
    assert (
        median_absolute_error(eval_rows, "stored_average", "estimate")
        <= median_absolute_error(eval_rows, "stored_average", "flat") / 2
    )

    perturbed_tables = load_tables_with_overrides(
        spark,
        sample,
        "winter_averages",
        winter_average="if(cust_no % 5 = 0, 777, winter_average)",
    )
    rerun_rows = collect_records(winter_average_estimate(spark, perturbed_tables))
    assert index_by_key(rerun_rows, "estimate") == pytest.approx(
        index_by_key(rows, "estimate")
    )


def test_address_matches_agree_with_held_out_labels(spark, sample):
    rows = collect_records(address_match_model(spark, sample))
    eval_rows = [
        row for row in rows if row["held_out"] and row["same_premises"] is not None
    ]
    assert (
        np.mean([row["predicted_same"] == row["same_premises"] for row in eval_rows])
        >= 0.9
    )

    flip_labels_expr = "if(review_id % 5 = 0, NOT same_premises, same_premises)"
    swapped_tables = load_tables_with_overrides(
        spark,
        sample,
        "address_reviews",
        lot_no_a="lot_no_b",
        lot_no_b="lot_no_a",
        same_premises=flip_labels_expr,
    )
    rerun_rows = collect_records(address_match_model(spark, swapped_tables))
    assert index_by_key(rerun_rows, "score", ["review_id"]) == pytest.approx(
        index_by_key(rows, "score", ["review_id"])
    )


def test_premises_match_held_out_labels_and_group_identical_addresses(spark, sample):
    premises_by_lot = {
        row["lot_no"]: row["premises_id"]
        for row in collect_records(premises_resolution(spark, sample))
    }
    correct_by_label = defaultdict(list)
    for review_id, lot_a, lot_b, label, _ in table_rows(sample, "address_reviews"):
        if review_id % 5 == 0 and lot_a in premises_by_lot and lot_b in premises_by_lot:
            correct_by_label[label].append(
                (premises_by_lot[lot_a] == premises_by_lot[lot_b]) == label
            )
    assert min(np.mean(correct_by_label[True]), np.mean(correct_by_label[False])) >= 0.9

    complete_address_lots = {
        row[0] for row in table_rows(sample, "lots") if None not in row[1:4]
    }
    premises_by_address = {}
    for lot_no, *address in get_sql_rows(sample, standard_addresses):
        if lot_no in complete_address_lots and all(address):
            assert (
                premises_by_address.setdefault(tuple(address), premises_by_lot[lot_no])
                == premises_by_lot[lot_no]
            )


def test_incomplete_address_matches_one_premises_without_merging_others(
    spark, make_folder, sample
):
    # The addresses and their typos are synthetic.
    north_lots = [
        lot(1, directional="N"),
        lot(2, "1", "Alder Street Apt 4", "North"),
        lot(3, "1", "Adler St", "N"),
        lot(4),
    ]
    other_lots = [
        lot(5, directional="S"),
        lot(6, "2", directional="N"),
        lot(7, "1", "Alder St", "N", "Far Bay", "09000"),
    ]
    folder = make_folder(
        lots=[*north_lots, *other_lots, lot(8, "", ""), lot(9, "", "")],
        address_words=table_rows(sample, "address_words"),
    )
    assert to_multiset(premises_resolution(spark, folder)) == to_multiset(
        (n, 1, 4) if n < 5 else (n, n, 1) for n in range(1, 10)
    )


def test_address_variant_matches_regardless_of_sort_distance(
    spark, make_folder, sample
):
    # Synthetic addresses and typos. The other streets sort between the two variants by both forward and reversed name.
    intervening_lots = [
        lot(lot_no, name=f"{letter * 6} St") for lot_no, letter in enumerate("GHJKL", 3)
    ]
    folder = make_folder(
        lots=[
            lot(1, name="Fairwood St"),
            lot(2, name="Pairwoot St"),
            *intervening_lots,
        ],
        address_words=table_rows(sample, "address_words"),
    )
    assert to_multiset(premises_resolution(spark, folder)) == to_multiset(
        (n, 1, 2) if n < 3 else (n, n, 1) for n in range(1, 8)
    )


def test_logs_convergence_warning_at_iteration_limit(spark, sample, caplog):
    unit_type_model(spark, sample, max_passes=1)
    assert "may not have settled" in caplog.text


def test_clusters_group_similar_profiles(spark, sample):
    usage_by_account = defaultdict(lambda: defaultdict(list))
    for cust_no, cust_sequence, _, period, usage, *_ in get_sql_rows(
        sample, account_monthly_use
    ):
        usage_by_account[cust_no, cust_sequence][period].append(float(usage))
    medians = {
        account: np.array(
            [max(median(usage_by_period[period]), 0) for period in range(1, 13)]
        )
        for account, usage_by_period in usage_by_account.items()
        if len(usage_by_period) == 12
    }
    profiles = {
        account: values / values.sum()
        for account, values in medians.items()
        if values.sum() > 0
    }

    rows = collect_records(seasonal_profile_clusters(spark, sample))
    winter_shares = {
        account: profile[[11, 0, 1, 2]].sum() for account, profile in profiles.items()
    }
    assert index_by_key(rows, "winter_share") == pytest.approx(winter_shares)
    clusters = index_by_key(rows, "cluster_no")
    points = np.array([profiles[account] for account in clusters])
    labels = np.array(list(clusters.values()))
    assert set(labels) == {0, 1, 2, 3}
    within_cluster_variance = sum(
        points[labels == label].var(axis=0).sum() * np.mean(labels == label)
        for label in range(4)
    )
    assert within_cluster_variance <= 0.75 * points.var(axis=0).sum()


def test_every_read_is_scored_once(spark, awkward):
    scored_df = read_anomaly_scores(spark, awkward).filter("score BETWEEN 0 AND 1")
    assert to_multiset(scored_df.select(READ_COLUMNS)) == to_multiset(
        table_rows(awkward, "meter_reads")
    )


def test_flags_anomalies_but_not_seasonality_or_high_usage_accounts(spark, make_folder):
    # Synthetic anomalies: a leak, a stuck meter, summer usage in January, a negative read and a missing read.
    anomalies = {(1, 5): 900, (2, 7): 0, (3, 1): 160, (4, 2): -5, (5, 3): None}
    reads = []
    for customer in range(30):
        for year in (2022, 2023):
            for period in range(1, 13):
                baseline = (
                    10 * (customer + 1) * (4 if period in (7, 8) else 1)
                    + (customer + period) % 3
                )
                usage = (
                    anomalies.get((customer, period), baseline)
                    if year == 2023
                    else baseline
                )
                reads.append(
                    (
                        customer,
                        1,
                        usage,
                        period,
                        year,
                        datetime(year, period, 1),
                        customer,
                    )
                )
    first_read = (99, 1, 99_999, 1, 2023, datetime(2023, 1, 1), 99)
    accounts = [(customer, 1, 1, 4, "ACTIVE") for customer in (*range(30), 99)]
    scored_df = read_anomaly_scores(
        spark,
        make_folder(lots=[lot(1)], accounts=accounts, meter_reads=[*reads, first_read]),
    )
    assert to_multiset(
        scored_df.filter("score >= 0.5").select("cust_no", "finding")
    ) == to_multiset(
        [
            (1, "TOO_HIGH"),
            (2, "TOO_LOW"),
            (3, "TOO_HIGH"),
            (4, "NEGATIVE"),
            (5, "MISSING"),
            (99, "TOO_HIGH"),
        ]
    )


@pytest.fixture
def single_home(make_folder):
    return make_folder(
        lots=[lot(1, category="SINGLE FAMILY"), (2, *[None] * 8)],
        accounts=[(1, 1, 1, 4, "ACTIVE")],
        meter_reads=[(1, 1, 3, period, 2020, None, None) for period in range(1, 13)],
        address_reviews=[(1, 1, 2, True, None)],
    )


@pytest.mark.parametrize("tables", ["single_home", "awkward"])
@pytest.mark.parametrize(("job", "column"), ESTIMATES)
def test_every_row_gets_valid_estimate_on_sparse_or_dirty_data(
    request, spark, job, column, tables
):
    values = [
        row[column]
        for row in collect_records(job(spark, request.getfixturevalue(tables)))
    ]
    assert values
    assert all(math.isfinite(value) and value >= 0 for value in values)
