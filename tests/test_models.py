import json
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starloom.models import queries
from starloom.models.clusters import cluster_customers
from starloom.models.delivery_delay import DeliveryDelay
from starloom.models.demand import fit_demand
from starloom.models.identity import build_identity_groups
from starloom.models.return_risk import ReturnRisk
from starloom.operators.frames import literal_table
from starloom.sources.feed import texts
from tests.support import collect_multiset, collect_by_key, make_feed, run_spec_query


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def run_spec_as_pandas(statement, data_dir):
    return run_spec_query(statement, data_dir).to_pandas(date_as_object=False)


def test_approx_active_customers_is_within_five_percent(spark, data_dir):
    lines = run_spec_as_pandas("sold_lines", data_dir)
    dates = lines.order_date.dt
    grouping_sets = {
        "month_region": (dates.strftime("%Y-%m"), lines.region),
        "quarter_region": (
            dates.strftime("%Y-Q") + dates.quarter.astype(str),
            lines.region,
        ),
        "year": (dates.strftime("%Y"), ""),
        "total": ("", ""),
    }
    expanded = pd.concat(
        lines.assign(cut=name, period=period, region=region)
        for name, (period, region) in grouping_sets.items()
    )
    exact = expanded.groupby(["cut", "period", "region"]).customer_id.agg(
        ["size", "nunique"]
    )
    estimates = queries.approx_active_customers(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact.index)
    for *group, line_count, approx_customers in estimates:
        exact_lines, exact_customers = exact.loc[tuple(group)]
        assert (
            line_count == exact_lines
            and abs(approx_customers - exact_customers) <= 0.05 * exact_customers
        )


def test_approx_thresholds_are_within_one_percent_rank_error(spark, data_dir):
    orders = run_spec_as_pandas("delivered_orders", data_dir)
    estimates = queries.approx_segment_thresholds(spark, data_dir).collect()
    assert len(estimates) == 2 * (orders.annee.nunique() + 1)
    for period, percentile, client_count, threshold in estimates:
        period_orders = (
            orders if period == "all" else orders[orders.annee == int(period)]
        )
        revenues = period_orders.groupby("id_client").montant_ttc.sum()
        assert client_count == len(revenues)
        assert (revenues < threshold).sum() <= (percentile + 1) / 100 * client_count + 1
        assert (revenues <= threshold).sum() >= (
            percentile - 1
        ) / 100 * client_count - 1


def test_only_well_formed_emails_and_phones_with_digits_link_accounts(spark, tmp_path):
    # Synthetic email addresses and phone numbers.
    accounts = [
        ("C3", " Ana@Mail.test", None),
        ("C2", "ana@mail.test", "00-12"),
        ("c1", "broken", "0 012"),
        ("C4", "broken", "12"),
        ("C5", None, "none"),
        ("C6", None, "none"),
        ("NA", "ana@mail.test", "12"),
    ]
    clients = [
        dict(id_client=client, email=email, telephone=phone)
        for client, email, phone in accounts
    ]
    groups = build_identity_groups(
        make_feed(spark, tmp_path, raw_clients=clients)["raw_clients"]
    )
    singletons = {client: (client, 1) for client in ("C4", "C5", "C6")}
    assert (
        collect_by_key(groups, "id_client", "master_id", "group_size")
        == dict.fromkeys(["C3", "C2", "c1"], ("C2", 3)) | singletons
    )


@pytest.mark.parametrize(
    "outcomes, risks",
    [
        ({"Tea": [0], "Rugs": [0]}, {"Tea": 0.25, "Rugs": 0.25}),
        ({"Tea": [0, 0, 0, 1]}, {"Tea": 0.25}),
        ({"Tea": [0] * 300, "Rugs": [1] * 300}, {"Tea": 0.02, "Rugs": 0.98}),
    ],
)
def test_return_risk_is_valid_probability_on_degenerate_training_data(
    spark, outcomes, risks
):
    schema = texts("category", "sub_category", "payment_method") | dict(
        discount_rate="decimal(5,4)", is_returned="int"
    )
    rows = [
        ("Home", sub_category, "Wallet", 0, label)
        for sub_category, labels in outcomes.items()
        for label in labels
    ]
    lines = literal_table(spark, schema, rows)
    scores = (
        ReturnRisk.fit(lines).score(lines).select("sub_category", "return_probability")
    )
    assert dict(scores.collect()) == pytest.approx(risks, abs=0.019)


def test_delay_model_is_robust_to_outliers_and_scores_unseen_carriers(spark):
    schema = {
        **texts("shipping_company", "delivery_region"),
        "order_date": "date",
        "delivery_delay_days": "int",
    }

    def make_deliveries(delays):
        return literal_table(
            spark,
            schema,
            [(carrier, "Nord", date(2025, 1, 6), delay) for carrier, delay in delays],
        )

    model = DeliveryDelay.fit(
        make_deliveries([("Swift", 2), ("Slow", 6)] * 100 + [("Swift", 300)])
    )
    scored_df = model.score(make_deliveries([("Swift", 0), ("Slow", 0), ("New", 0)]))
    assert collect_by_key(scored_df, "shipping_company", "predicted_days") == {
        "Swift": 2,
        "Slow": 6,
        "New": 4,
    }
    single_carrier_df = make_deliveries([("Swift", 1), ("Swift", 3), ("Swift", 9)])
    assert collect_multiset(
        DeliveryDelay.fit(single_carrier_df).score(single_carrier_df), "predicted_days"
    ) == {(3,): 3}


def test_demand_coefficients_match_numpy(spark, data_dir):
    orders = run_spec_as_pandas("wide_orders", data_dir)
    days = run_spec_as_pandas("ventes_dim_temps", data_dir)
    days = days.set_index("date_complete").sort_index()[
        orders.date_complete.min() : orders.date_complete.max()
    ]
    design_matrix = np.column_stack(
        [
            np.ones(len(days)),
            np.arange(len(days)),
            days.est_weekend,
            days.periode_ramadan,
        ]
    )
    fits = queries.ramadan_demand_model(spark, data_dir).collect()
    assert sorted(fit["categorie"] for fit in fits) == sorted(orders.categorie.unique())
    for category, day_count, *fit_stats in fits:
        daily_quantity = (
            orders[orders.categorie == category]
            .groupby("date_complete")
            .quantite_vendue.sum()
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design_matrix, daily_quantity.reindex(days.index, fill_value=0)
        )
        assert day_count == len(days)
        assert fit_stats == pytest.approx(
            [*coefficients, np.sqrt(rss / len(days))], rel=1e-9
        )


def test_demand_coefficients_are_null_without_ramadan_days(spark):
    days = [("Mode", date(2025, 6, 1) + timedelta(i), i, i % 5) for i in range(40)]
    schema = {
        "categorie": "string",
        "day": "date",
        "days_elapsed": "int",
        "quantity": "bigint",
    }
    fit = fit_demand(literal_table(spark, schema, days))
    assert fit.collect() == [("Mode", 40, None, None, None, None, None)]


def test_clusters_are_deterministic_with_lower_inertia_than_fixed_segments(
    spark, data_dir
):
    clustered_df = queries.customer_value_clusters(spark, data_dir)
    lines = run_spec_as_pandas("sold_lines", data_dir)
    rfm = lines.groupby("customer_id").agg(
        recency_days=(
            "order_date",
            lambda dates: (lines.order_date.max() - dates.max()).days,
        ),
        order_count=("order_id", "nunique"),
        revenue=("total_amount", "sum"),
    )
    assert collect_by_key(clustered_df, "customer_id", *rfm.columns) == {
        row[0]: row[1:] for row in rfm.itertuples()
    }
    cluster_labels = pd.Series(
        collect_by_key(clustered_df, "customer_id", "cluster_no")
    )
    features = np.log1p(rfm.astype(float))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(cluster_labels) < compute_inertia(
        lines.groupby("customer_id").segment_client.first()
    )
    assert list(
        rfm.revenue.astype(float).groupby(cluster_labels).mean().sort_values().index
    ) == [3, 2, 1]
    assert collect_multiset(
        queries.customer_value_clusters(spark, data_dir)
    ) == collect_multiset(clustered_df)


@pytest.mark.parametrize(
    "revenues", [["5", "5"], ["9", "5", "5"], ["900", "5.01", "5", "5"]]
)
def test_cluster_count_equals_distinct_points_up_to_three(spark, revenues):
    schema = {
        "customer_id": "bigint",
        "recency_days": "int",
        "order_count": "bigint",
        "revenue": "decimal(18,2)",
    }
    profiles = literal_table(
        spark,
        schema,
        [(i, 0, 1, Decimal(revenue)) for i, revenue in enumerate(revenues)],
    )
    expected = {i: revenues.index(revenue) + 1 for i, revenue in enumerate(revenues)}
    assert (
        collect_by_key(cluster_customers(profiles), "customer_id", "cluster_no")
        == expected
    )


def test_models_preserve_effect_of_rare_value_in_high_cardinality_feature(spark):
    columns = (
        "string(id DIV 20) AS name",
        "int(id % 20 = 0) AS is_returned",
        "2 AS days",
    )
    common_df = spark.range(120_000).selectExpr(*columns)
    train_df = common_df.union(
        spark.range(12).selectExpr("'rare'", "1", "300")
    ).selectExpr(
        *(
            "name",
            "is_returned",
            "days AS delivery_delay_days",
            "name AS sub_category",
            "name AS shipping_company",
        ),
        *("'Home' AS category", "'Wallet' AS payment_method", "0BD AS discount_rate"),
        *("'Nord' AS delivery_region", "DATE '2025-01-06' AS order_date"),
    )
    scoring_df = train_df.where(
        "name IN ('rare', '5999') AND is_returned = 1"
    ).distinct()
    risks = collect_by_key(
        ReturnRisk.fit(train_df).score(scoring_df), "name", "return_probability"
    )
    assert risks["5999"] == pytest.approx(0.05, abs=0.001) and risks["rare"] > 0.25
    assert collect_by_key(
        DeliveryDelay.fit(train_df).score(scoring_df), "name", "predicted_days"
    ) == {"5999": 2, "rare": 300}
