"""Check the predefined queries on the sample tables against SQL or brute-force references."""

import math
from bisect import bisect_left, bisect_right

import pytest

from taktwerk.operators.cycles import CycleRules, compute_cycle_times
from taktwerk.operators.timeline import Timeline
from taktwerk.plans import (
    cycles,
    cycles_sql,
    durations,
    durations_sql,
    measurements,
    measurements_sql,
    models,
    models_sql,
    purchasing,
    purchasing_sql,
    signals,
    signals_sql,
)
from taktwerk.runtime.scratch import materialize
from taktwerk.sources.tables import read_table
from tests import brute_force
from tests.builders import read_files_recursively
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    only_plans_that_scale,
    physical_plan,
    table_to_rows,
    run_sql,
)

EXPECTED_SQL = {
    signals.rising_edges: signals_sql.RISING_EDGES,
    signals.debounced_edges: signals_sql.DEBOUNCED_EDGES,
    signals.signal_health: signals_sql.SIGNAL_HEALTH,
    signals.signal_snapshot_upsert: signals_sql.SIGNAL_SNAPSHOT,
    cycles.cycle_times_fifo: cycles_sql.FIFO_CYCLES,
    cycles.cycle_times_lifo: cycles_sql.LIFO_CYCLES,
    cycles.cycle_times_debounced_bounded: cycles_sql.DEBOUNCED_BOUNDED_CYCLES,
    cycles.cycle_event_sequence: cycles_sql.EVENT_SEQUENCE,
    cycles.machine_cycle_breakdown: cycles_sql.CYCLE_BREAKDOWN,
    cycles.open_starts_fifo: cycles_sql.FIFO_OPEN_STARTS,
    cycles.open_starts_lifo: cycles_sql.LIFO_OPEN_STARTS,
    cycles.latest_open_starts: cycles_sql.LATEST_OPEN_STARTS,
    cycles.pairing_balance: cycles_sql.PAIRING_BALANCE,
    cycles.pairing_policy_comparison: cycles_sql.POLICY_COMPARISON,
    cycles.clean_cycles: cycles_sql.CLEAN_CYCLES,
    cycles.daily_cycle_summary: cycles_sql.DAILY_CYCLE_SUMMARY,
    cycles.resume_cycles_weekly: cycles_sql.WEEKLY_CYCLES,
    cycles.late_delivery_backfill: cycles_sql.BACKFILL_CHANGES,
    durations.daily_duration_bands: durations_sql.DAILY_BANDS,
    durations.duration_outliers: durations_sql.OUTLIERS,
    durations.daily_duration_drift: durations_sql.DAILY_DRIFT,
    durations.duration_file_store: durations_sql.STORED_DURATIONS,
    durations.trim_refresh_late_rows: durations_sql.REFRESHED_TRIM,
    measurements.measurement_header_tokens: measurements_sql.HEADER_TOKENS,
    measurements.column_stats: measurements_sql.COLUMN_STATS,
    measurements.column_monotonicity: measurements_sql.COLUMN_MONOTONICITY,
    measurements.column_types_full_and_head: measurements_sql.FULL_AND_HEAD_TYPES,
    measurements.feature_catalog_by_line: measurements_sql.CATALOGS_BY_LINE,
    measurements.supported_feature_pairs: measurements_sql.SUPPORTED_PAIRS,
    measurements.process_daily_readings: measurements_sql.DAILY_READINGS,
    models.condfreq_fit: models_sql.FITTED_MODEL,
    models.condfreq_marginals: models_sql.MARGINALS,
    models.condfreq_distributions: models_sql.DISTRIBUTIONS,
    models.condfreq_class_scoring: models_sql.CLASS_SCORES,
    models.condfreq_model_merge: models_sql.MERGED_MODEL,
    models.condfreq_by_line: models_sql.MODELS_BY_LINE,
    models.impute_missing_readings: models_sql.IMPUTED_READINGS,
    models.unlikely_readings: models_sql.UNLIKELY_READINGS,
    models.condfreq_daily_backtest: models_sql.DAILY_BACKTEST,
    models.condfreq_alpha_validation: models_sql.SMOOTHING_LOSSES,
    models.feature_pair_screening: models_sql.PAIR_SCREENING,
    models.continuous_feature_prediction: models_sql.BINNED_DISTRIBUTION,
    purchasing.item_master_export: purchasing_sql.ITEM_MASTER,
    purchasing.category_master_export: purchasing_sql.CATEGORY_MASTER,
    purchasing.supplier_master_export: purchasing_sql.SUPPLIER_MASTER,
    purchasing.maker_master_export: purchasing_sql.MAKER_MASTER,
    purchasing.site_purchasing_export: purchasing_sql.SITE_RECORDS,
    purchasing.unapproved_requests_export: purchasing_sql.UNAPPROVED_REQUESTS,
    purchasing.source_column_list: purchasing_sql.COLUMN_LIST,
    purchasing.item_page_index: purchasing_sql.PAGE_INDEX,
    purchasing.item_master_enriched: purchasing_sql.ENRICHED_ITEMS,
    purchasing.item_master_upsert: purchasing_sql.CURRENT_ITEMS,
    purchasing.site_spend_by_category: purchasing_sql.SPEND_BY_CATEGORY,
    purchasing.purchase_price_check: purchasing_sql.PRICE_CHECK,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with only_plans_that_scale():
        assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])


def test_detects_single_partition_sort_before_checkpoint(spark):
    numbered_df = spark.range(9).selectExpr("row_number() OVER (ORDER BY id)")
    with only_plans_that_scale(), pytest.raises(AssertionError):
        materialize(numbered_df)


@pytest.mark.parametrize(
    ("policy", "slice_rows", "max_shuffles"),
    [("fifo", 100_000, 1), ("lifo", 100_000, 1), ("fifo", 100, 6), ("lifo", 100, 7)],
)
def test_reads_only_mapped_signals_in_single_scan(
    spark, data_dir, policy, slice_rows, max_shuffles
):
    log_df = read_table(spark, data_dir, "signal_log")
    pair_map = signals.read_pair_map(spark, data_dir)
    result_df = compute_cycle_times(
        log_df, pair_map, CycleRules(policy), Timeline(slice_rows=slice_rows)
    )
    result_df.collect()
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    (scan,) = [
        line for line in final_plan.splitlines() if "FileScan" in line and "ts#" in line
    ]
    assert "IsNotNull(ts)" in scan and "s14" in scan
    assert "s15" not in scan and "arrived_at" not in scan
    assert final_plan.count("- Exchange hashpartitioning") <= max_shuffles


@pytest.mark.parametrize(
    "query", [signals.signal_snapshot_upsert, purchasing.item_master_upsert]
)
def test_upsert_rerun_leaves_files_unchanged(spark, data_dir, tmp_path, query):
    query(spark, data_dir, state_dir=str(tmp_path))
    files_before = read_files_recursively(tmp_path)
    query(spark, data_dir, state_dir=str(tmp_path))
    assert read_files_recursively(tmp_path) == files_before


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    non_null_rows = read_table(spark, data_dir, "duration_series").dropna().collect()
    rows_by_series = brute_force.group_by(
        non_null_rows, lambda row: (row.machine_id, row.name)
    )
    estimates = table_to_rows(durations.approx_duration_quantiles(spark, data_dir))
    assert len(estimates) == len(rows_by_series)
    for machine_id, name, n_rows, *quantiles in estimates:
        values = sorted(row.duration_ms for row in rows_by_series[machine_id, name])
        assert n_rows == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert bisect_left(values, estimate) <= (probability + 0.001) * n_rows + 1
            assert bisect_right(values, estimate) >= (probability - 0.001) * n_rows - 1


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    exact = sorted(table_to_rows(run_sql(data_dir, measurements_sql.EXACT_CARDINALITY)))
    estimates = sorted(
        table_to_rows(measurements.approx_column_cardinality(spark, data_dir))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, n_distinct) in zip(estimates, exact):
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct


def test_split_holds_out_about_ten_percent_per_line(spark, data_dir, tmp_path):
    rows = table_to_rows(
        models.train_test_split(spark, data_dir, output_dir=str(tmp_path))
    )
    source_df = read_table(spark, data_dir, "measurements")
    assert_same_rows(source_df.select("row_no", "line_id"), [row[:2] for row in rows])
    train_df = spark.read.parquet(str(tmp_path / "split=train"))
    assert (train_df.columns, train_df.count()) == (
        source_df.columns,
        len(rows) * 9 // 10,
    )
    for line_rows in brute_force.group_by(rows, lambda row: row[1]).values():
        n_test = sum(split == "test" for *_, split in line_rows)
        assert abs(n_test - len(line_rows) / 10) <= 1.8 * math.sqrt(len(line_rows))


def test_greedy_feature_selection_matches_brute_force(spark, data_dir):
    columns = [*models.DOSE_CANDIDATES, models.RESIN_DOSE]
    unit_dfs = models.read_old_and_new_units(spark, data_dir)
    old_rows, new_rows = (df.select(columns).dropna().collect() for df in unit_dfs)
    expected = brute_force.select_features_greedily(
        old_rows, new_rows, models.DOSE_CANDIDATES, models.RESIN_DOSE
    )
    assert_same_rows(models.greedy_feature_selection(spark, data_dir), expected)


def test_early_warning_flags_series_with_increased_duration(spark, data_dir):
    ratio_sql = """
        SELECT machine_id, name, median(duration_ms) FILTER (WHERE x_time >= '2025-02-22')
            / median(duration_ms) FILTER (WHERE x_time < '2025-02-08')
        FROM duration_series GROUP BY ALL"""
    ratios = {
        (machine, name): ratio
        for machine, name, ratio in table_to_rows(run_sql(data_dir, ratio_sql))
    }
    warnings = durations.cycle_early_warning_model(spark, data_dir).collect()
    flagged = {(row.machine_id, row.name) for row in warnings if row.status != "normal"}
    assert flagged and flagged == {
        series for series, ratio in ratios.items() if ratio > 1.06
    }
