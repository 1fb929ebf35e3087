"""Registry of queries and live tables. A query maps a SparkSession and a source to a DataFrame."""

from storekpi.analyses import (
    cancellations,
    chain,
    complaints,
    menu,
    preparation,
    root_causes,
    serving,
    stores,
    supply,
)
from storekpi.audits import order_records, report_rules, tables
from storekpi.drilldowns import availability, feedback, layout, platform, sales
from storekpi.jobs import (
    backfill,
    current_orders,
    exports,
    load,
    order_master,
    refresh,
    review_history,
    sales_linkage,
    store_days,
)
from storekpi.models import demand, effects, orders, reviews, segments
from storekpi.plans import calendar, monthly, servings, weekly
from storekpi.sketches import overview, transactions
from storekpi.streaming import (
    cancellation_alerts,
    complaint_rate,
    menu_status,
    prep_time,
    slow_serving,
    unbooked_orders,
)

_QUERIES = (
    exports.weekly_report,
    calendar.weekly_periods,
    weekly.menu_unavailability_adjusted,
    weekly.avg_prep_time,
    weekly.transaction_counts,
    weekly.transaction_count,
    weekly.transaction_count_wide,
    weekly.complaint_rate,
    weekly.cancellation_rate,
    servings.serving_time_detail,
    weekly.slow_serving_share,
    weekly.weekly_report_by_store_id,
    weekly.single_week_kpis,
    backfill.weekly_report_backfill,
    exports.monthly_report,
    calendar.monthly_periods,
    monthly.menu_unavailability,
    monthly.monthly_prep_time,
    monthly.monthly_transaction_counts,
    monthly.monthly_complaint_rate,
    monthly.monthly_cancellation_rate,
    refresh.monthly_report_refresh,
    exports.monthly_sheet_export,
    load.load_source_tables,
    current_orders.current_orders_upsert,
    store_days.store_day_facts,
    order_master.order_master_table,
    sales_linkage.orphan_sales_linkage,
    review_history.review_verdict_history,
    tables.source_column_profile,
    tables.dangling_reference_audit,
    tables.repeated_key_audit,
    tables.late_row_profile,
    order_records.order_reconciliation,
    order_records.serving_exclusion_funnel,
    order_records.prep_versus_serving_gap,
    report_rules.store_alias_audit,
    report_rules.availability_reporting_gaps,
    report_rules.unavailability_rule_bridge,
    report_rules.copied_row_impact,
    cancellations.all_party_cancellations,
    cancellations.cancellation_reason_mix,
    cancellations.cancellation_bursts,
    chain.brand_channel_kpi_cube,
    chain.kpi_correlations,
    complaints.rolling_complaint_rate,
    complaints.complaint_service_context,
    menu.top_unavailable_items,
    menu.unavailability_by_reason,
    menu.item_outage_spells,
    menu.cross_channel_menu_mismatch,
    menu.outage_order_impact,
    supply.brand_wide_outages,
    preparation.store_cohort_ramp_up,
    preparation.prep_time_change_attribution,
    preparation.prep_time_change_points,
    root_causes.kpi_drop_root_causes,
    serving.serving_time_by_hour,
    serving.serving_time_percentiles,
    serving.kitchen_load_at_accept,
    serving.brand_pair_serving,
    stores.store_league_table,
    stores.store_rate_outliers,
    stores.daily_order_anomalies,
    stores.store_identity_groups,
    transactions.approx_transaction_rollup,
    overview.approx_serving_percentiles,
    overview.approx_frequent_outage_items,
    effects.prep_time_store_brand_effects,
    segments.store_daypart_segments,
    orders.prep_time_model,
    orders.cancellation_risk_model,
    reviews.complaint_validity_model,
    demand.store_demand_forecast,
    prep_time.stream_month_to_date_prep_time,
    complaint_rate.stream_complaint_rate,
    slow_serving.stream_slow_serving_share,
    cancellation_alerts.stream_cancellation_alerts,
    menu_status.stream_menu_status,
    unbooked_orders.stream_unbooked_orders,
    availability.counted_readings,
    availability.scored_brand_readings,
    availability.adjusted_readings,
    availability.lost_menu_shares,
    availability.merchant_mean_availability,
    availability.readings_per_day,
    availability.first_tracked_days,
    platform.order_overview,
    platform.completed_orders,
    platform.plausibly_timed_orders,
    platform.store_fault_cancellations,
    platform.orders_with_store,
    platform.unexcused_cancellations,
    platform.orders_by_status,
    platform.merchant_prep_times,
    platform.store_prep_times,
    platform.merchant_cancellations,
    platform.orders_per_day,
    platform.orders_per_hour,
    platform.orders_per_past_day,
    platform.orders_per_week_label,
    sales.sales_orders,
    sales.live_sales_orders,
    sales.delivery_sales_orders,
    sales.sales_wall_clocks,
    sales.sales_times_of_day,
    sales.ticket_instants,
    sales.ticket_seconds,
    sales.timed_tickets,
    sales.tickets_per_speed_band,
    sales.store_slow_tickets,
    sales.order_servings,
    sales.coded_brand_lines,
    sales.transaction_lines,
    sales.store_transactions,
    feedback.valid_complaints,
    feedback.complaints_with_store,
    feedback.complaints_by_week,
    feedback.store_complaint_rates,
    layout.store_directory,
    layout.weekly_store_grid,
    layout.weekly_sheet_outline,
    layout.weekly_store_transactions,
    layout.weekly_row_volumes,
    layout.sorted_prep_times,
    layout.prep_time_sheet,
)

_LIVE_TABLES = (
    prep_time.LivePrepTime,
    complaint_rate.LiveComplaintRate,
    slow_serving.LiveSlowServing,
    cancellation_alerts.LiveCancellationAlerts,
    menu_status.LiveMenuStatus,
    unbooked_orders.LiveUnbookedOrders,
)

QUERIES = {query.__name__: query for query in _QUERIES}
LIVE_TABLES = {table_cls.name: table_cls for table_cls in _LIVE_TABLES}
