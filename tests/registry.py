"""Queries that have a reference statement, mapped to the job that computes them."""

from clickcredit.plans import jobs

WITH_REFERENCE_SQL = {
    "scan_orders": jobs.scan_orders,
    "scan_packs": jobs.scan_packs,
    "scan_tracked_purchases": jobs.scan_tracked_purchases,
    "scan_sessions": jobs.scan_sessions,
    "landing_touches": jobs.landing_touches,
    "reconciled_orders": jobs.reconciled_orders,
    "attribution_detail": jobs.attribution_detail,
    "attribution_report": jobs.attribution_report,
    "rolling_window": jobs.rolling_window,
    "project_nested": jobs.project_nested,
    "filter_valid_orders": jobs.filter_valid_orders,
    "filter_markets": jobs.filter_markets,
    "explode_hits": jobs.explode_hits_job,
    "filter_landing_hits": jobs.filter_landing_hits,
    "drop_columns": jobs.drop_columns,
    "semi_join_packs": jobs.semi_join_packs,
    "resolve_transactions": jobs.resolve_transactions,
    "reconcile_purchases": jobs.reconcile_purchases,
    "latest_tracking": jobs.latest_tracking,
    "join_prior_touches": jobs.join_prior_touches,
    "match_targets": jobs.match_targets,
    "last_touch": jobs.last_touch,
    "attach_credit": jobs.attach_credit,
    "distinct_rows": jobs.distinct_rows,
    "dedupe_touches": jobs.dedupe_touches,
    "count_sessions": jobs.count_sessions,
    "count_by_horizon": jobs.count_by_horizon,
    "gmv_by_horizon": jobs.gmv_by_horizon,
    "normalize_codes": jobs.normalize_codes,
    "transaction_key": jobs.transaction_key_job,
    "item_key": jobs.item_key_job,
    "session_key": jobs.session_key_job,
    "revenue_from_micros": jobs.revenue_from_micros_job,
    "local_hit_time": jobs.local_hit_time_job,
    "custom_dimension": jobs.custom_dimension_job,
    "classify_platform": jobs.classify_platform_job,
    "label_target_id": jobs.label_target_id_job,
    "label_target_type": jobs.label_target_type_job,
    "safe_int": jobs.safe_int_job,
    "in_deals": jobs.in_deals_job,
    "order_gmv": jobs.order_gmv_job,
    "horizon_flags": jobs.horizon_flags,
    "unattributed_orders": jobs.unattributed_orders,
    "reconciliation_misses": jobs.reconciliation_misses,
    "tied_tracking_rows": jobs.tied_tracking_rows,
    "pack_purchase_fanout": jobs.pack_purchase_fanout,
    "ambiguous_device_hits": jobs.ambiguous_device_hits,
    "unconvertible_labels": jobs.unconvertible_labels,
    "daily_order_gmv": jobs.daily_order_gmv,
    "attribution_coverage": jobs.attribution_coverage,
    "input_drop_audit": jobs.input_drop_audit,
    "heavy_visitors": jobs.heavy_visitors,
    "touch_to_order_hours": jobs.touch_to_order_hours,
    "label_conversion_rates": jobs.label_conversion_rates,
    "visitor_touch_paths": jobs.visitor_touch_paths,
    "credit_model_comparison": jobs.credit_model_comparison,
    "link_target_sales": jobs.link_target_sales,
    "new_buyer_credit": jobs.new_buyer_credit,
    "cross_device_credit": jobs.cross_device_credit,
    "mature_report_estimate": jobs.mature_report_estimate,
    "conversion_shifts": jobs.conversion_shifts,
    "click_bursts": jobs.click_bursts,
    "rebuilt_visits": jobs.rebuilt_visits,
    "audience_overlap": jobs.audience_overlap,
    "bought_together": jobs.bought_together,
}
