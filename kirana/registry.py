"""Name → job for the command line; each job takes ``(spark, source_dir)``."""

from __future__ import annotations
from kirana.plans import (activity, baskets, breaks, catalogue, charts, daily, demand, dimensions, forecast,
                          ingest, intervals, lifecycle, recommend, reconcile, refresh, refunds, repurchase, restatements, sales, trend)

JOBS = {
    "ingest_order_extracts": ingest.ingest_order_extracts,
    "deduplicate_order_lines": ingest.deduplicate_order_lines,
    "validate_order_lines": ingest.validate_order_lines,
    "rule_failure_counts": ingest.rule_failure_counts,
    "parse_order_dates": ingest.parse_order_dates,
    "parse_rupee_amounts": ingest.parse_rupee_amounts,
    "standardize_labels": ingest.standardize_labels,
    "profile_order_lines": ingest.profile_order_lines,
    "extract_manifest": ingest.extract_manifest,
    "sales_summary": sales.sales_summary,
    "sales_rollup": sales.sales_rollup,
    "top_products": sales.top_products,
    "pareto_abc_products": sales.pareto_abc_products,
    "discount_bands": sales.discount_bands,
    "state_sales_geography": sales.state_sales_geography,
    "membership_comparison": sales.membership_comparison,
    "kpi_panel": sales.kpi_panel,
    "delivery_performance_by_tier": sales.delivery_performance_by_tier,
    "approx_daily_customers": sales.approx_daily_customers,
    "approx_line_value_quantiles": sales.approx_line_value_quantiles,
    "heavy_hitter_products": sales.heavy_hitter_products,
    "basket_size_trend": sales.basket_size_trend,
    "order_value_histogram": charts.order_value_histogram,
    "line_value_box_stats": charts.line_value_box_stats,
    "year_month_heatmap": charts.year_month_heatmap,
    "numeric_correlation_matrix": charts.numeric_correlation_matrix,
    "order_hour_heatmap": charts.order_hour_heatmap,
    "resample_monthly_category": trend.resample_monthly_category,
    "yearly_category_growth": trend.yearly_category_growth,
    "monthly_yoy_growth": trend.monthly_yoy_growth,
    "category_cagr": trend.category_cagr,
    "moving_revenue_stats": trend.moving_revenue_stats,
    "fiscal_year_to_date": trend.fiscal_year_to_date,
    "linear_revenue_trend": trend.linear_revenue_trend,
    "seasonal_decomposition": trend.seasonal_decomposition,
    "revenue_anomalies": trend.revenue_anomalies,
    "revenue_autocorrelation": trend.revenue_autocorrelation,
    "festival_lift": trend.festival_lift,
    "payment_mix_shift": trend.payment_mix_shift,
    "festival_category_mix": trend.festival_category_mix,
    "revenue_restatements": restatements.revenue_restatements,
    "customer_repurchase_scores": repurchase.customer_repurchase_scores,
    "product_recommendations": recommend.product_recommendations,
    "merge_refund_feed": refunds.merge_refund_feed,
    "return_reasons_by_category": refunds.return_reasons_by_category,
    "refund_turnaround": refunds.refund_turnaround,
    "product_return_rates": refunds.product_return_rates,
    "refund_reconciliation": refunds.refund_reconciliation,
    "load_customer_dimension": dimensions.load_customer_dimension,
    "load_product_dimension": dimensions.load_product_dimension,
    "build_price_history": dimensions.build_price_history,
    "build_sales_fact": dimensions.build_sales_fact,
    "list_price_realization": dimensions.list_price_realization,
    "price_change_impact": dimensions.price_change_impact,
    "add_fiscal_calendar": dimensions.add_fiscal_calendar,
    "impute_missing_ratings": dimensions.impute_missing_ratings,
    "treat_price_outliers": dimensions.treat_price_outliers,
    "forecast_features": forecast.forecast_features,
    "backtest_splits": forecast.backtest_splits,
    "baseline_forecasts": forecast.baseline_forecasts,
    "trend_seasonal_forecast": forecast.trend_seasonal_forecast,
    "holt_winters_forecast": forecast.holt_winters_forecast,
    "forecast_accuracy": forecast.forecast_accuracy,
    "model_backtest_selection": forecast.model_backtest_selection,
    "forecast_intervals": forecast.forecast_intervals,
    "monthly_forecast_run": forecast.monthly_forecast_run,
    "product_demand_forecast": demand.product_demand_forecast,
    "reconciled_forecast": reconcile.reconciled_forecast,
    "daily_festival_forecast": daily.daily_festival_forecast,
    "build_order_lifecycle": lifecycle.build_order_lifecycle,
    "trend_breaks": breaks.trend_breaks,
    "product_basket_rules": baskets.product_basket_rules,
    "rolling_active_customers": activity.rolling_active_customers,
    "time_to_next_order": activity.time_to_next_order,
    "kpi_change_intervals": intervals.kpi_change_intervals,
    "duplicate_catalogue_entries": catalogue.duplicate_catalogue_entries,
    "nightly_sales_refresh": refresh.nightly_sales_refresh,
}
