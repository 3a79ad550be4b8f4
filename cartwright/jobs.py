"""Every job by name, for running from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwright.plans import (audits, event_transforms, history, models, recommendations, replication,
                              reports, sentiment, source_jobs)
from cartwright.streaming import merged
from cartwright.streaming import models as stream_models
from cartwright.streaming import replication as stream_replication
from cartwright.streaming import shop

Job = Callable[[SparkSession, str], DataFrame]


JOBS: dict[str, Job] = {
    # Models.
    "cleaned_customers": models.cleaned_customers,
    "cleaned_orders": models.cleaned_orders,
    "cleaned_products": models.cleaned_products,
    "cleaned_final_result": models.cleaned_final_result,
    "publish_models": source_jobs.publish_models,
    "load_csv_exports": source_jobs.load_csv_exports,
    # Reports over the models.
    "revenue_usd_by_country_category": reports.revenue_usd_by_country_category,
    "daily_revenue_usd": reports.daily_revenue_usd,
    "monthly_revenue_by_country": reports.monthly_revenue_by_country,
    "currency_mix": reports.currency_mix,
    "unsupported_currency_orders": reports.unsupported_currency_orders,
    "top_customers_by_usd": reports.top_customers_by_usd,
    "top_products_by_usd": reports.top_products_by_usd,
    "unknown_dimension_share": reports.unknown_dimension_share,
    "discontinued_product_orders": reports.discontinued_product_orders,
    "customer_order_summary": reports.customer_order_summary,
    "contact_quality_by_country": reports.contact_quality_by_country,
    "email_domain_counts": reports.email_domain_counts,
    "customers_without_orders": reports.customers_without_orders,
    "duplicate_email_groups": reports.duplicate_email_groups,
    "product_status_by_category": reports.product_status_by_category,
    "amount_cleaning_audit": reports.amount_cleaning_audit,
    "customer_version_history": reports.customer_version_history,
    "order_revision_audit": reports.order_revision_audit,
    "approx_distinct_customers_by_country": reports.approx_distinct_customers_by_country,
    "approx_daily_distinct_customers": reports.approx_daily_distinct_customers,
    "approx_usd_quantiles": reports.approx_usd_quantiles,
    "customer_identity_clusters": reports.customer_identity_clusters,
    "country_code_coverage": reports.country_code_coverage,
    "customer_lifetime_value": reports.customer_lifetime_value,
    "repeat_purchase_rate": reports.repeat_purchase_rate,
    "order_value_bands": reports.order_value_bands,
    "customer_master_records": reports.customer_master_records,
    "products_bought_together": recommendations.products_bought_together,
    # Load audits.
    "primary_key_violations": audits.primary_key_violations,
    "feedback_unique_violations": audits.feedback_unique_violations,
    "foreign_key_orphans": audits.foreign_key_orphans,
    "column_type_violations": audits.column_type_violations,
    "duplicate_surplus_counts": audits.duplicate_surplus_counts,
    "table_row_counts": audits.table_row_counts,
    "exact_duplicate_rows": audits.exact_duplicate_rows,
    "column_null_profile": audits.column_null_profile,
    # Source exports.
    "repair_feedback_unique": source_jobs.repair_feedback_unique,
    "derive_customer_usernames": source_jobs.derive_customer_usernames,
    "customers_with_username": source_jobs.customers_with_username,
    "order_status_events": source_jobs.order_status_events,
    "customer_address_fields": source_jobs.customer_address_fields,
    "customer_order_feedback_summary": source_jobs.customer_order_feedback_summary,
    "feedback_rating_by_status": source_jobs.feedback_rating_by_status,
    "quarantine_source_rows": source_jobs.quarantine_source_rows,
    "snapshot_raw_tables": source_jobs.snapshot_raw_tables,
    "feedback_sentiment_classifier": sentiment.feedback_sentiment_classifier,
    "sentiment_by_order_status": sentiment.sentiment_by_order_status,
    # Change feed, batch.
    "customer_count": replication.customer_count,
    "replica_tombstones": replication.replica_tombstones,
    "replication_net_changes": replication.replication_net_changes,
    "change_feed_op_counts": replication.change_feed_op_counts,
    "daily_change_volume": replication.daily_change_volume,
    "late_change_records": replication.late_change_records,
    "recent_order_events": replication.recent_order_events,
    "order_status_transitions": replication.order_status_transitions,
    "order_fulfilment_times": replication.order_fulfilment_times,
    "gift_card_balances": replication.gift_card_balances,
    "replication_batch_lag": replication.replication_batch_lag,
    "status_dwell_times": replication.status_dwell_times,
    "custom_event_transform": event_transforms.custom_event_transform,
    # Histories.
    "orders_by_country_at_purchase": history.orders_by_country_at_purchase,
    "order_backlog_by_day": history.order_backlog_by_day,
    "customer_field_changes": history.customer_field_changes,
    "erase_deleted_customers": history.erase_deleted_customers,
    "compact_change_history": history.compact_change_history,
    "feedback_after_delivery": history.feedback_after_delivery,
    "deleted_customer_history": history.deleted_customer_history,
    "final_result_changes": history.final_result_changes,
    # Change feed and raw tables, streaming.
    "replicate_shop_with_transform": shop.replicate_shop_with_transform,
    "backfill_replicated_table": shop.backfill_replicated_table,
    "merge_source_databases": merged.merge_source_databases,
    "replicate_customers": stream_replication.replicate_customers,
    "replicate_orders": stream_replication.replicate_orders,
    "replicate_feedback": stream_replication.replicate_feedback,
    "replicate_new_tables": stream_replication.replicate_new_tables,
    "stream_order_events": stream_replication.stream_order_events,
    "stream_username_enrichment": stream_replication.stream_username_enrichment,
    "stream_order_status_counts": stream_replication.stream_order_status_counts,
    "replay_username_backfill": stream_replication.replay_username_backfill,
    "route_change_feed": stream_replication.route_change_feed,
    "stream_cleaned_customers": stream_models.stream_cleaned_customers,
    "stream_cleaned_orders": stream_models.stream_cleaned_orders,
    "stream_feedback_dedup": stream_models.stream_feedback_dedup,
    "stream_final_result": stream_models.stream_final_result,
}
