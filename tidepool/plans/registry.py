"""Name -> job lookup for the ready-made jobs (used by the command line and the tests)."""

from __future__ import annotations

from tidepool.plans import graph, logs, members, nightly, scd, sequences, streams, text, vectors

JOBS = {
    "active_streaks_daily": members.active_streaks_daily,
    "active_streak_count": members.active_streak_count,
    "silent_members": members.silent_members,
    "lost_members": members.lost_members,
    "member_first_day": members.member_first_day,
    "member_active_days": members.member_active_days,
    "daily_active_users": members.daily_active_users,
    "daily_active_users_approx": members.daily_active_users_approx,
    "top_pages_per_day": members.top_pages_per_day,
    "sample_members": members.sample_members,
    "browse_span": members.browse_span,
    "browse_log_import": members.browse_log_import,
    "sessionize": sequences.sessionize,
    "session_stats": sequences.session_stats,
    "price_peaks_troughs": sequences.price_peaks_troughs,
    "merge_stays": sequences.merge_stays,
    "global_rank": sequences.global_rank,
    "shop_dim_init": scd.shop_dim_init,
    "shop_dim_merge": scd.shop_dim_merge,
    "shop_dim_replay": scd.shop_dim_replay,
    "shop_dim_rollback": scd.shop_dim_rollback,
    "shop_dim_as_of": scd.shop_dim_as_of,
    "order_amount_by_area": scd.order_amount_by_area,
    "ingest_http_log": logs.ingest_http_log,
    "ingest_ip_ranges": logs.ingest_ip_ranges,
    "ip_city_counts": logs.ip_city_counts,
    "ingest_cdn_log": logs.ingest_cdn_log,
    "cdn_distinct_ips": logs.cdn_distinct_ips,
    "cdn_distinct_ips_approx": logs.cdn_distinct_ips_approx,
    "cdn_video_stats": logs.cdn_video_stats,
    "cdn_hourly_stats": logs.cdn_hourly_stats,
    "ingest_ad_log": logs.ingest_ad_log,
    "ad_click_impressions": logs.ad_click_impressions,
    "publish_clean_log": logs.publish_clean_log,
    "knn_classify": vectors.knn_classify,
    "kmeans": vectors.kmeans,
    "kmeans_assign": vectors.kmeans_assign,
    "graph_build": graph.graph_build,
    "graph_triplets": graph.graph_triplets,
    "graph_counts": graph.graph_counts,
    "graph_filter_edges": graph.graph_filter_edges,
    "graph_sort_edges": graph.graph_sort_edges,
    "unfriend": graph.unfriend,
    "word_count": text.word_count,
    "export_by_key": text.export_by_key,
    "compact_files": text.compact_files,
    "stream_redelimit": streams.stream_redelimit,
    "stream_vehicle_positions": streams.stream_vehicle_positions,
    "ingest_action_events": streams.ingest_action_events,
    "action_counts_stream": streams.action_counts_stream,
    "heartbeat_liveness": streams.heartbeat_liveness,
    "stream_liveness": streams.stream_liveness,
    "unfriend_stream": streams.unfriend_stream,
    "stream_batch_counts": streams.stream_batch_counts,
    "session_windows_stream": streams.session_windows_stream,
    "topic_offset_ranges": streams.topic_offset_ranges,
    "member_retention": members.member_retention,
    "log_rejects_summary": logs.log_rejects_summary,
    "friend_groups": graph.friend_groups,
    "shop_dim_rejects": scd.shop_dim_rejects,
    "nightly_run": nightly.nightly_run,
    "member_daily_report": members.member_daily_report,
    "knn_accuracy": vectors.knn_accuracy,
    "vehicle_latest_positions": streams.vehicle_latest_positions,
    "action_funnel": streams.action_funnel,
    "publish_action_events": streams.publish_action_events,
}
