"""Names of the ready-to-run jobs, for the command line and for tooling."""

from __future__ import annotations

from keyflow.plans import groups, joins, locks, logs, membership, streams, tables, wire

BATCH_JOBS = {
    "latest_value_table": tables.latest_value_table,
    "filter_changelog": tables.filter_changelog,
    "map_changelog_values": tables.map_changelog_values,
    "table_changes_with_old": tables.table_changes_with_old,
    "conflate_updates": tables.conflate_updates,
    "compact_log": tables.compact_log,
    "dirty_ratio": tables.dirty_ratio,
    "snapshot_upsert": tables.snapshot_upsert,
    "table_as_of": tables.table_as_of,
    "table_versions": tables.table_versions,
    "daily_snapshots": tables.daily_snapshots,
    "snapshot_diff": tables.snapshot_diff,
    "table_change_feed": tables.table_change_feed,
    "interval_join": joins.interval_join,
    "asof_enrich": joins.asof_enrich,
    "enrich_latest_snapshot": joins.enrich_latest_snapshot,
    "join_enrich_feed": joins.join_enrich_feed,
    "join_pair_counts": joins.join_pair_counts,
    "partition_stats": logs.partition_stats,
    "offset_gaps": logs.offset_gaps,
    "key_partition_violations": logs.key_partition_violations,
    "validate_log_records": logs.validate_log_records,
    "late_records": logs.late_records,
    "lateness_quantiles": logs.lateness_quantiles,
    "apply_retention": logs.apply_retention,
    "hot_keys": logs.hot_keys,
    "approx_hot_keys": logs.approx_hot_keys,
    "approx_distinct_keys": logs.approx_distinct_keys,
    "partition_progress": logs.partition_progress,
    "committed_positions": logs.committed_positions,
    "consumer_lag": logs.consumer_lag,
    "offsets_for_time": logs.offsets_for_time,
    "dedupe_redeliveries": logs.dedupe_redeliveries,
    "stalled_consumer_groups": logs.stalled_consumer_groups,
    "write_keyed_log": logs.write_keyed_log,
    "encode_wire_records": wire.encode_wire_records,
    "decode_wire_records": wire.decode_wire_records,
    "wire_change_feed": wire.wire_change_feed,
    "member_sessions": membership.member_sessions,
    "members_live": membership.members_live,
    "member_changes": membership.member_changes,
    "live_member_timeline": membership.live_member_timeline,
    "member_uptime": membership.member_uptime,
    "near_expiry_gaps": membership.near_expiry_gaps,
    "session_duration_quantiles": membership.session_duration_quantiles,
    "membership_watch": membership.membership_watch,
    "lock_grants": locks.lock_grants,
    "lock_holder": locks.lock_holder,
    "lock_ownership_check": locks.lock_ownership_check,
    "lock_session_expiry": locks.lock_session_expiry,
    "orphan_lock_requests": locks.orphan_lock_requests,
    "lock_contention_summary": locks.lock_contention_summary,
    "lock_queue_depth": locks.lock_queue_depth,
    "lock_holder_intervals": locks.lock_holder_intervals,
}

BATCH_JOBS.update({
    "cached_update_emission": tables.cached_update_emission,
    "processing_time_enrichment": joins.processing_time_enrichment,
    "partition_skew": logs.partition_skew,
    "segment_changes": tables.segment_changes,
    "state_flow_report": tables.state_flow_report,
    "partition_plan": logs.partition_plan,
    "suspect_members": membership.suspect_members,
    "join_window_coverage": joins.join_window_coverage,
    "paid_clicks_report": joins.paid_clicks_report,
    "payment_click_matches": joins.payment_click_matches,
    "lock_wait_blame": locks.lock_wait_blame,
    "lock_deadlocks": locks.lock_deadlocks,
    "group_rebalance_gaps": groups.group_rebalance_gaps,
    "partition_handovers": groups.partition_handovers,
    "restart_list": membership.restart_list,
})

STREAM_JOBS = {
    "materialize_table_stream": streams.materialize_table_stream,
    "resume_consume": streams.resume_consume,
    "stream_print": streams.stream_print,
    "consume_and_checkpoint_stream": streams.consume_and_checkpoint_stream,
    "mirror_topic": streams.mirror_topic,
    "peek_tap": streams.peek_tap,
    "read_log_earliest": streams.read_log_earliest,
    "rate_limited_consume": streams.rate_limited_consume,
    "topic_throughput": streams.topic_throughput,
    "interval_join_late": streams.interval_join_late,
    "join_enrich_stream": streams.join_enrich_stream,
    "table_change_feed_stream": streams.table_change_feed_stream,
    "segment_changes_stream": streams.segment_changes_stream,
    "wire_change_feed_stream": streams.wire_change_feed_stream,
    "decode_wire_records_stream": streams.decode_wire_records_stream,
    "member_sessions_stream": streams.member_sessions_stream,
    "member_changes_stream": streams.member_changes_stream,
    "membership_watch_stream": streams.membership_watch_stream,
}

JOBS = {**BATCH_JOBS, **STREAM_JOBS}
