"""Every query against its reference SQL (DuckDB) on the small tables and the odd tables,
which hold nulls, repeated rows, conflicting keys and hot chats."""

from __future__ import annotations

import pytest
from oracle import assert_same, data_dir, duck

from parley.functions.sql_text import render_sql
from parley.operators import activity as A
from parley.operators import backfill as B
from parley.operators import conversations as C
from parley.operators import events as T
from parley.operators import ingest as I
from parley.operators import media as M
from parley.operators import pseudonyms as P
from parley.operators import relations as L
from parley.operators import report as R
from parley.operators import revisions as E
from parley.operators import sites as S
from parley.operators import validation as V
from parley.operators import words as W
from parley.plans import jobs
from parley.sources import landed
from parley.streaming import keyword_alerts

CHAT = "Velmar Open Chat"
PARAMS = {"chat": CHAT, "threshold": 100, "keywords": list(A.DEFAULT_KEYWORDS), "pattern": "%", "k": 2,
          "day": "Friday", "ctype": "messagePhoto", "seed": "42", "host": "olddrive.example",
          "titles": [CHAT], "usernames": ["x"], "gap_minutes": 120, "top_words": 20}

CASES = {
    "chat_share": (jobs.chat_share, A.CHAT_SHARE_SQL, {}),
    "users_by_message_count": (jobs.users_by_message_count, A.USERS_BY_MESSAGE_COUNT_SQL, {"chat": CHAT}),
    "weekday_share": (jobs.weekday_share, A.WEEKDAY_SHARE_SQL, {"chat": CHAT}),
    "user_weekday_share": (jobs.user_weekday_share, A.USER_WEEKDAY_SHARE_SQL, {"chat": CHAT}),
    "user_weekday_ranked": (jobs.user_weekday_ranked, A.USER_WEEKDAY_RANKED_SQL, {"chat": CHAT}),
    "month_share": (jobs.month_share, A.MONTH_SHARE_SQL, {"chat": CHAT}),
    "year_month_share": (jobs.year_month_share, A.YEAR_MONTH_SHARE_SQL, {"chat": CHAT}),
    "user_month_ranked": (jobs.user_month_ranked, A.USER_MONTH_RANKED_SQL, {"chat": CHAT}),
    "content_type_share": (jobs.content_type_share, A.CONTENT_TYPE_SHARE_SQL, {"chat": CHAT}),
    "user_content_type_ranked": (jobs.user_content_type_ranked, A.USER_CONTENT_TYPE_RANKED_SQL, {"chat": CHAT}),
    "keyword_month_share": (jobs.keyword_month_share, A.KEYWORD_MONTH_SHARE_SQL, {"chat": CHAT}),
    "text_lengths": (jobs.text_lengths, A.TEXT_LENGTHS_SQL, {"chat": CHAT}),
    "avg_text_length": (jobs.avg_text_length, A.AVG_TEXT_LENGTH_SQL, {"chat": CHAT}),
    "message_hour_weekday": (jobs.message_hour_weekday, A.MESSAGE_HOUR_WEEKDAY_SQL, {"chat": CHAT}),
    "user_share_all_chats": (jobs.user_share_all_chats, A.USER_SHARE_ALL_CHATS_SQL, {}),
    "weekday_hour_by_chat": (jobs.weekday_hour_by_chat, A.WEEKDAY_HOUR_BY_CHAT_SQL, {}),
    "keyword_trend_by_chat": (jobs.keyword_trend_by_chat, A.KEYWORD_TREND_BY_CHAT_SQL, {}),
    "content_type_trend_by_chat": (jobs.content_type_trend_by_chat, A.CONTENT_TYPE_TREND_BY_CHAT_SQL, {}),
    "author_retention": (jobs.author_retention, A.AUTHOR_RETENTION_SQL, {}),
    "chat_counts": (jobs.chat_counts, R.CHAT_COUNTS_SQL, {}),
    "top_chats": (jobs.top_chats, R.TOP_CHATS_SQL, {}),
    "chat_messages": (jobs.chat_messages, R.CHAT_MESSAGES_SQL, {"chat": CHAT}),
    "author_counts": (jobs.author_counts, R.AUTHOR_COUNTS_SQL, {"chat": CHAT}),
    "active_authors": (jobs.active_authors, R.ACTIVE_AUTHORS_SQL, {"chat": CHAT}),
    "active_authors_all_chats": (jobs.active_authors_all_chats, R.ACTIVE_AUTHORS_ALL_CHATS_SQL, {}),
    "weekday_counts": (jobs.weekday_counts, R.WEEKDAY_COUNTS_SQL, {"chat": CHAT}),
    "author_weekday_activity": (jobs.author_weekday_activity, R.AUTHOR_WEEKDAY_ACTIVITY_SQL, {"chat": CHAT}),
    "hour_weekday_grid": (jobs.hour_weekday_grid, R.HOUR_WEEKDAY_GRID_SQL, {"chat": CHAT}),
    "author_hours_on_day": (jobs.author_hours_on_day, R.AUTHOR_HOURS_ON_DAY_SQL, {"chat": CHAT}),
    "content_type_counts": (jobs.content_type_counts, R.CONTENT_TYPE_COUNTS_SQL, {"chat": CHAT}),
    "author_content_types": (jobs.author_content_types, R.AUTHOR_CONTENT_TYPES_SQL, {"chat": CHAT}),
    "content_type_leaders": (jobs.content_type_leaders, R.CONTENT_TYPE_LEADERS_SQL, {"chat": CHAT}),
    "author_text_lengths": (jobs.author_text_lengths, R.AUTHOR_TEXT_LENGTHS_SQL, {"chat": CHAT}),
    "text_length_boxplot": (jobs.text_length_boxplot, R.TEXT_LENGTH_BOXPLOT_SQL, {"chat": CHAT}),
    "conversation_sizes": (jobs.conversation_sizes, C.CONVERSATION_SIZES_SQL, {"chat": CHAT}),
    "conversation_size_histogram": (jobs.conversation_size_histogram, C.CONVERSATION_SIZE_HISTOGRAM_SQL,
                                    {"chat": CHAT}),
    "conversation_stats": (jobs.conversation_stats, C.CONVERSATION_STATS_SQL, {"chat": CHAT}),
    "conversation_sizes_all_chats": (jobs.conversation_sizes_all_chats, C.CONVERSATION_SIZES_ALL_CHATS_SQL, {}),
    "daytime_messages": (jobs.daytime_messages, C.DAYTIME_MESSAGES_SQL, {"chat": CHAT}),
    "opening_pairs": (jobs.opening_pairs, C.OPENING_PAIRS_SQL, {"chat": CHAT}),
    "opening_pair_counts": (jobs.opening_pair_counts, C.OPENING_PAIR_COUNTS_SQL, {"chat": CHAT}),
    "collapse_starter": (jobs.collapse_starter, C.COLLAPSE_STARTER_SQL, {"chat": CHAT}),
    "starter_responder": (jobs.starter_responder, C.STARTER_RESPONDER_SQL, {"chat": CHAT}),
    "starter_responder_counts": (jobs.starter_responder_counts, C.STARTER_RESPONDER_COUNTS_SQL, {"chat": CHAT}),
    "starter_counts": (jobs.starter_counts, C.STARTER_COUNTS_SQL, {"chat": CHAT}),
    "responder_counts": (jobs.responder_counts, C.RESPONDER_COUNTS_SQL, {"chat": CHAT}),
    "unanswered_rate": (jobs.unanswered_rate, C.UNANSWERED_RATE_SQL, {"chat": CHAT}),
    "gap_conversations": (jobs.gap_conversations, C.GAP_CONVERSATIONS_SQL, {}),
    "starter_responder_all_chats": (jobs.starter_responder_all_chats, C.STARTER_RESPONDER_ALL_CHATS_SQL, {}),
    "load_alias_pool": (jobs.load_alias_pool, P.LOAD_ALIAS_POOL_SQL, {}),
    "alias_map": (jobs.alias_map, P.ALIAS_MAP_SQL, {}),
    "depseudonymize": (jobs.depseudonymize, P.DEPSEUDONYMIZE_SQL, {}),
    "pseudonymize": (jobs.pseudonymize, P.PSEUDONYMIZE_SQL, {"chat": CHAT}),
    "classify_media": (jobs.classify_media, M.CLASSIFY_MEDIA_SQL, {}),
    "pending_uploads": (jobs.pending_uploads, M.PENDING_UPLOADS_SQL, {}),
    "upload_plan": (jobs.upload_plan, M.UPLOAD_PLAN_SQL, {}),
    "record_uploads": (jobs.record_uploads, M.RECORD_UPLOADS_SQL, {}),
    "deletable_files": (jobs.deletable_files, M.DELETABLE_FILES_SQL, {}),
    "migration_plan": (jobs.migration_plan, M.MIGRATION_PLAN_SQL, {}),
    "apply_migration": (jobs.apply_migration, M.APPLY_MIGRATION_SQL, {}),
    "legacy_media_migration": (jobs.legacy_media_migration, M.MIGRATION_OUTCOMES_SQL, {}),
    "sync_plan": (jobs.sync_plan, M.SYNC_PLAN_SQL, {}),
    "chat_coverage": (jobs.chat_coverage, M.CHAT_COVERAGE_SQL, {}),
    "coverage_gaps": (jobs.coverage_gaps, M.COVERAGE_GAPS_SQL, {}),
    "upload_backlog": (jobs.upload_backlog, M.UPLOAD_BACKLOG_SQL, {}),
    "parse_group_messages": (jobs.parse_group_messages, landed.PARSE_GROUP_MESSAGES_SQL, {}),
    "parse_channel_messages": (jobs.parse_channel_messages, landed.PARSE_CHANNEL_MESSAGES_SQL, {}),
    "parse_chats": (jobs.parse_chats, landed.PARSE_CHATS_SQL, {}),
    "parse_users": (jobs.parse_users, landed.PARSE_USERS_SQL, {}),
    "select_chats": (jobs.select_chats, I.SELECT_CHATS_SQL, {"titles": [CHAT], "usernames": ["x"]}),
    "upsert_chats": (jobs.upsert_chats, I.UPSERT_CHATS_SQL, {}),
    "sync_senders": (jobs.sync_senders, I.SYNC_SENDERS_SQL, {}),
    "chat_checkpoints": (jobs.chat_checkpoints, I.CHAT_CHECKPOINTS_SQL, {}),
    "incremental_slice": (jobs.incremental_slice, I.INCREMENTAL_SLICE_SQL, {}),
    "unsettled_messages": (jobs.unsettled_messages, I.UNSETTLED_MESSAGES_SQL, {}),
    "merge_messages": (jobs.merge_messages, I.MERGE_MESSAGES_SQL, {}),
    "download_plan": (jobs.download_plan, I.DOWNLOAD_PLAN_SQL, {}),
    "group_history_ingest": (jobs.group_history_ingest, I.GROUP_HISTORY_INGEST_SQL, {}),
    "channel_history_ingest": (jobs.channel_history_ingest, I.CHANNEL_HISTORY_INGEST_SQL, {}),
    "extend_alias_map": (jobs.extend_alias_map, P.EXTEND_ALIAS_MAP_SQL, {}),
    "repost_flow": (jobs.repost_flow, L.REPOST_FLOW_SQL, {}),
    "chat_overlap": (jobs.chat_overlap, L.CHAT_OVERLAP_SQL, {}),
    "reply_latency": (jobs.reply_latency, L.REPLY_LATENCY_SQL, {}),
    "rising_words": (jobs.rising_words, W.RISING_WORDS_SQL, {}),
    "post_revisions": (jobs.post_revisions, E.POST_REVISIONS_SQL, {}),
    "media_reconciliation": (jobs.media_reconciliation, M.MEDIA_RECONCILIATION_SQL, {}),
    "backfill_plan": (jobs.backfill_plan, B.BACKFILL_PLAN_SQL, {}),
    "event_timeline": (jobs.event_timeline, T.EVENT_TIMELINE_SQL, {}),
    "cited_sites": (jobs.cited_sites, S.CITED_SITES_SQL, {}),
    "search_index": (jobs.search_index, W.SEARCH_INDEX_SQL, {}),
    "keyword_alerts": (jobs.keyword_alerts, keyword_alerts.KEYWORD_ALERTS_SQL, {}),
    "archive_validation": (jobs.archive_validation, V.ARCHIVE_VALIDATION_SQL, {}),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql, kwargs = CASES[name]
    root = data_dir(scale)
    assert_same(job(spark, root, **kwargs), duck(root), render_sql(sql, **PARAMS))
