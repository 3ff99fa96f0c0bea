"""Runnable jobs: each reads the archive tables under ``root`` and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls, ``job(spark, root, **parameters)``.
Per-chat jobs take ``chat``, an exact chat title; when it is omitted they describe the busiest
chat, as the activity report does. Nothing here collects data beyond the chosen title.

Jobs that produce a new version of a stored table publish it under ``out`` (shared scratch space
if omitted) once it is complete, and return the table read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import (activity, backfill, conversations, events, influence, ingest, media, pseudonyms, relations, report, revisions,
                              sites, sketches, validation, words)
from parley.operators.selection import ChatSelection, chat_messages_base, resolve_chat
from parley.plans import pipelines
from parley.plans.storage import publish_table, scratch_path, stream_source, write_and_read
from parley.sources import csv_export, landed
from parley.sources.archive import Archive, table_path
from parley.streaming import channel_ingest, daily_activity
from parley.streaming import keyword_alerts as alerts


def _chat(a: Archive, chat: str | None) -> ChatSelection:
    """The chats titled ``chat``, or the busiest chat when no title is given, resolved once."""
    if chat is None:
        return report.busiest_chat(a.messages, a.chats)
    return resolve_chat(a.chats, chat)


def _stored(spark: SparkSession, df: DataFrame, table: str, out: str | None) -> DataFrame:
    """``df`` published as ``table`` under ``out`` and read back; messages are stored by chat."""
    return write_and_read(df, table_path(out or scratch_path(spark, table), table), ["chat_id"] if table == "messages" else None)


# --- activity ------------------------------------------------------------------------------

def chat_share(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return activity.chat_share(a.messages, a.chats)


def users_by_message_count(spark: SparkSession, root: str, chat: str | None = None,
                           limit: int | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.users_by_message_count(a.messages, a.chats, a.users, _chat(a, chat), limit)


def weekday_share(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.weekday_share(a.messages, a.chats, _chat(a, chat))


def user_weekday_share(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.user_weekday_share(a.messages, a.chats, a.users, _chat(a, chat))


def user_weekday_ranked(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.user_weekday_ranked(a.messages, a.chats, a.users, _chat(a, chat))


def month_share(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.month_share(a.messages, a.chats, _chat(a, chat))


def year_month_share(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.year_month_share(a.messages, a.chats, _chat(a, chat))


def user_month_ranked(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.user_month_ranked(a.messages, a.chats, a.users, _chat(a, chat))


def content_type_share(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.content_type_share(a.messages, a.chats, _chat(a, chat))


def user_content_type_ranked(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.user_content_type_ranked(a.messages, a.chats, a.users, _chat(a, chat))


def keyword_month_share(spark: SparkSession, root: str, chat: str | None = None,
                        keywords: Sequence[str] = activity.DEFAULT_KEYWORDS) -> DataFrame:
    a = Archive(spark, root)
    return activity.keyword_month_share(a.messages, a.chats, _chat(a, chat), keywords)


def text_lengths(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.text_lengths(a.messages, a.chats, a.users, _chat(a, chat))


def avg_text_length(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.avg_text_length(a.messages, a.chats, a.users, _chat(a, chat))


def message_hour_weekday(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return activity.message_hour_weekday(a.messages, a.chats, a.users, _chat(a, chat))


def user_share_all_chats(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return activity.user_share_all_chats(a.messages, a.chats)


def weekday_hour_by_chat(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekday_hour_by_chat(Archive(spark, root).messages)


def keyword_trend_by_chat(spark: SparkSession, root: str,
                          keywords: Sequence[str] = activity.DEFAULT_KEYWORDS) -> DataFrame:
    return activity.keyword_trend_by_chat(Archive(spark, root).messages, keywords)


def content_type_trend_by_chat(spark: SparkSession, root: str) -> DataFrame:
    return activity.content_type_trend_by_chat(Archive(spark, root).messages)


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.author_retention(Archive(spark, root).messages)


# --- report --------------------------------------------------------------------------------

def chat_counts(spark: SparkSession, root: str, pattern: str = "%") -> DataFrame:
    a = Archive(spark, root)
    return report.chat_counts(a.messages, a.chats, pattern)


def top_chats(spark: SparkSession, root: str, pattern: str = "%", k: int = 2) -> DataFrame:
    a = Archive(spark, root)
    return report.top_chats(a.messages, a.chats, pattern, k)


def chat_messages(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return report.chat_messages(a.messages, a.chats, a.users, _chat(a, chat))


def author_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return report.author_counts(a.messages, a.chats, a.users, _chat(a, chat))


def active_authors(spark: SparkSession, root: str, chat: str | None = None,
                   threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.active_authors(a.messages, a.chats, a.users, _chat(a, chat), threshold)


def active_authors_all_chats(spark: SparkSession, root: str, threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.active_authors_all_chats(a.messages, a.users, threshold)


def weekday_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return report.weekday_counts(a.messages, a.chats, a.users, _chat(a, chat))


def author_weekday_activity(spark: SparkSession, root: str, chat: str | None = None,
                            threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.author_weekday_activity(a.messages, a.chats, a.users, _chat(a, chat), threshold)


def hour_weekday_grid(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return report.hour_weekday_grid(a.messages, a.chats, a.users, _chat(a, chat))


def author_hours_on_day(spark: SparkSession, root: str, chat: str | None = None, day: str = "Friday",
                        threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.author_hours_on_day(a.messages, a.chats, a.users, _chat(a, chat), day, threshold)


def content_type_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return report.content_type_counts(a.messages, a.chats, a.users, _chat(a, chat))


def author_content_types(spark: SparkSession, root: str, chat: str | None = None,
                         threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.author_content_types(a.messages, a.chats, a.users, _chat(a, chat), threshold)


def content_type_leaders(spark: SparkSession, root: str, chat: str | None = None, ctype: str = "messagePhoto",
                         threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.content_type_leaders(a.messages, a.chats, a.users, _chat(a, chat), ctype, threshold)


def author_text_lengths(spark: SparkSession, root: str, chat: str | None = None,
                        threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.author_text_lengths(a.messages, a.chats, a.users, _chat(a, chat), threshold)


def text_length_boxplot(spark: SparkSession, root: str, chat: str | None = None,
                        threshold: int = report.DEFAULT_THRESHOLD) -> DataFrame:
    a = Archive(spark, root)
    return report.text_length_boxplot(a.messages, a.chats, a.users, _chat(a, chat), threshold)


# --- conversations -------------------------------------------------------------------------

def conversation_sizes(spark: SparkSession, root: str, chat: str | None = None,
                       shift_hours: int = conversations.DAY_SHIFT_HOURS) -> DataFrame:
    a = Archive(spark, root)
    return conversations.conversation_sizes(a.messages, a.chats, a.users, _chat(a, chat), shift_hours)


def conversation_size_histogram(spark: SparkSession, root: str, chat: str | None = None,
                                below: int | None = None) -> DataFrame:
    return conversations.conversation_size_histogram(conversation_sizes(spark, root, chat), below)


def conversation_stats(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    return conversations.conversation_stats(conversation_sizes(spark, root, chat))


def conversation_sizes_all_chats(spark: SparkSession, root: str,
                                 shift_hours: int = conversations.DAY_SHIFT_HOURS) -> DataFrame:
    return conversations.conversation_sizes_all_chats(Archive(spark, root).messages, shift_hours)


def daytime_messages(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return conversations.daytime_messages(a.messages, a.chats, a.users, _chat(a, chat))


def opening_pairs(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return conversations.opening_pairs(a.messages, a.chats, a.users, _chat(a, chat))


def opening_pair_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    return conversations.opening_pair_counts(opening_pairs(spark, root, chat))


def collapse_starter(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return conversations.collapse_starter(a.messages, a.chats, a.users, _chat(a, chat))


def starter_responder(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return conversations.starter_responder(a.messages, a.chats, a.users, _chat(a, chat))


def starter_responder_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    return conversations.starter_responder_counts(starter_responder(spark, root, chat))


def starter_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    a = Archive(spark, root)
    return conversations.starter_counts(conversations.daily_starters(a.messages, a.chats, a.users, _chat(a, chat)))


def responder_counts(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    return conversations.responder_counts(starter_responder(spark, root, chat))


def unanswered_rate(spark: SparkSession, root: str, chat: str | None = None) -> DataFrame:
    return conversations.unanswered_rate(starter_responder(spark, root, chat))


def gap_conversations(spark: SparkSession, root: str,
                      gap_minutes: int = conversations.DEFAULT_GAP_MINUTES) -> DataFrame:
    return conversations.gap_conversations(Archive(spark, root).messages, gap_minutes)


def starter_responder_all_chats(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return conversations.starter_responder_all_chats(a.messages, a.users)


# --- relations, words and revisions ---------------------------------------------------------

def repost_flow(spark: SparkSession, root: str) -> DataFrame:
    return relations.repost_flow(Archive(spark, root).messages)


def chat_overlap(spark: SparkSession, root: str) -> DataFrame:
    return relations.chat_overlap(Archive(spark, root).messages)


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_latency(Archive(spark, root).messages)


def rising_words(spark: SparkSession, root: str, k: int = words.TOP_WORDS) -> DataFrame:
    return words.rising_words(Archive(spark, root).messages, k)


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    return events.event_timeline(Archive(spark, root).messages)


def cited_sites(spark: SparkSession, root: str) -> DataFrame:
    return sites.cited_sites(Archive(spark, root).messages)


def influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return influence.influence_rank(Archive(spark, root).messages)


def search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the word index of all message texts, in which ``words.look_up`` finds a word."""
    target = table_path(out or scratch_path(spark, "search-index"), "search_index")
    publish_table(words.search_index(Archive(spark, root).messages), target, ["part"], sort_by=["word", "chat_id", "month"])
    return spark.read.parquet(target).select("word", "chat_id", "month", "n_messages", "ids")


def post_revisions(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return revisions.post_revisions(a.channel_posts, a.messages)


def media_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.media_reconciliation(a.messages, a.media_files, a.remote_files)


# --- pseudonyms ----------------------------------------------------------------------------

def load_alias_pool(spark: SparkSession, root: str) -> DataFrame:
    return pseudonyms.load_alias_pool(Archive(spark, root).alias_words)


def _aliases(spark: SparkSession, root: str, seed: str) -> DataFrame:
    a = Archive(spark, root)
    return pseudonyms.alias_map(a.users, a.chats, pseudonyms.load_alias_pool(a.alias_words), seed)


def alias_map(spark: SparkSession, root: str, seed: str = pseudonyms.DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Store the alias map, in a folder apart from any report."""
    return _stored(spark, _aliases(spark, root, seed), "alias_map", out)


def extend_alias_map(spark: SparkSession, root: str, seed: str = pseudonyms.DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Store the alias map of known people and chats together with those that have landed since."""
    a = Archive(spark, root)
    names = pseudonyms.names_to_alias(a.user_profiles, a.chat_profiles)
    pool = pseudonyms.load_alias_pool(a.alias_words)
    return _stored(spark, pseudonyms.extend_aliases(_aliases(spark, root, seed), names, pool, seed), "alias_map", out)


def depseudonymize(spark: SparkSession, root: str, seed: str = pseudonyms.DEFAULT_SEED) -> DataFrame:
    return pseudonyms.depseudonymize(_aliases(spark, root, seed))


def pseudonymize(spark: SparkSession, root: str, chat: str | None = None,
                 seed: str = pseudonyms.DEFAULT_SEED) -> DataFrame:
    a = Archive(spark, root)
    cm = chat_messages_base(a.messages, a.chats, a.users, _chat(a, chat), ("chat_id", "id"))
    return pseudonyms.pseudonymize(cm, a.chats, _aliases(spark, root, seed))


def anonymized_archive(spark: SparkSession, root: str, seed: str = pseudonyms.DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Store all messages under pseudonyms in ``out/release`` and the alias map in ``out/private``."""
    a, out = Archive(spark, root), out or scratch_path(spark, "anonymized")
    aliases = _stored(spark, _aliases(spark, root, seed), "alias_map", f"{out}/private")
    released = pseudonyms.anonymize_archive(a.messages, a.chats, a.users, aliases)
    return write_and_read(released, table_path(f"{out}/release", "anonymized_messages"))


# --- media ---------------------------------------------------------------------------------

def classify_media(spark: SparkSession, root: str) -> DataFrame:
    return media.classify_media(Archive(spark, root).channel_posts)


def pending_uploads(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.pending_uploads(a.messages, a.chats)


def upload_plan(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.upload_plan(media.pending_uploads(a.messages, a.chats), a.media_files)


def record_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the archive with the public links of finished uploads, and the local files that may go as ``deletable_files``."""
    a, out = Archive(spark, root), out or scratch_path(spark, "record-uploads")
    _stored(spark, media.deletable_files(a.media_files, a.transfer_log), "deletable_files", out)
    return _stored(spark, media.record_uploads(a.messages, a.transfer_log), "messages", out)


def deletable_files(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.deletable_files(a.media_files, a.transfer_log)


def upload_lag(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.upload_lag(a.messages, a.transfer_log)


def migration_plan(spark: SparkSession, root: str, host: str = media.DEFAULT_LEGACY_HOST) -> DataFrame:
    return media.migration_plan(Archive(spark, root).messages, host)


def apply_migration(spark: SparkSession, root: str, host: str = media.DEFAULT_LEGACY_HOST,
                    out: str | None = None) -> DataFrame:
    """Store the archive with the new links of media moved off the legacy host."""
    a = Archive(spark, root)
    return _stored(spark, media.apply_migration(a.messages, a.transfer_log, host), "messages", out)


def legacy_media_migration(spark: SparkSession, root: str, host: str = media.DEFAULT_LEGACY_HOST, out: str | None = None) -> DataFrame:
    """Store the archive with the new links, and what became of each message on the legacy host as ``migration``."""
    a, out = Archive(spark, root), out or scratch_path(spark, "legacy-migration")
    _stored(spark, media.apply_migration(a.messages, a.transfer_log, host), "messages", out)
    return _stored(spark, media.migration_outcomes(a.messages, a.transfer_log, host), "migration", out)


def sync_plan(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.sync_plan(a.media_files, a.remote_files)


def chat_coverage(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.chat_coverage(a.messages, a.chats)


def coverage_gaps(spark: SparkSession, root: str, cutoff: str = media.DEFAULT_COVERAGE_CUTOFF) -> DataFrame:
    return media.coverage_gaps(chat_coverage(spark, root), cutoff)


def upload_backlog(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return media.upload_backlog(a.messages, a.chats)


# --- landed payloads and ingest ------------------------------------------------------------

def parse_group_messages(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_group_messages(Archive(spark, root).group_pages)


def parse_channel_messages(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_channel_messages(Archive(spark, root).channel_posts)


def parse_chats(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_chats(Archive(spark, root).chat_profiles)


def parse_users(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_users(Archive(spark, root).user_profiles)


def select_chats(spark: SparkSession, root: str, titles: Sequence[str] = (),
                 usernames: Sequence[str] = ()) -> DataFrame:
    return ingest.select_chats(Archive(spark, root).chats, titles, usernames)


def upsert_chats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the chats table after loading landed chat payloads."""
    a = Archive(spark, root)
    return _stored(spark, ingest.upsert_chats(a.chats, a.chat_profiles), "chats", out)


def sync_senders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the users table after loading the profiles of a landed batch's senders."""
    a = Archive(spark, root)
    return _stored(spark, ingest.sync_senders(a.users, a.group_pages, a.user_profiles), "users", out)


def chat_checkpoints(spark: SparkSession, root: str, redownload: bool = False,
                     floor: str = ingest.DEFAULT_FLOOR) -> DataFrame:
    a = Archive(spark, root)
    return ingest.chat_checkpoints(a.messages, a.chats, redownload, floor)


def incremental_slice(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return ingest.incremental_slice(a.channel_posts, a.messages)


def unsettled_messages(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return ingest.unsettled_messages(a.channel_posts, a.messages)


def merge_messages(spark: SparkSession, root: str, update: bool = True, out: str | None = None) -> DataFrame:
    """Store the archive with all landed channel posts merged in; without ``update`` stored rows stay as they are."""
    a = Archive(spark, root)
    return _stored(spark, ingest.merge_channel_posts(a.messages, a.channel_posts, update), "messages", out)


def download_plan(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return ingest.download_plan(a.channel_posts, a.messages, a.media_files)


def group_history_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the archive with the new messages of landed group pages."""
    a = Archive(spark, root)
    return _stored(spark, ingest.group_history_ingest(a.messages, a.group_pages), "messages", out)


def channel_history_ingest(spark: SparkSession, root: str, redownload: bool = False,
                           out: str | None = None) -> DataFrame:
    """Store the archive with landed channel posts from each channel's checkpoint on, and the media to fetch as ``download_plan``."""
    a, out = Archive(spark, root), out or scratch_path(spark, "channel-history")
    _stored(spark, ingest.download_plan(a.channel_posts, a.messages, a.media_files), "download_plan", out)
    return _stored(spark, ingest.channel_history_ingest(a.messages, a.channel_posts, redownload), "messages", out)


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return backfill.backfill_plan(a.messages, a.channel_posts)


def import_chat_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the archive rebuilt from the CSV files under ``folder`` that its database exported."""
    return _stored(spark, csv_export.read_database_csv(spark, folder), "messages", out)


def archive_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load everything that has landed into a new version of the archive; returns what changed per chat."""
    return pipelines.load_archive(spark, root, out or scratch_path(spark, "archive"))


# --- validation and sketches ---------------------------------------------------------------

def archive_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the good rows as ``messages`` and the bad ones with their reason as ``quarantine``; returns all of them."""
    out = out or scratch_path(spark, "validation")
    pipelines.validate_archive(spark, root, out)
    good, bad = (spark.read.parquet(table_path(out, t)) for t in ("messages", "quarantine"))
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_senders(Archive(spark, root).messages)


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_text_length_quantiles(Archive(spark, root).messages)


# --- jobs that write -----------------------------------------------------------------------

def export_chat_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the per-chat CSV export (to shared scratch space unless ``out`` is given)."""
    a = Archive(spark, root)
    target = out or scratch_path(spark, "chat-csv")
    return csv_export.export_chat_csv(a.messages, a.chats, target)


def stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                  files_per_trigger: int = 100) -> DataFrame:
    """Stream the landed ``channel_posts`` files under ``root`` into the archive."""
    base = out or scratch_path(spark, "stream-ingest")
    a = Archive(spark, root)
    landing, glob = stream_source(spark, f"{root.rstrip('/')}/channel_posts.parquet")
    return channel_ingest.stream_ingest(spark, landing, a.messages, f"{base}/reduced", f"{base}/checkpoint",
                                        files_per_trigger, glob)


def daily_activity_stream(spark: SparkSession, root: str, out: str | None = None,
                          files_per_trigger: int = 100) -> DataFrame:
    """Stream the ``messages`` files under ``root`` into running per-day counts."""
    base = out or scratch_path(spark, "daily-activity")
    source, glob = stream_source(spark, f"{root.rstrip('/')}/messages.parquet")
    return daily_activity.daily_activity_stream(spark, source, f"{base}/counts", f"{base}/checkpoint",
                                                files_per_trigger, glob)


def keyword_alerts(spark: SparkSession, root: str, keywords: Sequence[str] = activity.DEFAULT_KEYWORDS, out: str | None = None,
                   files_per_trigger: int = 100) -> DataFrame:
    """Stream the landed ``channel_posts`` files under ``root`` into alerts on keywords that several channels mention in an hour."""
    base = out or scratch_path(spark, "keyword-alerts")
    landing, glob = stream_source(spark, f"{root.rstrip('/')}/channel_posts.parquet")
    return alerts.keyword_alerts(spark, landing, f"{base}/mentions", f"{base}/checkpoint", keywords, files_per_trigger, glob)


def report_tables(spark: SparkSession, root: str, out: str | None = None, chat: str | None = None,
                  seed: str = pseudonyms.DEFAULT_SEED, pattern: str = "%", anonymize: bool = True) -> DataFrame:
    """Write one chat's report tables; returns ``table, path, rows``.

    Without ``chat`` that is the busiest chat whose title matches the LIKE ``pattern``, which also
    limits the tables that compare chats. Names are pseudonyms unless ``anonymize`` is false; a
    later run into the same ``out`` keeps the aliases given before.
    """
    base = out or scratch_path(spark, "report")
    return pipelines.write_report_tables(spark, root, f"{base}/tables", f"{base}/private", chat, seed,
                                         pattern=pattern, anonymize=anonymize)


def configured_report(spark: SparkSession, root: str, pattern: str = "%", anonymize: bool = True, out: str | None = None) -> DataFrame:
    """Write the report of the busiest chat among titles like ``pattern``; returns each table's number of rows."""
    base = out or scratch_path(spark, "configured-report")
    return pipelines.configured_report(spark, root, f"{base}/tables", f"{base}/private", pattern, anonymize)


def sync_folders(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Copy the media files under ``source`` that ``destination`` lacks or holds in another size; returns all files there."""
    return pipelines.sync_folders(spark, source, destination)


def group_history_report(spark: SparkSession, root: str, out: str | None = None,
                         seed: str = pseudonyms.DEFAULT_SEED) -> DataFrame:
    base = out or scratch_path(spark, "group-report")
    return pipelines.group_history_report(spark, root, f"{base}/public", f"{base}/private", seed)


def channel_refresh(spark: SparkSession, root: str, out: str | None = None,
                    usernames: Sequence[str] | None = None, media_root: str | None = None, store_root: str | None = None,
                    public_base: str | None = None) -> DataFrame:
    """Load new posts, upload pending media and the CSV export to the store, and return the export's manifest.

    Without a media folder, store and public address nothing is copied; see ``pipelines.refresh_channels``.
    """
    base = out or scratch_path(spark, "channel-refresh")
    return pipelines.refresh_channels(spark, root, base, usernames, media_root, store_root, public_base)


def publish_archive(spark: SparkSession, root: str, media_root: str, store_root: str, public_base: str, out: str | None = None) -> DataFrame:
    """Upload pending media and a CSV of every chat, and store the archive with its new links; returns what was published per chat."""
    return pipelines.publish_archive(spark, root, out or scratch_path(spark, "publication"), media_root, store_root, public_base)
