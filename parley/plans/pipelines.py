"""End-to-end pipelines that write their results.

* ``load_group_history``  – landed group pages, chat and user payloads -> archive tables.
* ``load_channel_history`` – landed channel posts -> archive, plus the media still to download.
* ``write_report_tables`` – the busiest chat's report tables, pseudonymised, plus the alias map
  stored apart from them.
* ``group_history_report`` – the two above chained.
* ``refresh_channels``    – channel load, download list, upload plan, copy (optional), record
  public links, CSV export.
* ``publish_archive``     – pending media and one CSV per chat to the store, new links into the archive.
* ``load_archive``        – everything that has landed, all tables switched to the new version at once.
* ``sync_folders``        – one media folder brought up to date with another.
* ``validate_archive``    – clean archive and quarantined rows.

Every table is written to a new location and published after success (``publish_table``). The
outputs a later step reads are read back from storage, which also cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import conversations, ingest, media, pseudonyms, report, validation
from parley.operators.selection import ChatArg, ChatSelection, chat_messages_base, messages_of_title, resolve_chat
from parley.plans.storage import (cut_lineage, path_exists, publish_partitions, publish_table, published_together, remove_scratch,
                                  write_and_read)
from parley.sources import csv_export
from parley.sources.archive import Archive, table_path
from parley.sources.files import list_files
from parley.sources.object_store import as_transfer_log, publish_files
from parley.sources.schemas import MESSAGES

MANIFEST_SCHEMA = "table string, path string, rows bigint"


def _publish_all(spark: SparkSession, out: str, tables: dict[str, DataFrame],
                 partition_by: dict[str, list[str]] | None = None, parallel: int = 1) -> DataFrame:
    """Publish each table under ``out`` and return a manifest with its row count.

    With ``parallel`` > 1 several tables are written at once from driver threads; Spark runs
    their jobs side by side, which keeps the cluster busy when each table is small.
    """
    def publish(item):
        name, df = item
        path = publish_table(df, table_path(out, name), (partition_by or {}).get(name))
        return name, path, spark.read.parquet(path).count()

    if parallel > 1:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            entries = list(pool.map(publish, tables.items()))
    else:
        entries = [publish(item) for item in tables.items()]
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def load_group_history(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load landed group pages, chat payloads and sender profiles under ``root`` into new
    ``messages``, ``chats`` and ``users`` tables under ``out``."""
    a = Archive(spark, root)
    return _publish_all(spark, out, {
        "messages": ingest.group_history_ingest(a.messages, a.group_pages),
        "chats": ingest.upsert_chats(a.chats, a.chat_profiles),
        "users": ingest.sync_senders(a.users, a.group_pages, a.user_profiles),
    }, {"messages": ["chat_id"]})


def load_channel_history(spark: SparkSession, root: str, out: str, redownload: bool = False,
                         usernames: Sequence[str] | None = None) -> DataFrame:
    """Load landed channel posts (optionally only of allowed channels) into a new archive and
    list the media files still to download."""
    a = Archive(spark, root)
    posts = a.channel_posts
    if usernames is not None:
        allowed = ingest.select_chats(ingest.upsert_chats(a.chats, a.chat_profiles), (), usernames)
        posts = posts.join(allowed.select(F.col("id").alias("channel_id")), "channel_id", "left_semi")
    return _publish_all(spark, out, {
        "messages": ingest.channel_history_ingest(a.messages, posts, redownload),
        "download_plan": ingest.download_plan(posts, a.messages, a.media_files),
    }, {"messages": ["chat_id"]})


def load_archive(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load all landed pages, posts, chats and users into a new version of the archive; returns what changed per chat.

    ``out`` then holds ``messages``, ``chats`` and ``users``, the landed messages that lack an id, chat, sender
    or date as ``set_aside``, and the returned table as ``changes``. It is replaced as a whole after every
    table is written, so readers never see tables of different loads.
    """
    a = Archive(spark, root)
    pages, posts, unusable = ingest.split_landed(a.group_pages, a.channel_posts)
    with published_together(spark, out) as staging:
        loaded = ingest.channel_history_ingest(ingest.group_history_ingest(a.messages, pages), posts, redownload=True)
        loaded = write_and_read(loaded, table_path(staging, "messages"), ["chat_id"])
        publish_table(ingest.upsert_chats(a.chats, a.chat_profiles), table_path(staging, "chats"))
        publish_table(ingest.sync_senders(a.users, a.group_pages, a.user_profiles), table_path(staging, "users"))
        publish_table(unusable, table_path(staging, "set_aside"))
        publish_table(ingest.archive_changes(a.messages, loaded), table_path(staging, "changes"))
    return spark.read.parquet(table_path(out, "changes"))


REPORT_COLUMNS = ("chat_id", "id", "sender_user_id", "send_date", "content_type", "message_text")


def update_archive_in_place(spark: SparkSession, archive: str, touched_ids: DataFrame, load) -> list[str]:
    """Load landed rows into an archive stored partitioned by ``chat_id``, rewriting only the
    partitions of the chats the batch touches (``touched_ids``, one column ``id``).

    ``load(stored)`` applies the load rule to the touched chats' stored rows, which partition
    pruning reads alone, so the work grows with the batch, not with the archive. Returns the
    rewritten partition folders.
    """
    # Each touched chat is one partition folder that the driver moves, so their ids are at hand anyway.
    touched = [r["id"] for r in touched_ids.select("id").distinct().collect()]
    stored = spark.read.schema(MESSAGES).parquet(archive).where(F.col("chat_id").isin(touched))
    return publish_partitions(load(stored), archive, "chat_id")


def load_channel_history_in_place(spark: SparkSession, archive: str, posts: DataFrame,
                                  redownload: bool = False) -> list[str]:
    """Incremental channel load into a ``chat_id``-partitioned archive."""
    touched = posts.select(F.col("channel_id").alias("id")).distinct()
    return update_archive_in_place(spark, archive, touched,
                                   lambda stored: ingest.channel_history_ingest(stored, posts, redownload))


def load_group_history_in_place(spark: SparkSession, archive: str, pages: DataFrame) -> list[str]:
    """Incremental group load into a ``chat_id``-partitioned archive (new messages only)."""
    touched = pages.select(F.explode("messages.chat_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return update_archive_in_place(spark, archive, touched, lambda stored: ingest.group_history_ingest(stored, pages))


def _chats_of_transfers(log: DataFrame) -> DataFrame:
    """The chats (one column ``id``) whose files a transfer log names; keys start with the chat."""
    return log.select(F.split("dest_key", "/")[0].try_cast("long").alias("id")).where("id is not null").distinct()


def record_uploads_in_place(spark: SparkSession, archive: str, log: DataFrame) -> list[str]:
    """Put the links of finished uploads into a ``chat_id``-partitioned archive, rewriting only the chats concerned."""
    done = log.where((F.col("kind") == media.UPLOAD) & (F.col("status") == media.OK))
    return update_archive_in_place(spark, archive, _chats_of_transfers(done), lambda stored: media.record_uploads(stored, done))


def apply_migration_in_place(spark: SparkSession, archive: str, log: DataFrame, host: str = media.DEFAULT_LEGACY_HOST) -> list[str]:
    """Put the links of finished migrations into a ``chat_id``-partitioned archive, rewriting only the chats concerned."""
    done = log.where((F.col("kind") == media.MIGRATE) & (F.col("status") == media.OK))
    return update_archive_in_place(spark, archive, _chats_of_transfers(done), lambda stored: media.apply_migration(stored, done, host))


def report_tables(messages: DataFrame, chats: DataFrame, users: DataFrame, aliases: DataFrame | None,
                  chat: ChatArg, threshold: int = report.DEFAULT_THRESHOLD,
                  anonymize: bool = True) -> dict[str, DataFrame]:
    """The report tables of one chat; with ``anonymize`` author names and the chat title are
    replaced by their aliases."""
    m, c, u = messages, chats, users
    title = resolve_chat(chats, chat)
    sizes = conversations.conversation_sizes(m, c, u, title)
    answered = conversations.starter_responder(m, c, u, title)
    tables = {
        "chat_counts": report.chat_counts(m, c),
        "top_chats": report.top_chats(m, c),
        "author_counts": report.author_counts(m, c, u, title),
        "active_authors": report.active_authors(m, c, u, title, threshold),
        "weekday_counts": report.weekday_counts(m, c, u, title),
        "author_weekday_activity": report.author_weekday_activity(m, c, u, title, threshold),
        "hour_weekday_grid": report.hour_weekday_grid(m, c, u, title),
        "author_hours_friday": report.author_hours_on_day(m, c, u, title, "Friday", threshold),
        "author_hours_wednesday": report.author_hours_on_day(m, c, u, title, "Wednesday", threshold),
        "content_type_counts": report.content_type_counts(m, c, u, title),
        "author_content_types": report.author_content_types(m, c, u, title, threshold),
        "photo_leaders": report.content_type_leaders(m, c, u, title, "messagePhoto", threshold),
        "sticker_leaders": report.content_type_leaders(m, c, u, title, "messageSticker", threshold),
        "author_text_lengths": report.author_text_lengths(m, c, u, title, threshold),
        "text_length_boxplot": report.text_length_boxplot(m, c, u, title, threshold),
        "conversation_sizes": sizes,
        "conversation_size_histogram": conversations.conversation_size_histogram(sizes),
        "conversation_stats": conversations.conversation_stats(sizes),
        "opening_pair_counts": conversations.opening_pair_counts(conversations.opening_pairs(m, c, u, title)),
        "starter_responder_counts": conversations.starter_responder_counts(answered),
        "starter_counts": conversations.starter_counts(conversations.daily_starters(m, c, u, title)),
        "responder_counts": conversations.responder_counts(answered),
        "unanswered_rate": conversations.unanswered_rate(answered),
    }
    if anonymize:
        for key, df in list(tables.items()):
            for col in {"name", "first", "second"} & set(df.columns):
                df = pseudonyms.replace_names(df, aliases, col, pseudonyms.PERSON)
            if "chat_title" in df.columns:
                df = pseudonyms.replace_names(df, aliases, "chat_title", pseudonyms.CHAT)
            tables[key] = df
        cm = chat_messages_base(m, c, u, title, ("chat_id", "id"))
        tables["messages_pseudonymized"] = pseudonyms.pseudonymize(cm, c, aliases)
    return tables


def _write_report(spark: SparkSession, messages: DataFrame, chats: DataFrame, users: DataFrame,
                  words: DataFrame, out: str, private_out: str, chat: str | None, seed: str,
                  threshold: int, anonymize: bool, pattern: str = "%", parallel: int = 4,
                  only: Sequence[str] | None = None) -> DataFrame:
    """Write the alias map (apart), then the report tables of one chat, or ``only`` some of them.

    Names that an earlier report's map in ``private_out`` holds keep their alias. The map is read
    back from storage and the chat's messages are materialised once in shared scratch space, so
    the two dozen tables reuse them instead of re-deriving them. Users and aliases are joined by merging,
    as broadcasts would pass all people through the driver once for every table.
    """
    aliases = None
    if anonymize:
        stored = table_path(private_out, "alias_map")
        existing = spark.read.parquet(stored) if path_exists(spark, stored) else None
        aliases = write_and_read(pseudonyms.alias_map(users, chats, pseudonyms.load_alias_pool(words), seed, existing), stored).hint("merge")
    title = chat if chat is not None else (report.busiest_title(messages, chats, pattern) or "")
    selection = resolve_chat(chats, title)
    base, base_path = cut_lineage(messages_of_title(messages.select(*REPORT_COLUMNS), chats, selection), spark,
                                  "report-base")
    tables = report_tables(base, chats, users.hint("merge"), aliases, selection, threshold, anonymize)
    tables["chat_counts"] = report.chat_counts(messages, chats, pattern)
    tables["top_chats"] = report.top_chats(messages, chats, pattern)
    if anonymize:
        for key in ("chat_counts", "top_chats"):
            tables[key] = pseudonyms.replace_names(tables[key], aliases, "chat_title", pseudonyms.CHAT)
    manifest = _publish_all(spark, out, {name: df for name, df in tables.items() if only is None or name in only}, parallel=parallel)
    remove_scratch(spark, base_path)
    return manifest


def write_report_tables(spark: SparkSession, root: str, out: str, private_out: str,
                        chat: str | None = None, seed: str = pseudonyms.DEFAULT_SEED,
                        threshold: int = report.DEFAULT_THRESHOLD, anonymize: bool = True, pattern: str = "%") -> DataFrame:
    """Write every report table of one chat (by default the busiest whose title matches
    ``pattern``) under ``out`` and, if names are replaced, the alias map under ``private_out``;
    returns the manifest."""
    a = Archive(spark, root)
    return _write_report(spark, a.messages, a.chats, a.users, a.alias_words, out, private_out, chat, seed,
                         threshold, anonymize, pattern)


#: The tables of the configured report.
CONFIGURED_TABLES = (
    "chat_counts", "author_counts", "weekday_counts", "author_weekday_activity", "hour_weekday_grid", "author_hours_friday",
    "author_hours_wednesday", "content_type_counts", "author_content_types", "photo_leaders", "sticker_leaders", "text_length_boxplot",
    "conversation_size_histogram", "conversation_stats", "opening_pair_counts", "starter_responder_counts", "starter_counts",
    "responder_counts", "unanswered_rate")


def configured_report(spark: SparkSession, root: str, out: str, private_out: str, pattern: str = "%", anonymize: bool = True,
                      seed: str = pseudonyms.DEFAULT_SEED) -> DataFrame:
    """Write the report of the busiest chat whose title matches the LIKE ``pattern``: report_table, chat_title, row_count.

    With ``anonymize`` all names and titles, also the returned one, are aliases, whose map is stored in
    ``private_out``. Without a matching chat nothing is written and no row returned.
    """
    a = Archive(spark, root)
    title = report.busiest_title(a.messages, a.chats, pattern)
    if title is None:
        return spark.createDataFrame([], "report_table string, chat_title string, row_count bigint")
    written = _write_report(spark, a.messages, a.chats, a.users, a.alias_words, out, private_out, title, seed,
                            report.DEFAULT_THRESHOLD, anonymize, pattern, only=CONFIGURED_TABLES)
    written = written.select(F.col("table").alias("report_table"), F.lit(title).alias("chat_title"), F.col("rows").alias("row_count"))
    if not anonymize:
        return written
    aliases = spark.read.parquet(table_path(private_out, "alias_map"))
    return pseudonyms.replace_names(written, aliases, "chat_title", pseudonyms.CHAT)


def group_history_report(spark: SparkSession, root: str, out: str, private_out: str,
                         seed: str = pseudonyms.DEFAULT_SEED) -> DataFrame:
    """Load landed group history into ``out/archive`` and write the report from it."""
    archive_out = f"{out.rstrip('/')}/archive"
    load_group_history(spark, root, archive_out)
    a = Archive(spark, root)
    b = Archive(spark, archive_out)
    return _write_report(spark, b.messages, b.chats, b.users, a.alias_words, f"{out.rstrip('/')}/report",
                         private_out, None, seed, report.DEFAULT_THRESHOLD, True)


def refresh_channels(spark: SparkSession, root: str, out: str, usernames: Sequence[str] | None = None,
                     media_root: str | None = None, store_root: str | None = None,
                     public_base: str | None = None) -> DataFrame:
    """Refresh allowed channels end to end and return the CSV export manifest.

    With ``media_root``/``store_root``/``public_base`` the pending files and then the exported CSV files
    are copied to the store (``csv/<chat>/<part>``) and those results recorded; otherwise the transfer log
    under ``root`` supplies the results. Links are put in before the archive is written, once.
    """
    out = out.rstrip("/")
    a = Archive(spark, root)
    publish_table(ingest.upsert_chats(a.chats, a.chat_profiles), table_path(out, "chats"))
    known = Archive(spark, out).chats
    chats = known if usernames is None else ingest.select_chats(known, (), usernames)
    posts = a.channel_posts.join(chats.select(F.col("id").alias("channel_id")), "channel_id", "left_semi") if usernames is not None else a.channel_posts
    publish_table(ingest.download_plan(posts, a.messages, a.media_files), table_path(out, "download_plan"))
    loaded = ingest.channel_history_ingest(a.messages, posts)
    transfers = a.transfer_log
    copies = bool(media_root and store_root and public_base)
    if copies:
        plan = media.upload_plan(media.pending_uploads(loaded, known), a.media_files)
        publish_table(publish_files(plan, media_root, store_root, public_base), table_path(out, "transfers"))
        transfers = as_transfer_log(spark.read.parquet(table_path(out, "transfers")), media.UPLOAD)
    publish_table(media.record_uploads(loaded, transfers), table_path(out, "messages"), ["chat_id"])
    publish_table(media.deletable_files(a.media_files, transfers), table_path(out, "deletable_files"))
    manifest = csv_export.export_chat_csv(Archive(spark, out).messages, chats, f"{out}/csv")
    if copies:
        publish_table(upload_chat_csv(spark, f"{out}/csv", store_root, public_base), table_path(out, "csv_transfers"))
    return manifest


def publish_archive(spark: SparkSession, root: str, out: str, media_root: str, store_root: str, public_base: str) -> DataFrame:
    """Upload what the archive still holds back, link it, and publish every chat as CSV.

    Under ``out`` this writes ``transfers`` (what became of each copied file), ``messages`` (the archive with the
    new links), ``deletable_files`` (local files now in the store), ``csv``, ``csv_transfers`` and ``published``, which
    is returned: per chat the files and bytes copied now, pending messages left without a file in the store, and
    messages in its CSV.

    A link is only set once its whole file is in the store; files that fail stay pending. CSV files go to
    ``csv-<time>/<chat id>/`` in the store, since chats can share a username and a folder of its own keeps
    parts of an earlier export out. If one of them can't be copied, an error names it.
    """
    out = out.rstrip("/")
    a = Archive(spark, root)
    pending = media.pending_uploads(a.messages, a.chats)
    plan, plan_path = cut_lineage(media.upload_plan(pending, a.media_files), spark, "upload-plan")
    publish_table(publish_files(plan, media_root, store_root, public_base), table_path(out, "transfers"))
    transfers = as_transfer_log(spark.read.parquet(table_path(out, "transfers")), media.UPLOAD)
    publish_table(media.record_uploads(a.messages, transfers), table_path(out, "messages"), ["chat_id"])
    publish_table(media.deletable_files(a.media_files, transfers), table_path(out, "deletable_files"))

    by_id = a.chats.withColumn("username", F.lit(None).cast("string"))
    exported = csv_export.export_chat_csv(Archive(spark, out).messages, by_id, f"{out}/csv")
    folder = f"csv-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    publish_table(upload_chat_csv(spark, f"{out}/csv", store_root, public_base, folder), table_path(out, "csv_transfers"))
    failed = spark.read.parquet(table_path(out, "csv_transfers")).where(F.col("status") != media.OK).first()
    if failed:
        raise RuntimeError(f"could not copy {failed.src}: {failed.error}")

    # A copy counts only if as many bytes arrived as the file has, so local sizes are those in the store.
    copied = (plan.join(transfers.where(F.col("status") == media.OK).select("dest_key"), "dest_key", "left_semi")
              .join(a.media_files.groupBy(F.col("path").alias("src")).agg(F.max("size").alias("size")), "src")
              .groupBy("chat_id").agg(F.count(F.lit(1)).alias("n_uploaded"), F.sum("size").alias("n_bytes")))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    result = write_and_read(
        exported.join(copied, "chat_id", "left").join(pending.groupBy("chat_id").agg(F.count(F.lit(1)).alias("n_pending")), "chat_id", "left").select(
            "chat_id", count("n_uploaded").alias("n_uploaded"), count("n_bytes").alias("n_bytes"),
            (count("n_pending") - count("n_uploaded")).alias("n_waiting"), F.col("row_count").alias("n_messages")), table_path(out, "published"))
    remove_scratch(spark, plan_path)
    return result


def upload_chat_csv(spark: SparkSession, exported: str, store_root: str, public_base: str, folder: str = "csv") -> DataFrame:
    """Copy the CSV files of an export to ``<folder>/<chat>/<part>`` in the store; one row per file with its status."""
    files = list_files(spark, exported).where(F.col("name").endswith(".csv"))
    chat = F.regexp_replace("folder", "^file_name=", "")
    plan = files.select(F.concat_ws("/", "folder", "name").alias("src"), F.concat_ws("/", F.lit(folder), chat, "name").alias("dest_key"))
    return publish_files(plan, exported, store_root, public_base)


def sync_folders(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Bring one media folder up to date with another and say what each file of it needed.

    Both are folders of chat folders. Files that are missing are copied, those of another size replaced;
    empty and hidden files count too. One row per file that is in the destination afterwards: folder,
    name, size as found there, and action: ``copy``, ``replace``, ``skip`` (same size) or ``keep`` (only
    there). The copies are done once, before this returns; if one fails, an error names it.
    """
    source, destination = source.rstrip("/"), destination.rstrip("/")
    plan, plan_path = cut_lineage(media.sync_plan(list_files(spark, source), list_files(spark, destination)), spark, "sync-plan")
    copied, copied_path = cut_lineage(publish_files(media.sync_copies(plan), source, destination, destination), spark, "sync-copies")
    failed = copied.where(F.col("status") != media.OK).first()
    if failed:
        raise RuntimeError(f"could not copy {failed.src}: {failed.error}")
    found = list_files(spark, destination).join(plan, ["folder", "name"], "left").select(
        "folder", "name", "size", F.coalesce("action", F.lit("keep")).alias("action"))
    result, _ = cut_lineage(found, spark, "synced")
    for path in (plan_path, copied_path):
        remove_scratch(spark, path)
    return result


def validate_archive(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the clean archive and the quarantined rows; returns the manifest."""
    a = Archive(spark, root)
    checked, staged = cut_lineage(validation.archive_validation(a.messages, a.chats), spark, "validated")
    manifest = _publish_all(spark, out, {"messages": validation.clean_archive(checked), "quarantine": validation.quarantine(checked)})
    remove_scratch(spark, staged)
    return manifest
