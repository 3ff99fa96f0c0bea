"""End-to-end pipelines on the odd tables: refresh with real copies, reports, validation."""

from __future__ import annotations

import os

import pytest
from oracle import data_dir, rows_of_spark
from pyspark.sql import functions as F

from parley.operators import ingest, media, pseudonyms, report
from parley.plans import jobs, pipelines
from parley.sources.archive import Archive, table_path


def test_refresh_copies_records_and_exports(spark, scratch):
    root = data_dir("odd")
    a = Archive(spark, root)
    plan = media.upload_plan(media.pending_uploads(a.messages, a.chats), a.media_files).orderBy("src").limit(3)
    present = plan.collect()
    tree = os.path.join(scratch, "tree")
    for row in present:
        path = os.path.join(tree, row.src)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(b"bytes of " + row.dest_key.encode())
    out = os.path.join(scratch, "refresh")
    manifest = pipelines.refresh_channels(spark, root, out, media_root=tree, store_root=os.path.join(scratch, "store"),
                                          public_base="https://media.example")
    transfers = spark.read.parquet(table_path(out, "transfers"))
    ok = {r.dest_key for r in transfers.where("status = 'ok'").collect()}
    assert ok == {r.dest_key for r in present}
    assert transfers.where("status = 'failed'").count() == transfers.count() - 3
    final = Archive(spark, out).messages
    recorded = final.where(F.col("uploaded").startswith("https://media.example/")).count()
    assert recorded == 3
    # Channels known only from their landed profiles are refreshed and exported too.
    known = a.chats.select("id").union(a.chat_profiles.select("id")).distinct()
    assert manifest.count() == known.count() > a.chats.count()
    uploaded = spark.read.parquet(table_path(out, "csv_transfers"))
    assert uploaded.where("status <> 'ok'").isEmpty() and uploaded.count() >= manifest.where("row_count > 0").count()
    assert all(os.path.getsize(os.path.join(scratch, "store", r.dest_key)) for r in uploaded.collect())
    deletable = {r.path for r in spark.read.parquet(table_path(out, "deletable_files")).collect()}
    assert {r.src for r in present} <= deletable


def test_report_tables_are_pseudonymised(spark, scratch):
    root = data_dir("odd")
    manifest = {r.table: r for r in pipelines.write_report_tables(
        spark, root, os.path.join(scratch, "public"), os.path.join(scratch, "private")).collect()}
    assert {"author_counts", "text_length_boxplot", "unanswered_rate", "messages_pseudonymized"} <= set(manifest)
    aliases = spark.read.parquet(table_path(os.path.join(scratch, "private"), "alias_map"))
    names = {r.name for r in spark.read.parquet(manifest["author_counts"].path).collect()}
    persons = {r.anonymized for r in aliases.where("kind = 'person'").collect()}
    assert names and names <= persons
    titles = {r.chat_title for r in spark.read.parquet(manifest["top_chats"].path).collect()}
    assert all(t.split(" ")[1] == "Chat" for t in titles)


def test_report_options(spark, scratch):
    root = data_dir("odd")
    title = jobs.top_chats(spark, root).collect()[1].chat_title
    manifest = {r.table: r.path for r in jobs.report_tables(spark, root, scratch, pattern=title, anonymize=False).collect()}
    assert [r.chat_title for r in spark.read.parquet(manifest["chat_counts"]).collect()] == [title]
    assert rows_of_spark(spark.read.parquet(manifest["author_counts"])) == rows_of_spark(jobs.author_counts(spark, root, title))
    assert not os.path.exists(os.path.join(scratch, "private"))


def test_group_report_describes_the_loaded_archive(spark, scratch):
    root = data_dir("odd")
    manifest = {r.table: r.path for r in jobs.group_history_report(spark, root, scratch).collect()}
    loaded = Archive(spark, os.path.join(scratch, "public", "archive"))
    a = Archive(spark, root)
    assert rows_of_spark(loaded.messages.select(*a.messages.columns)) == rows_of_spark(
        ingest.group_history_ingest(a.messages, a.group_pages))
    aliases = spark.read.parquet(table_path(os.path.join(scratch, "private"), "alias_map"))
    title = report.busiest_title(loaded.messages, loaded.chats)
    expected = {
        "author_counts": report.author_counts(loaded.messages, loaded.chats, loaded.users, title),
        "conversation_size_histogram": jobs.conversation_size_histogram(spark, loaded.root, title),
        "unanswered_rate": jobs.unanswered_rate(spark, loaded.root, title),
    }
    for table, wanted in expected.items():
        got = spark.read.parquet(manifest[table])
        for column in {"name", "first"} & set(got.columns):
            got = pseudonyms.restore_names(got, aliases, column, "person")
        assert rows_of_spark(got) == rows_of_spark(wanted) != []


STORING = {
    jobs.group_history_ingest: ("messages", lambda a: ingest.group_history_ingest(a.messages, a.group_pages)),
    jobs.channel_history_ingest: ("messages", lambda a: ingest.channel_history_ingest(a.messages, a.channel_posts)),
    jobs.merge_messages: ("messages", lambda a: ingest.merge_channel_posts(a.messages, a.channel_posts)),
    jobs.record_uploads: ("messages", lambda a: media.record_uploads(a.messages, a.transfer_log)),
    jobs.apply_migration: ("messages", lambda a: media.apply_migration(a.messages, a.transfer_log)),
    jobs.upsert_chats: ("chats", lambda a: ingest.upsert_chats(a.chats, a.chat_profiles)),
    jobs.sync_senders: ("users", lambda a: ingest.sync_senders(a.users, a.group_pages, a.user_profiles)),
}


@pytest.mark.parametrize("job", STORING, ids=lambda job: job.__name__)
def test_jobs_store_their_table(spark, scratch, job):
    root = data_dir("odd")
    table, result = STORING[job]
    expected = rows_of_spark(result(Archive(spark, root)))
    assert rows_of_spark(job(spark, root, out=scratch)) == expected
    job(spark, root, out=scratch)
    stored = getattr(Archive(spark, scratch), table)
    assert rows_of_spark(stored.select(*getattr(Archive(spark, root), table).columns)) == expected


def test_validation_splits_clean_and_quarantined(spark, scratch):
    root = data_dir("odd")
    manifest = {r.table: r.rows for r in pipelines.validate_archive(spark, root, scratch).collect()}
    a = Archive(spark, root)
    assert manifest["messages"] + manifest["quarantine"] == a.messages.count()
    clean = spark.read.parquet(table_path(scratch, "messages"))
    assert clean.count() == clean.select("chat_id", "id").distinct().count()


def test_in_place_loads_rewrite_only_touched_chats(spark, scratch):
    root = data_dir("odd")
    a = Archive(spark, root)
    archive = os.path.join(scratch, "messages.parquet")
    a.messages.write.partitionBy("chat_id").parquet(archive)
    before = {n: sorted(os.listdir(os.path.join(archive, n))) for n in os.listdir(archive) if n.startswith("chat_id=")}

    channels = {f"chat_id={r.channel_id}" for r in a.channel_posts.select("channel_id").distinct().collect()}
    published = set(pipelines.load_channel_history_in_place(spark, archive, a.channel_posts))
    assert published == channels
    untouched = [n for n in before if n not in published]
    assert untouched and all(sorted(os.listdir(os.path.join(archive, n))) == before[n] for n in untouched)
    # Untouched partitions keep their stored rows as they were, exact repeats included.
    after = spark.read.parquet(archive).select(*a.messages.columns).distinct()
    assert rows_of_spark(after) == rows_of_spark(ingest.channel_history_ingest(a.messages, a.channel_posts))

    group_chats = {f"chat_id={r.id}" for r in a.group_pages.select(F.explode("messages.chat_id").alias("id"))
                   .distinct().collect()}
    assert set(pipelines.load_group_history_in_place(spark, archive, a.group_pages)) == group_chats
    final = spark.read.parquet(archive).select(*a.messages.columns).distinct()
    expected = ingest.group_history_ingest(ingest.channel_history_ingest(a.messages, a.channel_posts), a.group_pages)
    assert rows_of_spark(final) == rows_of_spark(expected)


def test_jobs_store_what_belongs_to_their_table(spark, scratch):
    root = data_dir("odd")
    a = Archive(spark, root)
    for job, extra in ((jobs.record_uploads, {"deletable_files": jobs.deletable_files}), (jobs.channel_history_ingest, {"download_plan": jobs.download_plan}),
                       (jobs.alias_map, {"alias_map": jobs.depseudonymize})):
        out = os.path.join(scratch, job.__name__)
        job(spark, root, out=out)
        for table, expected in extra.items():
            wanted = expected(spark, root)
            assert rows_of_spark(spark.read.parquet(table_path(out, table)).select(*wanted.columns)) == rows_of_spark(wanted) != []
    out = os.path.join(scratch, "checked")
    rows = jobs.archive_validation(spark, root, out=out)
    assert rows.count() == a.messages.count()
    assert spark.read.parquet(table_path(out, "quarantine")).where("reason is null").isEmpty()


def test_archive_load_switches_all_tables_at_once(spark, scratch, monkeypatch):
    root, out = data_dir("odd"), os.path.join(scratch, "archive")
    a = Archive(spark, root)
    # Made-up landed rows without an id or a date join the stored ones.
    for table in ("messages", "chats", "users", "chat_profiles", "user_profiles", "group_pages", "channel_posts"):
        getattr(a, table).write.parquet(table_path(scratch, table))
    a.channel_posts.limit(3).withColumn("date", F.lit(None).cast("timestamp")).write.mode("append").parquet(table_path(scratch, "channel_posts"))
    a.group_pages.limit(1).withColumn("messages", F.transform("messages", lambda m: m.withField("id", F.lit(None).cast("long")))).write.mode("append").parquet(
        table_path(scratch, "group_pages"))
    changes = {r.chat_id: r for r in jobs.archive_load(spark, scratch, out).collect()}
    loaded = ingest.channel_history_ingest(ingest.group_history_ingest(a.messages, a.group_pages), a.channel_posts, redownload=True)
    new = Archive(spark, out)
    assert rows_of_spark(new.messages.select(*loaded.columns)) == rows_of_spark(loaded)
    assert spark.read.parquet(table_path(out, "set_aside")).count() == 3 + a.group_pages.limit(1).select(F.size("messages")).first()[0]
    key = lambda m: (m.chat_id, m.id)
    before, after = ({key(m): (m.content_type, m.metadata) for m in df.collect()} for df in (a.messages, loaded))
    for chat, r in changes.items():
        old, now = ({k: v for k, v in part.items() if k[0] == chat} for part in (before, after))
        assert (r.stored_before, r.inserted, r.stored_after) == (len(old), len(now.keys() - old.keys()), len(now))
    assert changes.keys() == {k[0] for k in after} and any(r.inserted for r in changes.values()) and any(r.updated for r in changes.values())

    for table in ("chat_profiles", "user_profiles", "group_pages", "channel_posts"):
        getattr(a, table).write.parquet(table_path(out, table))
    again = jobs.archive_load(spark, out, os.path.join(scratch, "again"))
    assert again.where("inserted > 0 or updated > 0").isEmpty() and again.count() == len(changes)

    def broken(*_):
        raise RuntimeError("stopped before the last table")
    monkeypatch.setattr(ingest, "sync_senders", broken)
    files = sorted(os.listdir(out))
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.archive_load(spark, scratch, out)
    assert sorted(os.listdir(out)) == files and Archive(spark, out).messages.count() == len(after)
    assert not [n for n in os.listdir(scratch) if ".staging-" in n]


def test_links_are_put_in_place_only_where_they_belong(spark, scratch):
    a = Archive(spark, data_dir("odd"))
    archive = os.path.join(scratch, "messages.parquet")
    a.messages.distinct().write.partitionBy("chat_id").parquet(archive)
    touched = set(pipelines.record_uploads_in_place(spark, archive, a.transfer_log))
    touched |= set(pipelines.apply_migration_in_place(spark, archive, a.transfer_log))
    assert 0 < len(touched) < len([n for n in os.listdir(archive) if n.startswith("chat_id=")])
    expected = media.apply_migration(media.record_uploads(a.messages, a.transfer_log), a.transfer_log)
    assert rows_of_spark(spark.read.parquet(archive).select(*expected.columns).distinct()) == rows_of_spark(expected)


def test_report_passes_no_people_through_the_driver(spark, scratch, monkeypatch):
    """Users and aliases are merged with the chat's messages, not broadcast for every table."""
    plans, publish = {}, pipelines._publish_all

    def published(spark, out, tables, *args, **kwargs):
        plans.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in tables.items()})
        return publish(spark, out, {"author_counts": tables["author_counts"]}, *args, **kwargs)

    monkeypatch.setattr(pipelines, "_publish_all", published)
    pipelines.write_report_tables(spark, data_dir("sf0.001"), f"{scratch}/report", f"{scratch}/private")
    assert plans["author_counts"].count("SortMergeJoin") == 2
