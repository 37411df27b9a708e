"""Feed streaming jobs over made-up feed records landed as files in two rounds (stop, restart)."""

import datetime as dt
import os

from clicktally.plans import ingest
from clicktally.streaming import feed
from clicktally.streaming.files import StreamingWordCount, read_text_file_stream
from tests.conftest import log_table


def _records():
    # Made-up feed records: partition, offset, published_at, key, value.
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = []
    ids = ["10", "9", "11", "007", "7", "-3", "x"]
    for p in range(2):
        for o in range(30):
            s = (o * 7 + p * 3) % 5
            ident = ids[(o + p) % len(ids)]
            ev = base + dt.timedelta(seconds=s)
            late = o % 13 == 0
            pub = ev + dt.timedelta(hours=7 if late else 0, seconds=1)
            ts = ev.strftime("%Y-%m-%d %H:%M:%S")
            value = f"{ts},{ident},1,{1 if o % 3 else 0},0,cmp-{o % 4}" + ("\r" if o % 5 == 0 else "")
            if o % 11 == 0:
                value = "short,line"
            rows.append((p, o, pub, ident, value))
    return rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _brute_pairs(rows):
    seen, clicks = set(), []
    for p, o, pub, _k, v in rows:
        if (p, o) in seen:
            continue
        seen.add((p, o))
        f = v.rstrip("\r").split(",")
        if len(f) < 4 or f[3] != "1" or f[1] == "":
            continue
        t = dt.datetime.strptime(f[0], "%Y-%m-%d %H:%M:%S")
        if (pub - t).total_seconds() > 6 * 3600:
            continue
        try:
            clicks.append((f[0], f[1], int(f[1]), t))
        except ValueError:
            continue
    return sorted((a[0], a[1], b[1]) for a in clicks for b in clicks
                  if abs((a[3] - b[3]).total_seconds()) < 2 and a[2] < b[2])


def test_feed_jobs_resume_and_count_each_record_once(spark, workdir):
    rows = _records()
    landing = os.path.join(workdir, "landing")
    first, second = rows[:35], rows[35:] + rows[5:15]
    _land(spark, first[:20], landing, "f1")
    _land(spark, first[20:], landing, "f2")

    counts = feed.FeedFlagCounts(spark, os.path.join(workdir, "counts"))
    pairs_job = feed.FeedClosePairs(spark, os.path.join(workdir, "pairs"))
    for job in (counts, pairs_job):
        feed.run(job, feed.read_feed_stream(spark, landing, 1)).awaitTermination()
    _land(spark, second, landing, "f3")
    for job in (counts, pairs_job):
        feed.run(job, feed.read_feed_stream(spark, landing, 1)).awaitTermination()

    unique = {(p, o): v for p, o, _pub, _k, v in rows}
    want = {}
    for v in unique.values():
        f = v.rstrip("\r").split(",")
        while f and f[-1] == "":
            f.pop()
        if len(f) >= 6:
            c = want.setdefault(f[5], [0, 0, 0])
            for i in range(3):
                c[i] += f[2 + i] == "1"
    got = {r.group_key: [r.n_flag1, r.n_click, r.n_flag3] for r in counts.result().collect()}
    assert got == want
    assert sorted(tuple(r) for r in pairs_job.result().collect()) == _brute_pairs(rows)


def _stopped_write(folder):
    """What a first write leaves when it is stopped: a folder without a finished file."""
    os.makedirs(os.path.join(folder, "_temporary", "0"))


def test_feed_jobs_start_again_after_a_stop_in_the_first_write(spark, workdir):
    rows = spark.createDataFrame(_records(), feed.FEED_SCHEMA)
    jobs = (feed.FeedIngest, feed.FeedFlagCounts, feed.FeedHourlyFlagCounts, feed.FeedClosePairs, feed.FeedBurstAlerts)
    for kind in jobs:
        whole, stopped = (kind(spark, os.path.join(workdir, f"{kind.__name__}-{x}")) for x in "ab")
        for table in ("ledger", "events", "quarantine", "counts", "progress", "partials", "clicks", "pairs", "seconds"):
            _stopped_write(os.path.join(stopped.table(table), "batch_id=0"))
        for job in (whole, stopped):
            job.process(rows, 0)
            if hasattr(job, "finish"):
                job.finish(1)
        want = sorted(map(str, whole.result().collect()))
        assert want and sorted(map(str, stopped.result().collect())) == want


def test_windows_wait_for_every_partition_and_offset(spark, workdir):
    def record(partition, offset, hours):
        published = dt.datetime(2026, 3, 2, 12) + dt.timedelta(hours=hours)
        event = min(published, dt.datetime(2026, 3, 2, 12))
        return partition, offset, published, "1", f"{event:%Y-%m-%d %H:%M:%S},1,1,1,0,cmp-1"

    batches = [[record(0, 0, 0), record(0, 2, 9)], [record(0, 1, 0)], [record(1, 0, 0)], [record(1, 1, 9)]]
    hourly = feed.FeedHourlyFlagCounts(spark, os.path.join(workdir, "h"), partitions=2)
    alerts = feed.FeedBurstAlerts(spark, os.path.join(workdir, "a"), min_ids=1, partitions=2)
    seen = []
    for number, rows in enumerate(batches):
        for job in (hourly, alerts):
            job.process(spark.createDataFrame(rows, feed.FEED_SCHEMA), number)
        seen.append((hourly.result().count(), alerts.result().count()))
    assert seen == [(0, 0)] * 3 + [(1, 1)]
    assert hourly.result().first()["n_click"] == 3 and alerts.result().first()["n_clicks"] == 3


def test_a_record_half_a_second_too_late_is_late(spark):
    event = dt.datetime(2026, 3, 2, 12)
    rows = [(0, i, event + dt.timedelta(hours=6, milliseconds=ms), "1", f"{event},1,1,1,0,k") for i, ms in enumerate((0, 500))]
    typed = feed._typed(spark.createDataFrame(rows, feed.FEED_SCHEMA)).orderBy("offset").collect()
    assert [r["late"] for r in typed] == [False, True]


def test_words_of_files_in_subfolders_are_counted(spark, workdir):
    for name in ("s1/a.txt", "s2/deep/b.txt"):
        os.makedirs(os.path.dirname(os.path.join(workdir, "corpus", name)))
        with open(os.path.join(workdir, "corpus", name), "w") as f:
            f.write("one two\none")
    job = StreamingWordCount(spark, os.path.join(workdir, "words"))
    job.run(read_text_file_stream(spark, os.path.join(workdir, "corpus"))).awaitTermination()
    assert {r["word"]: r["n"] for r in job.result().collect()} == {"one": 4, "two": 2}


def test_log_ingest_starts_again_after_a_stop_in_the_first_write(spark, workdir):
    lines = log_table(spark, ["2026-03-02 12:00:00,1,1,1,0,k", "short"])
    _stopped_write(os.path.join(workdir, "events"))
    _stopped_write(os.path.join(workdir, "events_quarantine"))
    for _ in range(2):
        ingest.ingest_lines(spark, lines, os.path.join(workdir, "events"))
        assert ingest.read_event_table(spark, os.path.join(workdir, "events")).count() == 1
    assert spark.read.parquet(os.path.join(workdir, "events_quarantine")).count() == 1


def test_many_folders_are_listed_by_few_tasks(spark, workdir):
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.unset(tasks)
    os.makedirs(os.path.join(workdir, "in"))
    read_text_file_stream(spark, os.path.join(workdir, "in"))
    assert int(spark.conf.get(tasks)) == 4 * spark.sparkContext.defaultParallelism
    spark.conf.unset(tasks)
