"""No input is lost: lagging partitions, old files, long CSV fields, repeated names, mixed writers."""

import datetime as dt
import json
import os
import string
from collections import Counter
from pathlib import Path

import pyspark.sql.functions as F

from tickwise.functions.text import csv_fields, json_fields, json_object
from tickwise.plans import history, streams, trend
from tickwise.plans.streams import TickStreams
from tickwise.sinks import tables
from tickwise.streaming.trend import to_table


def message(partition, offset, minute, hour=12):
    at = dt.datetime(2025, 11, 5, hour, minute)
    body = {"ID": "AAA.FR", "SecType": "E", "Last": "5.0", "Trading time": f"{hour}:{minute:02}:00.000", "Trading date": "05-11-2025"}
    return ("AAA.FR", json.dumps(body), "market_ticks", partition, offset, at)


def test_lagging_partitions_late_copies_and_old_files_arrive_once(spark, tmp_path):
    schema = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    topic, job = f"{tmp_path}/topic", TickStreams(spark, f"{tmp_path}/topic", f"{tmp_path}/job")
    first = [message(0, i, i) for i in range(5)]
    behind = [message(1, i, i, hour=9) for i in range(5)]  # three hours behind the first partition
    for rows in (first, behind + first[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(topic)
        if rows is not first:
            for file in Path(topic).glob("*.parquet"):
                os.utime(file, (file.stat().st_atime, 1_000_000_000))
        job.land()
    got = sorted((r.partition, r.offset) for r in job.landing.clean(spark).collect())
    assert got == [(p, i) for p in (0, 1) for i in range(5)]


def test_csv_fields_of_any_length(spark):
    long = "x" * 100_000
    line = spark.createDataFrame([(f'a,"{long}, ""y""",,b',)], "line string")
    assert line.select(csv_fields(F.col("line")).alias("f")).first().f == ["a", f'{long}, "y"', "", "b"]


def test_the_last_value_of_a_repeated_header_name_wins(spark):
    row = spark.createDataFrame([(["ID", "Last", "", ""], ["A", None, "1", "2"])], "n array<string>, v array<string>")
    body = json.loads(row.select(json_object(F.col("n"), F.col("v")).alias("j")).first().j)
    assert body["ID"] == "A" and body[""] == "2"


def test_invalid_json_is_refused(spark):
    bodies = ["{'a':'x'}", '{"a":NaN}', '{"a":"x"} trailing', '{"a":"x"} \n']
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, v string")
    got = [r.m for r in rows.select("i", json_fields(F.col("v")).alias("m")).orderBy("i").collect()]
    assert got[:3] in ([None] * 3, [None, {"a": None}, None]) and got[3] == {"a": "x"}


def test_batch_and_stream_appends_stay_readable(spark, tmp_path):
    table, source, schema = f"{tmp_path}/documents", f"{tmp_path}/source", tables.EMA_DOCUMENT_SCHEMA
    rows = [spark.createDataFrame([(s, "a", "b", 1.0, 2.0, "Buy", 3)], schema) for s in ("first", "second", "third")]
    tables.append(rows[0], table, schema)
    rows[1].write.parquet(source)
    to_table(spark.readStream.schema(schema).parquet(source), table, f"{tmp_path}/progress").awaitTermination()
    tables.append(rows[2], table, schema)
    assert sorted(r.symbol for r in tables.read(spark, table, schema).collect()) == ["first", "second", "third"]


def test_streams_resume_from_their_folder(spark, odd, tmp_path):
    tables_dir, feed = f"{tmp_path}/tables", spark.read.parquet(f"{odd}/feed_messages.parquet")
    spark.read.parquet(f"{odd}/chart_points.parquet").write.parquet(f"{tables_dir}/chart_points.parquet")
    middle = feed.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    early = F.unix_micros("timestamp") < middle
    jobs = {
        streams.message_stream_source: ["partition", "offset", "value"],
        streams.stream_price_series_upsert: ["index_name", "doc_id", "last_price"],
    }
    for part in (feed.filter(early), feed.filter(~early)):
        part.coalesce(1).write.mode("append").parquet(f"{tables_dir}/feed_messages.parquet")
        got = {job: job(spark, tables_dir, f"{tmp_path}/{job.__name__}") for job in jobs}
    for job, columns in jobs.items():
        once = job(spark, odd).select(columns)
        assert got[job].select(columns).exceptAll(once).isEmpty() and once.exceptAll(got[job].select(columns)).isEmpty()


def test_price_series_holds_stored_and_new_points_once(spark, odd):
    stored = [(r.index_name, r.timestamp, r.last_price) for r in spark.read.parquet(f"{odd}/chart_points.parquet").collect()]
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    ticks = {
        (r.symbol.translate(lower), r.ts_text, r.price)
        for r in trend.tick_validate(spark, odd).collect()
        if r.reject_reason in (None, "bad_time")
    }
    got = [(r.index_name, r.timestamp, r.last_price) for r in history.price_series_upsert(spark, odd).collect()]
    assert Counter(got) == Counter(stored) + Counter(ticks - set(stored))
