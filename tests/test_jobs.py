"""Jobs without SQL stating their result: checked against brute-force versions, round trips and stated laws."""


import pytest
from pyspark.sql import functions as F
from quarry.plans import employees as E
from quarry.plans import identity as I
from quarry.plans import projects as PR
from quarry.plans import purchases as U
from quarry.plans import weblogs as W
from quarry.plans.common import new_run
from quarry.sources.messages import MESSAGE_KEY
from tests.bags import spark_bag

TIES = ["event_time", "product_id", "event_type", "price", "user_session", "category_id", "quantity", "brand",
        "category_code"]


def pdf(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet").toPandas()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_first_purchase_events(spark, request, which):
    d = request.getfixturevalue(which)
    got = U.first_purchase_events(spark, d, 50).orderBy("pos").toPandas()
    p = pdf(spark, d, "purchase_events").sort_values(TIES + ["user_id"], na_position="first", kind="mergesort").head(50)
    assert list(got["pos"]) == list(range(1, len(p) + 1))
    assert got[TIES].astype(str).values.tolist() == p[TIES].astype(str).values.tolist()


def test_latest_events_per_user(spark, sf01):
    got = U.latest_events_per_user(spark, sf01).toPandas()
    p = pdf(spark, sf01, "purchase_events")
    p = p.sort_values(["user_id"] + TIES, ascending=[True] + [False] * len(TIES), na_position="first", kind="mergesort")
    want = p.groupby("user_id").head(3)
    assert len(got) == len(want)
    g = got.sort_values(["user_id", "pos"])[TIES].astype(str).values.tolist()
    w = want[TIES].astype(str).values.tolist()
    assert sorted(g) == sorted(w)
    assert got.groupby("user_id")["pos"].max().max() <= 3


def test_weblog_stream_equals_batch(spark, sf01):
    streamed = W.weblog_stream_ingest(spark, sf01)
    batch = W.parsed_logs(spark, sf01).select(*W.LOG_COLUMNS)
    assert spark_bag(streamed) == spark_bag(batch)
    assert streamed.count() == spark.read.parquet(f"{sf01}/weblog_msgs.parquet").select(*MESSAGE_KEY).distinct().count()


def test_weblog_reports(spark, sf01):
    parsed = W.parsed_logs(spark, sf01).toPandas()
    top = W.weblog_top_clients(spark, sf01).toPandas()
    counts = parsed[parsed.ip.notna() & (parsed.ip != "")].groupby("ip").size()
    ranks = counts.rank(method="min", ascending=False)
    assert sorted(top.ip) == sorted(ranks[ranks <= 10].index)
    hours = W.weblog_status_by_hour(spark, sf01).agg(F.sum("requests")).first()[0]
    assert hours == int((parsed.event_time.notna() & parsed.status.notna()).sum())


def test_flatten_counts(spark, sf01):
    p = pdf(spark, sf01, "project_docs")

    def n(a):
        return 0 if a is None else len(a)

    inner = sum(n(a) * n(b) * n(c) for a, b, c in zip(p.majorsector_percent, p.projectdocs, p.mjtheme))
    outer = sum(max(1, n(a)) * max(1, n(b)) * max(1, n(c)) for a, b, c in zip(p.majorsector_percent, p.projectdocs, p.mjtheme))
    flat = PR.flatten_project_docs(spark, sf01)
    assert flat.count() == inner and PR.flatten_project_docs_outer(spark, sf01).count() == outer
    assert PR.flatten_once_project_docs(spark, sf01).count() == inner
    assert len(flat.columns) == 25 and "majorsectorpercentpercent" in flat.columns
    pairs = sum(n(a) * n(b) for a, b in zip(p.majorsector_percent, p.projectdocs))
    assert PR.project_sector_doc_rows(spark, sf01).count() == pairs
    assert PR.project_first_items(spark, sf01).count() == len(p)


def test_theme_counts(spark, sf01):
    p = pdf(spark, sf01, "project_docs").explode("mjtheme").dropna(subset=["mjtheme"])
    want = {t: (g.id.nunique(), len(g)) for t, g in p.groupby("mjtheme")}
    got = {r.theme: (r.projects, r.mentions) for r in PR.project_theme_counts(spark, sf01).collect()}
    assert got == want


def test_validate_and_medallion(spark, odd):
    flags = I.validate_identity_formats(spark, odd)
    gold = I.medallion_quality_identity(spark, odd)
    assert gold.agg(F.sum("n")).first()[0] == flags.count()
    want = flags.groupBy("id_valid", "tax_valid").count().collect()
    assert sorted(map(tuple, gold.collect()), key=str) == sorted(map(tuple, want), key=str)


def test_scd_jobs_laws(spark, sf01):
    keep2 = E.scd2_merge_employees(spark, sf01).drop("start_date", "end_date").toPandas()
    assert keep2.groupby("employee_id").size().max() <= 2
    full_df = E.scd2_full_history_employees(spark, sf01)
    full = full_df.drop("start_date", "end_date").toPandas()
    assert (full[full.active_status == "Y"].groupby("employee_id").size() == 1).all()
    assert full.employee_id.nunique() == full[full.active_status == "Y"].employee_id.nunique()
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("employee_id").orderBy("start_date")
    linked = full_df.withColumn("nxt", F.lead("start_date").over(w))
    assert linked.where(F.col("nxt").isNotNull() & (F.col("end_date") != F.col("nxt"))).count() == 0
    cur = E.scd1_merge_employees(spark, sf01).toPandas()
    assert cur.employee_id.is_unique and cur.employee_id.notna().all()


def test_table_jobs_round_trip(spark, sf01):
    h = spark.read.parquet(f"{sf01}/employee_history.parquet")
    restored = E.table_backup_restore(spark, sf01)
    assert restored.schema == h.schema and spark_bag(restored) == spark_bag(h)
    widened = E.append_evolving_schema(spark, sf01)
    assert widened.columns == h.columns + ["feed_time"]
    assert widened.count() == h.count() + spark.read.parquet(f"{sf01}/employee_feed.parquet").count()


def test_masked_view(spark, sf01):
    shown = E.masked_salary_view(spark, sf01, viewer="hr_admin")
    assert shown.where(F.col("salary_shown") == "***-**-****").count() == 0
    hidden = E.masked_salary_view(spark, sf01, viewer="someone")
    assert hidden.where(F.col("salary_shown") != "***-**-****").count() == 0


def test_publish_messages(spark, sf01):
    out = E.publish_employee_messages(spark, sf01)
    feed = spark.read.parquet(f"{sf01}/employee_feed.parquet")
    want = feed.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                                          ("employee_id", "name", "city")]).alias("v"))
    assert spark_bag(out.select(F.col("value").cast("string"))) == spark_bag(want)
    assert out.where(F.col("key").isNotNull()).count() == 0


def test_cluster_and_compact(spark, sf01):
    src = spark.read.parquet(f"{sf01}/purchase_events.parquet")
    clustered = U.cluster_by_two_columns(spark, sf01, files=8)
    assert spark_bag(clustered) == spark_bag(src)
    files = clustered.select(F.col("_metadata.file_path")).distinct().count()
    assert files <= 8
    run = new_run(spark, "small")
    src.repartition(200).write.parquet(f"{run.root}/small")
    compacted = U.compact_files(spark, f"{run.root}/small", 4)
    assert spark_bag(compacted) == spark_bag(src)
    assert compacted.select(F.col("_metadata.file_path")).distinct().count() <= 4


def test_compaction_joins_whole_files(spark, tmp_path):
    spark.range(4000).repartition(8, "id").withColumn("source", F.spark_partition_id()) \
        .write.parquet(f"{tmp_path}/small")
    compacted = U.compact_files(spark, f"{tmp_path}/small", 2).select("source", F.col("_metadata.file_path").alias("file"))
    assert compacted.count() == 4000
    assert compacted.select("file").distinct().count() == 2
    assert compacted.distinct().count() == 8


def test_birth_timestamp_odd(spark, odd):
    out = I.birth_timestamp(spark, odd).collect()
    assert all((r.birth_ts is None) or (r.birth_day is not None) for r in out)
