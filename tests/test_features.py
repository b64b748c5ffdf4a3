"""The feature ETL on a hand-built log and catalog with every edge case."""

import os

from pyspark.sql import functions as F

from tidewire.operators.catalog import CategoryIndex
from tidewire.plans.features import build_features, build_features_job
from tidewire.sources import schemas

# A log and catalog made up for the test, with a bad time, an unlabeled token,
# a null list, a repeated item, an unknown article and a null category.
BEHAVIORS = [
    ("U1", "1", "11/15/2019 9:30:00 AM", None, "N1-1 N2-0 N1-0"),
    ("U1", "2", "1/5/2019 12:15:00 AM", None, "N3-0 N9-1"),
    ("U2", "3", "junk", None, "N4"),
    ("U3", "4", "11/15/2019 10:45:00 PM", None, None),
]
NEWS = [
    ("N1", "sports", None, "Cup final", "Late goal", None, None, None),
    ("N2", "sports", None, "Café", None, None, None, None),
    ("N3", None, None, "Rain", "Wet", None, None, None),
    ("N4", "finance", None, "Rates", "Up", None, None, None),
    ("N5", "arts", None, "Opera", "New", None, None, None),
]
EXPECTED = {
    ("N1", "U1", "1"): (2, 1, 9.5, 0.5, 0.0, 9, 9),
    ("N2", "U1", "1"): (1, 0, 9.5, 0.0, 0.0, 4, 0),
    ("N3", "U1", "2"): (1, 0, 0.25, 0.0, 3.0, 4, 3),
    ("N9", "U1", "2"): (1, 1, 0.25, 1.0, -1.0, 0, 0),
    ("N4", "U2", "3"): (1, None, 0.0, None, 2.0, 5, 2),
}


def _inputs(spark):
    return spark.createDataFrame(BEHAVIORS, schemas.BEHAVIORS), spark.createDataFrame(NEWS, schemas.NEWS)


def test_worked_example(spark):
    behaviors, news = _inputs(spark)
    rows = build_features(behaviors, news).collect()
    got = {
        (r.news_id, r.user_id, r.imp_id): (r.impressions, r.clicks, r.avg_hour, r.ctr, r.category_idx, r.title_len, r.abstract_len)
        for r in rows
    }
    assert len(rows) == len(EXPECTED)
    assert got == EXPECTED


def test_repeated_line_counts_again_and_catalog_copies_multiply(spark):
    behaviors, news = _inputs(spark)
    doubled = behaviors.unionByName(behaviors.where(F.col("imp_id") == "1"))
    news2 = news.unionByName(news.where(F.col("news_id") == "N2"))
    rows = build_features(doubled, news2).where(F.col("imp_id") == "1").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.news_id, []).append(r)
    assert [r.impressions for r in by_id["N1"]] == [4]
    assert len(by_id["N2"]) == 2 and all(r.impressions == 2 for r in by_id["N2"])


def test_category_index_is_kept_for_later_scoring(spark, scratch):
    _, news = _inputs(spark)
    index = CategoryIndex.fit(news)
    index.save(os.path.join(scratch, "vocab"))
    loaded = CategoryIndex.load(spark, os.path.join(scratch, "vocab"))
    unseen = spark.createDataFrame([("opera",), ("sports",), (None,)], "category string")
    got = {r.category: r.category_idx for r in loaded.transform(unseen).collect()}
    assert got == {None: 3.0, "opera": 3.0, "sports": 0.0}


def test_job_reads_tsv_and_rewrites_output(spark, scratch):
    log = os.path.join(scratch, "log.tsv")
    cat = os.path.join(scratch, "news.tsv")
    with open(log, "w") as f:
        for r in BEHAVIORS:
            f.write("\t".join("" if v is None else v for v in r) + "\n")
    with open(cat, "w") as f:
        for r in NEWS:
            f.write("\t".join("" if v is None else v for v in r) + "\n")
    out = os.path.join(scratch, "features")
    first = build_features_job(spark, log, cat, out, input_format="tsv", num_files=2).collect()
    again = build_features_job(spark, log, cat, out, input_format="tsv", num_files=2).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == len(EXPECTED)


def test_approximate_distinct_counts_are_close_and_exact_when_small(spark):
    import os

    from tidewire.operators import impressions as imp
    from tidewire.sources.tables import read_table
    from tests.conftest import DATA_DIR

    lines = read_table(spark, os.path.join(DATA_DIR, "sf0.01"), "behaviors")
    tokens = imp.parse_impressions(lines)
    exact = tokens.groupBy("news_id").agg(F.count_distinct("user_id").alias("exact"))
    got = imp.article_reach_approx(lines).join(exact, "news_id").collect()
    for r in got:
        if r.exact <= 100:
            assert r.users == r.exact
        else:
            assert abs(r.users - r.exact) <= 0.05 * r.exact
    days = imp.daily_active_users_approx(lines)
    dated = lines.select("user_id", F.to_date(F.try_to_timestamp("imp_time", F.lit("M/d/yyyy h:mm:ss a"))).alias("date"))
    exact_days = dated.where("date IS NOT NULL").groupBy("date").agg(F.count_distinct("user_id").alias("exact"))
    for r in days.join(exact_days, "date").collect():
        assert abs(r.users - r.exact) <= max(0.05 * r.exact, 0) and (r.exact > 100 or r.users == r.exact)
