import hashlib


from tidewire.functions import hour_of_day, numeric_prefix, parse_event_time, trim_unicode, uniform_hash


def _u(*parts):
    text = "|".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 2**32


def test_uniform_hash_matches_md5_definition(spark):
    rows = [("U1", 0), ("U100", 7), ("Ü-é", 12), ("", 3)]
    df = spark.createDataFrame(rows, "user_id string, pos int")
    got = [r[0] for r in df.select(uniform_hash(42, "user_id", "pos")).collect()]
    assert got == [_u(42, u, p) for u, p in rows]
    assert all(0 <= g < 1 for g in got)


def test_event_time_parsing_and_fractional_hour(spark):
    rows = [
        ("11/15/2019 9:30:00 AM", 9.5), ("1/5/2019 12:15:00 AM", 0.25), ("11/15/2019 10:45:00 PM", 22.75),
        ("junk", None), (None, None), ("11/5/2026 21:07:44", None), ("2/30/2026 1:00:00 AM", None),
        ("11/5/2026", None), ("2026-11-05T10:22:31Z", None), ("13/45/2026 9:00:00 AM", None),
    ]
    df = spark.createDataFrame(rows, "t string, want double")
    got = df.select(hour_of_day(parse_event_time("t")).alias("h"), "want").collect()
    for r in got:
        assert (r.h is None and r.want is None) or abs(r.h - r.want) < 1e-12


def test_form_cleaning(spark):
    # Made-up form inputs with padding and junk, as a browser form may send them.
    df = spark.createDataFrame([(" N1\r\n", "12px"), ("\tN2 ", "x"), ("  ", " 7 "), ("N3", "-.5e1y")], "i string, n string")
    got = df.select(trim_unicode("i").alias("i"), numeric_prefix("n").alias("n")).collect()
    assert [r.i for r in got] == ["N1", "N2", "", "N3"]
    assert [r.n for r in got] == [12.0, 0.0, 7.0, -5.0]
