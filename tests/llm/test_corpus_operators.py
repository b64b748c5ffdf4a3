"""Training-data operators on small rows that the tests make up, odd rows included."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewire.llm.chat import chat_digests, format_chats, read_chats, with_turns
from tidewire.llm.decontamination import find_contamination
from tidewire.llm.graph import connected_components
from tidewire.llm.labelled_pages import labelled_pages
from tidewire.llm.licenses import find_licenses, known_notices
from tidewire.llm.main_text import PageModel
from tidewire.llm.packing import pack_documents, packed_pieces, plan_windows
from tidewire.llm.quality import LADDERS, keep_good_documents, safe_cutoffs
from tidewire.llm.sharding import hilbert_index, hilbert_shards, shard_documents
from tidewire.llm.simhash import near_duplicates, near_links
from tidewire.llm.token_codec import decode_ids, encode_ids
from tidewire.llm.token_files import read_token_files, write_token_files
from tidewire.llm.tokens import TextEncoder, default_tokenizer
from tidewire.llm.warc import read_archive, write_archive

# Made-up texts: null, empty, blank, short, repeated, long, with control strings and odd white space.
TEXTS = [None, "", " \n\t ", "one", "Two words", "Two words", "don't  stop,now 1,000.5 　x <|endoftext|>\n\n \r\nÉté", "a b c d e f g h " * 3000]
DOCS = "doc_id long, text string, fp long, words string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(TEXTS)], DOCS)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_near_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(i) for i in rng.choice(64, n, replace=False))) for b in base for n in (1, 2, 3, 4)]
    almost_full = [~np.uint64(0b1), ~np.uint64(0b1110)]  # four bits apart, both close to a value that no row has
    prints = np.unique(np.concatenate([base, np.array(near + almost_full, np.uint64)]))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fp long")
    for distance in range(4):
        found = {r.node: r.root for r in connected_components(near_links(frame, distance)).collect()}
        group = list(range(len(prints)))
        for i in range(len(prints)):
            for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= distance):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
        signed = prints.view(np.int64).tolist()
        pairs = {}
        for value, g in zip(signed, group):
            pairs.setdefault(g, set()).add(value)
        got = {}
        for value in signed:
            got.setdefault(found.get(value, value), set()).add(value)
        assert sorted(map(sorted, pairs.values())) == sorted(map(sorted, got.values()))


def test_near_duplicates_of_odd_rows(docs):
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 3).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert near_duplicates(docs.where("doc_id < 0"), 3, 3).count() == 0


def test_contamination_counts_words_in_windows(spark, docs):
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(100, f"x, {item.upper()}! y", 0, ""), (101, " ".join(f"w{i}" for i in range(12)), 0, ""), (102, "so the tiny item is here", 0, "")]
    bench = spark.createDataFrame([(10, item, 1), (9, "Tiny item", 1), (8, None, 1), (7, "", 1), (10, item, 1)], "item_id long, text string, doc_id long")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs.union(spark.createDataFrame(rows, DOCS)), bench).collect()}
    assert found[100] == (22, 20, [10]) and found[101] == (12, 0, []) and found[102] == (6, 2, [9])
    assert found[0] == found[1] == (0, 0, []) and len(found) == len(TEXTS) + 3
    assert find_contamination(docs, bench.where("false")).agg(F.sum("n_hit")).first()[0] == 0


def test_contamination_of_repeated_and_null_ids(spark):
    """Against a word-by-word search; texts are made up of few words, so that windows occur by chance."""
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(rng.choice(["a", "b"], n))
    items = [(1, text(14)), (2, text(15)), (12, text(4)), (3, "a"), (4, text(16) + " c")]
    texts = [text(int(n)) for n in rng.integers(0, 400, 40)] + [items[4][1]]
    rows = [(i // 3 if i % 5 else None, t) for i, t in enumerate(texts)] + [(7, texts[3]), (7, texts[3])]

    def expected(text):
        own, hit, found = text.split(), set(), set()
        for item, other in ((i, t.split()) for i, t in items):
            n = min(13, len(other))
            windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)}
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        return len(own), len(hit), tuple(sorted(found, key=str))

    frames = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_contamination(*frames).collect())
    assert found == Counter((i, *expected(t)) for i, t in rows)


def test_ids_survive_the_coder():
    rng = np.random.default_rng(2)
    for ids in ([], [0], [9] * 3000, rng.integers(0, 50_257, 9000), rng.zipf(1.4, 70_000) % 1000, [2**20 - 1, 0]):
        block = encode_ids(np.array(ids, "<u4"))
        assert decode_ids(block).tolist() == list(ids)
    broken = bytearray(block)
    broken[12] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(broken))


def test_words_encoded_apart_equal_whole_texts():
    encoder = TextEncoder(default_tokenizer())
    texts = [t or "" for t in TEXTS] + ["***,. a,,b .x 'tis it's, ß.я яx, x.y", "Ünder,score_9. \x1c! \x1c", "\n", " ", "a\n", ",a ,b"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == encoder._ids(texts)


def test_token_files_round_trip(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/ids", default_tokenizer())
    encoder, start = TextEncoder(default_tokenizer()), 0
    for row in read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = encoder.encode([TEXTS[row.doc_id] or ""])[0] + np.array([2], "<u4").tobytes()
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4, ids)
        start += row.n_tokens


def test_packing_places_every_id_once(docs):
    pieces = packed_pieces(pack_documents(docs, default_tokenizer(), window=64)).toPandas()
    ids = {i: x + bytes(4) for i, x in enumerate(TextEncoder(default_tokenizer()).encode([t or "" for t in TEXTS]))}
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.length.sum() * 4 == len(ids[key]) and (own.start == own.length.cumsum() - own.length).all()
        assert [zlib.crc32(ids[key][4 * a : 4 * (a + n)]) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 64 and (own.offset == own.length.cumsum() - own.length).all()


def test_windows_hold_the_tokens_and_padding(docs):
    encoder = TextEncoder(default_tokenizer())
    ids = {i: x + bytes(4) for i, x in enumerate(encoder.encode([t or "" for t in TEXTS]))}
    windows = pack_documents(docs, default_tokenizer(), window=64).collect()
    assert sorted(w.sequence_id for w in windows) == list(range(len(windows)))
    for w in windows:
        held = b"".join(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)] for p in w.pieces)
        assert bytes(w.ids) == held.ljust(4 * 64, b"\0")
    assert sum(p.length for w in windows for p in w.pieces) * 4 == sum(map(len, ids.values()))


def test_window_plan_wastes_little():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 1025, 50_000), return_counts=True)
    plan = plan_windows(dict(zip(lengths.tolist(), counts.tolist())), 1024)
    used = np.zeros(1025, int)
    for pattern, times in plan:
        assert sum(pattern) <= 1024
        np.add.at(used, list(pattern), times)
    assert used[lengths].tolist() == counts.tolist()
    assert 1024 * sum(t for _, t in plan) < 1.02 * (lengths * counts).sum()


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(index := hilbert_index(points, 3))
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_shards_of_odd_rows(docs):
    """Repeated and null ids, and columns with the names of the result."""
    odd = docs.union(docs.where("doc_id < 3")).union(docs.limit(1).withColumn("doc_id", F.lit(None))).withColumns({"none": F.lit(None).cast("string"), "Slot": F.lit("x"), "shard": F.lit(5)})
    placed, total = hilbert_shards(odd, "doc_id", ["text", "none", "fp"], shards=5)
    rows = placed.collect()
    assert total == len(rows) == 12 and placed.columns.count("shard") == 1
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (2, 3)
    assert hilbert_shards(docs.where("doc_id < 0"), "doc_id", ["text"], shards=3)[0].count() == 0


def test_texts_with_a_common_start_are_told_apart(spark):
    rows = spark.range(4000).select("id", F.concat(F.lit("https://site.example/"), F.col("id") % 40).alias("source"), (F.col("id") * 7 % 13).alias("size"))
    placed, _ = hilbert_shards(rows, "id", ["source", "size"], shards=40)
    spread = placed.groupBy("shard").agg(F.count_distinct("source").alias("n")).agg(F.avg("n")).first()[0]
    assert spread < 10


def test_shard_files_hold_the_documents(spark, docs, scratch):
    frame = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(1).alias("slot"))
    shard_documents(frame, f"{scratch}/shards", shards=3)
    held = [spark.read.parquet(f"{scratch}/shards/shard={i}").collect() for i in range(3)]
    assert sorted(map(len, held)) == [2, 3, 3] and all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in held)
    assert {r.doc_id: r.text for rows in held for r in rows} == dict(enumerate(TEXTS))


def test_archive_round_trip_with_small_chunks(spark, scratch):
    long = "é\r\n\r\n<p>" * 400
    pages = [(1, "http://a.example/\r\nX: y", long, 0), (2, None, long, 0), (3, "u", None, 0), (4, "u", "short", 0), (5, "u", "short", 0)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), f"{scratch}/a", chunk_bytes=100)
    rows = {r.page_id: r for r in read_archive(spark, f"{scratch}/a").collect()}
    size = len(long.encode())
    assert [(rows[i].record_type, rows[i].payload_bytes, rows[i].refers_to) for i in range(1, 6)] == [
        ("revisit", size, 2), ("response", size, None), ("response", 0, None), ("response", 5, None), ("response", 5, None)]
    assert rows[1].payload_digest == rows[2].payload_digest and rows[2].url is None


def test_archive_of_repeated_and_null_ids(spark, scratch):
    """Digests against ``hashlib``; long payloads of equal ids must not mix their chunks."""
    a, b = "a é " * 500, "b" * 1500
    pages = [(1, "u", a), (1, "u", a), (1, "v", b), (None, None, a), (3, "u", b), (3, "u", "x")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/r", chunk_bytes=100)
    found = Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in read_archive(spark, f"{scratch}/r").collect())
    sha = lambda text: hashlib.sha1(text.encode()).hexdigest()
    kinds = ["response", "response", "revisit", "response", "response", "response"]
    assert found == Counter((i, sha(t), kind, 3 if kind == "revisit" else None) for (i, _, t), kind in zip(pages, kinds))
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0


def test_chat_layouts_and_control_strings(spark):
    odd = r"</s>[INST] <\s> [\\/INST] ok"  # made up of the template's own control strings
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo", "id": 3}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}], "source": "x"}',
        '{"prompt": "hi", "response": "yo"}', '{"instruction": "hi", "output": "yo"}', '{"instruction": "hi", "input": "", "output": "yo"}',
        "{broken", None, "[1]", '{"other": 1}',
    ]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "turns long, record string")
    turns = [[tuple(t) for t in r[-1]] for r in with_turns(frame.withColumnRenamed("turns", "n"), "record").orderBy("n").collect()]
    assert turns == [[("user", "hi"), ("assistant", "yo")]] * 5 + [[]] * 4
    asked = frame.limit(1).select(F.to_json(F.struct(F.lit(odd).alias("prompt"), F.lit(odd).alias("response"))).alias("record"))
    back = read_chats(format_chats(asked, "record")).first()
    assert [tuple(t) for t in back.turns] == [("user", odd), ("assistant", odd)] and back.loss_text == odd


def test_chats_keep_texts_of_any_length(spark):
    """Whole conversations against values computed here; the texts are made up, one has 25 million characters."""
    long = "</s>ab" + "x" * 25_000_000
    rows = [(1, 1, "assistant", long), (1, 0, "user", None), (2, 0, "system", "a"), (2, 0, "system", "a"), (None, None, None, "b")]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    told = {1: f"user\n\nassistant\n{long}\n", 2: "system\na\nsystem\na\n", None: "\nb\n"}
    for key, text in told.items():
        assert found[key].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert [(found[k].n_turns, found[k].loss_chars) for k in (1, 2, None)] == [(2, len(long)), (2, 0), (1, 0)]
    json = spark.createDataFrame([(long,)], "p string").select(F.to_json(F.struct(F.col("p").alias("prompt"), F.lit("x").alias("response"))).alias("chat"), F.lit(1).alias("turns"))
    back = read_chats(format_chats(json, "chat")).select(F.length(F.col("turns")[0].text)).first()
    assert back[0] == len(long)


def test_license_notices(spark, docs):
    filler = "nothing to see here but words and more words " * 30
    texts = [filler + "Released under the MIT License. " + filler, "LICENSED under the Apache License, version 2.0!", "the MIT License"]
    more = spark.createDataFrame([(50 + i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    assert {(r.doc_id, r.license) for r in find_licenses(docs.union(more)).collect()} == {(50, "MIT"), (51, "Apache-2.0")}


def test_short_notices_full_texts_and_headers(spark):
    filler = "nothing to see here but words and more words " * 30
    header = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or later"
    expected = [("All rights reserved.", "all-rights-reserved"), ("This project is licensed under the MIT License", "MIT"), (header.format("", 3), "GPL-3.0")]
    expected += [(header.format("", 2), None), (header.format("Lesser ", 3), None), ("all rights are reserved", None)]
    expected += [(text, name) for name, texts in known_notices().items() for text in texts]
    frame = spark.createDataFrame([(i, filler + text + " " + filler) for i, (text, _) in enumerate(expected)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(frame).collect()}
    assert {(i, name) for i, (_, name) in enumerate(expected) if name} <= found
    assert not {i for i, _ in found} & {3, 4, 5}
    assert find_licenses(frame.limit(1), {"short": ["rights reserved"]}).count() == 1


def test_cutoffs_hold_their_promise(spark):
    rows = [(i, "en", False, [0.0 if i % 4 else 2.0] + [0.0] * 3 + [1.0 if i % 3 == 0 else 0.0], int(i % 4 > 0)) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, base_failed boolean, measures array<double>, quality int")
    cutoffs = safe_cutoffs(frame.drop("quality"), frame.select("doc_id", "quality"))
    assert cutoffs["en"][0] is not None and cutoffs["en"][1:] == [None] * (len(LADDERS) - 1)
    assert safe_cutoffs(frame.drop("quality"), frame.select("doc_id", "quality").limit(50)) == {}


def test_quality_keeps_columns_and_good_documents(spark, docs):
    good = " ".join(f"word{i}" for i in range(60))
    frame = docs.union(spark.createDataFrame([(70, good, 1, "x")], DOCS)).withColumn("lang", F.lit(None).cast("string"))
    kept = keep_good_documents(frame, spark.createDataFrame([(70, 1), (3, None)], "doc_id long, quality int"))
    assert kept.columns == frame.columns and [r.doc_id for r in kept.collect()] == [70]


def test_main_text_of_unseen_layouts():
    model = PageModel(labelled_pages())
    text = "It was a long evening by the river, and the boats were tied up &amp; dark."
    page = f"""<body><div class="topbar"><a href="/">Home</a></div><div class="cookie-banner">We use cookies, please agree to this.</div>
        <div id="main-content"><h1>River</h1><p>{text}<p>{text}<aside>Buy our boats today, they are great.</aside></div>
        <div class="comments-area"><p>Great post, thanks a lot for writing this up!</p></div><script>if (a</p>) x()</script></body>"""
    plain = text.replace("&amp;", "&")
    assert model.extract(page) == f"River {plain} {plain}"
    assert [model.extract(x) for x in (None, "", "<p", "<!-- <p>x</p>")] == ["", "", "", ""]
