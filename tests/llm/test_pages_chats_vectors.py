"""Operators on pages, conversations and vectors: round trips and exhaustive search."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from palmwise.llm import chat, html_text, vectors, warc

PAGES = "page_id long, url string, html string"


def test_chat_examples_read_back(spark):
    # Made-up turns; some hold control strings of the template.
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "a<\\|b\n<|im_start|>x"), (1, 2, "user", None), (1, 3, "assistant", "é!"), (1, 4, "us\ner", "bye"), (2, None, None, "x"), (None, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(turns)
    first = examples.where("conv_id = 1 and turn = 1").first()
    assert first["formatted"].startswith("<|im_start|>user\nhi <\\|im_end|><|im_end|>\n<|im_start|>assistant\n")
    assert examples.where("conv_id = 1").count() == 3 and examples.where("conv_id = 1 and is_reply").count() == 2
    got = {r["conv_id"]: r for r in chat.summarize(examples).collect()}
    whole = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in rows if conv == 1)
    trained = "a<\\|b\n<|im_start|>xé!"
    assert (got[1]["n_turns"], got[1]["turns_sha256"]) == (5, hashlib.sha256(whole.encode()).hexdigest())
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert got[2]["loss_chars"] == 0 and got[None]["n_turns"] == 1
    assert chat.summarize(chat.expand_replies(turns.limit(0))).collect() == []


def test_main_text_leaves_out_everything_around_the_article(spark):
    # A made-up page with unclosed tags.
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><div id="content"><h1>Head</h1><p><b>First, a sentence.<br><p>Then
    an<i>other</i>&nbsp;one &amp; more, of some length.</p><div class="comments"><p>Nice, thanks, great.</p></div></div>
    <aside>Side</aside><form>Form</form><footer>&copy; us, 2020.</footer>"""
    assert html_text.main_text(page) == "Head First, a sentence. Then another one & more, of some length."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>a < b")], PAGES)
    assert [r["n_chars"] for r in html_text.extract_text(rows).orderBy("page_id").collect()] == [64, 0, 0, 5]


def test_short_texts_beside_the_article_are_left_out():
    long = "A long article, with several parts, and marks. " * 8
    page = f"<body><div>Site slogan</div><div id=main><h1>Head</h1><p>{long}</p><p>Short</p></div><div>Copyright</div></body>"
    assert html_text.main_text(page) == f"Head {long}Short"
    page = f"<body><div>Site slogan</div><section><p>{long}</p></section><section><p>{long}</p></section><div>Copyright</div></body>"
    assert html_text.main_text(page) == f"{long}{long}".strip()


def test_layout_names_around_the_article_do_not_remove_it():
    long = "A long article, with several parts, and marks. " * 8
    inner = f"<h1>Head</h1><p>{long}</p><div class=comments><p>Nice, thanks, great.</p></div>"
    for page in (f'<body class="single right-sidebar"><div>{inner}</div></body>', f'<body><div>Slogan</div><div class="content with-sidebar">{inner}</div></body>'):
        assert html_text.main_text(page) == f"Head {long}".strip()
    thread = f"<div class=comments><p>{long * 3}</p></div>"
    assert html_text.main_text(f"<body><article><p>{long}</p>{thread}</article></body>") == long.strip()


def test_deeply_nested_parts_stay_in_their_element():
    thread = "<div>reply" * 300 + "</div>" * 300
    page = f"<body><article><p>First part, of the article.</p><div class=comments>{thread}<p>Late comment, made up.</p></div><p>Last part, of it.</p></article></body>"
    assert html_text.main_text(page) == "First part, of the article. Last part, of it."


def test_archives_are_read_back_through_the_index(spark, scratch):
    body = "é" * 80
    rows = [(3, "http://www.b.example/x?q=1", body), (1, "http://a.example/", body), (2, "http://b.example/x?q=1#f", "short"), (4, None, "short"), (5, "http://a.example/", None), (1, "http://a.example/", body)]
    spark.createDataFrame(rows, PAGES).coalesce(1).write.parquet(f"{scratch}/pages")
    captures = warc.write_archives(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/archives")
    directory = warc.write_index(captures, f"{scratch}/index", block_lines=2)
    tasks = warc.read_captures(directory).select(F.spark_partition_id()).distinct().count()
    assert 1 < tasks <= directory.count() == 3
    assert warc.read_captures(directory.limit(0)).collect() == []
    got = sorted(warc.read_captures(directory).drop("url").collect(), key=lambda r: (r["page_id"], r["record_type"]))
    digest = hashlib.sha256(body.encode()).hexdigest()
    assert [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got] == [
        (1, 160, "response", None), (1, 160, "revisit", 1), (2, 5, "response", None), (3, 160, "revisit", 1), (4, 5, "response", None), (5, 0, "response", None)
    ]
    assert {r["payload_digest"] for r in got if r["payload_bytes"] == 160} == {digest}
    found = warc.look_up(directory, ["https://b.example/x?q=1", "http://none.example/"])
    assert sorted(r["page_id"] for r in found) == [2, 3]
    assert warc.url_key("http://www.B.example:80/X?q=1#f") == "example,b)/x?q=1"


def test_nearest_vectors_against_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 8))
    x[5:400] = x[5]  # a group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9100, None), (9200, [0.0] * 8), (9300, [float("nan")] * 8), (9400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest_vectors(table, F.col("vec_id") % 100 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    x, hits = x.astype(np.float32).astype(float), 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len(set(true) & {i for i, _ in found[q]})
        assert all(abs(distance[i] - d) < 1e-12 for i, d in found[q]) and len(found[q]) == 10
    assert set(found) == set(range(0, 3000, 100)) and hits >= 0.9 * 300
    assert [i for i, _ in found[100]] == list(range(5, 15))
    assert vectors.nearest_vectors(table.limit(0), F.lit(True)).collect() == []
