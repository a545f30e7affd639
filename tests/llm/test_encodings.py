"""Round trips and exact searches: pieces, token files, archive records and vectors. The inputs are made up."""

import time
import tracemalloc
import gzip
import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimflow.llm import pieces, token_files, vector_search, warc

TEXTS = [None, "", " ", "Hello  world\n\tx ", "a▁b é 😀 \r\n", "thonblehaer " * 3000, "x" * 5000, " " * 77, "don't STOP <|endoftext|> now"]
#: Special tokens in other case, and capitals whose marks compose with small letters only.
CASED = ["<|ENDOFTEXT|> x<|endoftext|>Y", "J\u030cx j\u030cx", "H\u0331 T\u0308 h\u0331", "The THE the É é"]


@pytest.fixture(scope="module")
def model():
    return pieces.load(pieces.default_model())


def test_pieces_return_every_text(spark, model):
    df = spark.createDataFrame([(t, "old") for t in TEXTS], "text string, ids string")
    for row in pieces.decode(pieces.encode(df, model), model).collect():
        assert row["decoded"] == (row["text"] or "")
    assert pieces.encoded(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_streamed_search_is_optimal(model):
    rng = random.Random(1)
    chance = {k: score for score, k in model.score.values()}
    for _ in range(80):
        text = "".join(rng.choice("abcdethe  in鿿") for _ in range(rng.choice([5, 50, 400])))
        best = [0.0]
        for end in range(1, len(text) + 1):
            ways = [best[k] + model.score[text[k:end]][0] for k in range(max(0, end - model.longest), end) if text[k:end] in model.score]
            best.append(max(ways + ([best[-1] - 30] if text[end - 1] not in model.score else [])))
        size = rng.choice([1, 3, 100])
        ids = list(model.search(text[k : k + size] for k in range(0, len(text), size)))
        assert sum(chance.get(k, -10) for k in ids) == pytest.approx(best[-1])


def made_up_words(count, letters="abcdethe鿿\0é"):
    rng = random.Random(count)
    return ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(count)]


def test_short_stretches_are_searched_side_by_side(model, monkeypatch):
    texts = [" ".join(made_up_words(n)) for n in (1, 2, 300)] + ["", "a\n\n  b"]
    expected = [[k for s in model.stretch.findall(f" {t}") for k in model.search([s])] if t else [] for t in texts]
    monkeypatch.setattr(pieces.Pieces, "search", None)
    assert [model.encode(t).tolist() for t in texts] == expected


def test_encoding_keeps_no_texts_in_memory(model):
    text = " ".join(made_up_words(20_000, "abcdefghijkl"))
    model.encode("warm up")
    tracemalloc.start()
    try:
        model.encode(text)
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()


def test_long_stretches_are_searched_in_slices(model, monkeypatch):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdethein") for _ in range(50_000))
    whole = list(model.search([f" {text}"]))
    held, extend = [], pieces.Pieces._extend
    monkeypatch.setattr(pieces.Pieces, "_extend", lambda self, part, *more: held.append(len(part)) or extend(self, part, *more))
    assert model.encode(text).tolist() == whole
    assert max(held) < 10_000


def test_huffman_codes_round_trip():
    rng = np.random.default_rng(2)
    for size, limit in ((1, 16), (2, 16), (300, 9), (300, 16), (40_000, 16)):
        counts = np.zeros(size + 5, np.int64)
        counts[:size] = 1 + rng.zipf(1.3, size).clip(max=10**9)
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and (lengths > 0).sum() == size and (2.0 ** -lengths[:size].astype(float)).sum() <= 1
        codes = token_files.Codes(lengths, limit)
        for n in (0, 1, 128, 1000):
            ids = rng.integers(0, size, n)
            bits, offsets = codes.encode(ids)
            assert (codes.decode(bits, offsets, n) == ids).all()


def test_unlimited_lengths_are_huffmans():
    counts = np.array([45, 13, 12, 16, 9, 5])
    assert (counts * token_files.code_lengths(counts)).sum() == 224


def test_token_files_equal_the_tokenizer(spark, tmp_path):
    rows = [(k if k else None, t) for k, t in enumerate(TEXTS + CASED)] + [(3, "Hello again")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_files.stored_documents(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    ids = {(k, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, t in rows for x in [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]]}
    assert {(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found} == ids
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    assert [r["doc_id"] or 0 for r in found] == sorted(r["doc_id"] or 0 for r in found)


def test_token_file_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files.stored_documents(spark, str(tmp_path)).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(0, 0.3, (400, 8)), 2)
    vectors[50:60] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (950, [None] * 8), (951, [float("nan")] * 8), (952, [float("inf")] * 8), (953, []), (None, [9.0] * 8), rows[50]]
    whole = vector_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = vector_search.search(whole, whole.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    numbers = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 400, 50):
        scores = numbers @ numbers[q]
        best = sorted((-s, k) for k, s in enumerate(scores.tolist()) if k != q)[:5]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert vector_search.search(whole.limit(0), whole.limit(0), 5).count() == 0


def response(body: str, **more: str) -> bytes:
    content = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{body}".encode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:ABC"}
    return warc.build_record([*(headers | {k.replace("_", "-"): v for k, v in more.items()}).items()], content)


def test_archive_records_keep_ids_headers_and_digests(spark):
    page = "<html><title>A &amp; B</title><script>var x='<p>no</p>'</script><p>One<br>two</p><!-- no --><a class=k href='/next?a=1&amp;b'>three</a>"
    odd = [None, b"", b"garbage", response("x", WARC_Type="request"), b"WARC/1.0\r\nWARC-Type: response\r\n\r\n"]
    rows = warc.derive(spark.createDataFrame([(r, 1) for r in [response(page), *odd]], "record binary, record_type int")).collect()
    about, text = rows
    assert [r["record_type"] for r in rows] == ["metadata", "conversion"]
    assert {(r["refers_to"], r["source_digest"], r["target_uri"]) for r in rows} == {("<urn:uuid:1>", "sha1:ABC", "http://a.example/")}
    for row in rows:
        head, content = row["record"].split(b"\r\n\r\n", 1)
        content = content.removesuffix(b"\r\n\r\n")
        assert b"WARC-Refers-To: <urn:uuid:1>" in head and f"WARC-Block-Digest: {warc.digest(content)}".encode() in head
        assert f"Content-Length: {len(content)}".encode() in head
    assert text["record"].decode().split("\r\n\r\n")[1] == "A & B\nOne\ntwo\nthree"
    envelope = json.loads(about["record"].decode().split("\r\n\r\n")[1])["Envelope"]
    assert envelope["WARC-Header-Metadata"]["WARC-Payload-Digest"] == "sha1:ABC"
    links = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["HTML-Metadata"]["Links"]
    assert links == [{"path": "A@/href", "url": "/next?a=1&b"}]


def test_repeated_headers_and_coded_bodies():
    page = "<p>Grüße</p>".encode() * 3
    text = "\n".join(["Grüße"] * 3)
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(page[:14]) + gzip.compress(page[14:]), "deflate": zlib.compress(page), "Deflate": raw.compress(page) + raw.flush()}
    for codec, name in (("brotli", "br"), ("zstd", "zstd")):
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, codec) as stream:
            stream.write(page)
        packed[name] = sink.getvalue().to_pybytes()
    for coding, body in [*packed.items(), ("gzip", page), ("identity", page)]:
        chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(body[k : k + 9]), body[k : k + 9]) for k in range(0, len(body), 9)) + b"0\r\n\r\n"
        for transfer, content in (("chunked", chunked), ("chunked", body), ("identity", body)):
            http = f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nTransfer-Encoding: {transfer}\r\nContent-Encoding: {coding}\r\n\r\n"
            headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Concurrent-To", "<2>"), ("WARC-Concurrent-To", "<3>")]
            about, conversion = (r[-1].split(b"\r\n\r\n")[1].decode() for r in warc.derive_one(warc.build_record(headers, http.encode() + content)))
            assert conversion == text
            envelope = json.loads(about)["Envelope"]
            assert envelope["WARC-Header-Metadata"]["WARC-Concurrent-To"] == ["<2>", "<3>"]
            assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"]["Set-Cookie"] == ["a=1", "b=2"]


def test_default_files_come_from_the_environment():
    assert os.path.dirname(pieces.default_model()) == os.environ["TOKENIZER_DIR"].rstrip("/")


@pytest.mark.parametrize("unclosed", ["<a ", "<title>", "<a href=x ", "<p ", "<!-- ", "<script ", '<a href="', "<a href=x\n <b>"])
def test_unclosed_tags_take_little_time(unclosed):
    page = unclosed * (1_000_000 // len(unclosed))
    start = time.process_time()
    warc.visible_text(page), warc.links(page), warc.title(page)
    assert time.process_time() - start < 5


def test_links_and_titles():
    page = """<TITLE lang=en> A &amp; B </title><a class=x href="/a>b?c&amp;d">t</a><img alt='' src='i.png'><a name=q><link href= x.css rel=y><form action=""> <a href"""
    assert warc.title(page) == "A & B" and warc.title("<title>never closed") is None and warc.title("") is None
    found = [tuple(link.values()) for link in warc.links(page)]
    assert found == [("A@/href", "/a>b?c&d"), ("IMG@/src", "i.png"), ("LINK@/href", "x.css"), ("FORM@/action", "")]
