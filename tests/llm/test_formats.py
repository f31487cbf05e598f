"""Token records, subword pieces, page texts and vector search."""

import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from socialspark.llm import page_text, sentencepiece_codec, token_records, vector_search
from socialspark.session import cut_lineage, scratch_path
from tokenizers import Tokenizer

TEXTS = [None, "", " ", "Hello, world.", "the THE the...", "a b  c\nd", "naïve café 漢字 😀", "x" * 3000,
         "it's 1234 o'clock", "<|endoftext|> end", "▁ a▁b", "tab\tnew\nline"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_records_hold_the_tokenizers_ids_in_order(spark):
    rows = [(i * 7 % 12, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    folder, path = scratch_path(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    index = cut_lineage(token_records.write_records(docs, folder, path))
    found = token_records.read_records(token_records.with_starts(index), folder).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(found) == len(rows)
    for r, (doc, text, _) in zip(found, sorted(rows)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (doc, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damaged_records_are_noticed():
    record = bytearray(token_records.frame(b"some ids"))
    assert token_records.unframe(bytes(record)) == b"some ids"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_pieces_equal_the_library_and_decode(spark):
    path, pick = tokenizer_file("piece_bpe_32k.model"), random.Random(1)
    texts = TEXTS + ["".join(pick.choices("aabtheino  \nérs.,1", k=pick.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = cut_lineage(sentencepiece_codec.encode_documents(docs, path))
    library = SentencePieceProcessor(model_file=path)
    for r in encoded.collect():
        assert r.pieces == library.encode(texts[r.doc_id] or "")
    for r in sentencepiece_codec.decode_documents(encoded, path).collect():
        assert r.text == (texts[r.doc_id] or "").replace("▁", " ")


def test_encoding_holds_the_words_of_one_text_at_a_time():
    codec = sentencepiece_codec.Codec(tokenizer_file("piece_bpe_32k.model"))
    texts = [f"the cat sat on mat {i} " * 5000 for i in range(20)]
    codec.encode(texts)
    tracemalloc.start()
    codec.encode(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * sum(map(len, texts))


def test_a_codec_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "CACHED_WORDS", 100)
    path = tokenizer_file("piece_bpe_32k.model")
    codec, library = sentencepiece_codec.Codec(path), SentencePieceProcessor(model_file=path)
    for i in range(20):
        texts = [f"often word{i * 40 + j} often" for j in range(40)]
        assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)
        assert len(codec.number) == len(codec.ids) <= 100
    assert "▁often" in codec.number


def page(title, body, menu="Home"):
    return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body><nav><li>{menu}</li></nav>"
            f"<div class='ad'>Buy {title}</div>{body}<div id=comments><p>first!</p></div><footer>&copy; us</footer>")


def test_main_text_of_pages(spark):
    pages = [page("A", "<article><h1>A &amp; b</h1><p>One <b>t</b>wo\n three<br>four</p></article>"),
             page("B", "<article><h1>B</h1><p>Five<p>six</article>"), None, "", "plain &lt;text", "<p>open <b>end"]
    rows = [(i, "http://x.example/p" if i < 2 else None, h, "clash") for i, h in enumerate(pages)]
    found = {r.page_id: r.text for r in page_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string, main string")).collect()}
    assert found == {0: "A & b One two three four", 1: "B Five six", 2: "", 3: "", 4: "plain <text", 5: "open end"}


@pytest.mark.parametrize("body, text", [
    ("<div class='content has-sidebar'><p>One</p></div>", "One"),
    ("<form id=aspnet><nav>Menu</nav><article><p>One</p></article><form>Name</form></form>", "One"),
    ("<article><p>One</p><div class='share-price'>4.20</div><div class='share-buttons'>Tweet</div></article>", "One 4.20"),
    ("<article><svg width=1 /><p>One</p><p><button>Like<p>Two</p><svg><text>x</text></svg> three</article>", "One Two three"),
    ("<article><p>One</p><div class=usercomments><p>first!</p></div></article>", "One"),
    ("<article><p>One</p><article class='comment'><p>first!</p></article></article>", "One"),
    ("<article><p title='a > b' lang=x>One it's</p><p data-x=don't>two</p></article>", "One it's two"),
    ("<div class='site-header'>Us</div><div class=post><p>One</p><form>Mail <input></form></div>", "One"),
])
def test_markup_that_misleads(body, text):
    assert page_text.extract(f"<html><body>{body}</body></html>", page_text.Wrapper()) == text


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<p x="', "<div>", "</div", "<!--", "<", "<svg>", "<b =", "&amp"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    page_text.extract(part * (300_000 // len(part)), page_text.Wrapper())
    assert time.process_time() - start < 5


def test_wrapper_finds_the_container_that_varies():
    made = [page(str(i), f"<div class=story><p>Story {i} tells of {'many ' * i}things</p><p>Part two {i}</p></div>"
                         "<div class=x><p>Call now</p></div>") for i in range(4)]
    wrapper = page_text.infer(made)
    assert wrapper.main.endswith("div.story") or "Call now" in wrapper.fixed
    assert page_text.extract(made[1], wrapper) == "Story 1 tells of many things Part two 1"
    assert page_text.fold(list("abcbcbcd")) == ["a", "b+", "c", "d"]


def test_the_expression_tells_template_text_from_content():
    # Made-up pages: all hold the same three short texts, but "Thanks." stands now before, now after the template's own.
    own, thanks = "<h4>Call now</h4><h5>Us</h5>", "<p>Thanks.</p>"
    stories = [f"Story {i} tells of {'many ' * i}things" for i in range(4)]
    made = [f"<html><body>{thanks * (i % 2)}{own}<h2>{s}</h2>{thanks * (1 - i % 2)}</body></html>" for i, s in enumerate(stories)]
    wrapper = page_text.infer(made)
    assert wrapper.fixed == {"Call now", "Us"}
    assert [page_text.extract(p, wrapper) for p in made[:2]] == [f"{stories[0]} Thanks.", f"Thanks. {stories[1]}"]


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    points = np.random.default_rng(0).normal(size=(500, 6)).round(1)
    points[100:160] = points[0]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [(600, None, 1), (650, [1.0, None], 1), (700, [float("nan")] * 6, 1), (750, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = [tuple(r) for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    whole, expected = np.floor(256 * points).astype(int), []
    for q in range(0, 500, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(500) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == expected
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
