"""Page text, token ids, perplexity and archives on made-up texts."""

import hashlib
import io
import os
import time

import numpy as np
import pytest

from firescope.llm.html_text import extract_text, labelled_blocks, main_text, train_tree
from firescope.llm.ngram_quality import log_probabilities, model_runs, quality_by_perplexity, score_documents, train_model
from firescope.llm.piece_transducer import Transducer, decode_documents, encode_documents
from firescope.llm.warc import file_system, read_archives, read_records, record_bytes, write_archives
from firescope.session import new_run_dir

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
<article><h1>Fires  &amp; smoke</h1><p>The <b>first</b> paragraph<br>goes on, with a <a href="/x">link</a>.
<p>Yes.<div class="ad">Buy now, it is cheap today.</div><p>Last&nbsp;words &#233; are here, and there are some more.</p>
<section class="comments"><p>I do not agree with this article at all, and here is why.</p></section></article>
<aside>More to read in our archive</aside><div id="cookie-notice">We use cookies to make this page better.</div>
<form>Mail <input><button>Go</button></form><footer>&copy; 2025</footer></body></html>"""


def test_main_text_of_a_page(spark):
    plain = "<p>" + "Some text without an article element that goes on for a while. " * 3
    rows = [(1, PAGE, "old"), (2, None, "x"), (3, "", None), (4, plain, None)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got[1].text == ("Fires & smoke\nThe first paragraph goes on, with a link.\nYes.\n"
                           "Last words é are here, and there are some more.")
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "")
    assert got[4].text == plain[3:].strip()


LONG = "The crews watched the wind all night and moved the line of hoses further up the hill before dawn came. " * 2
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
# Pages made up for the test: what stands around the main text, and the main text by blocks.
PLAIN_PAGES = {
    "headings, short paragraphs and lists": (MENU + "{}" + MENU, ["Fire on the hill", LONG, "It was close.", LONG, "What helped", "Water", "Long hoses", "Good boots", LONG]),
    "last paragraph before links": ("<div>{}</div>" + MENU, [LONG, LONG * 10]),
    "no spaces between words": (MENU + "{}" + MENU, ["山火事の記録", "消防隊は一晩中風を見守り、夜明け前にホースの列を丘の上へ移した。住民は全員無事だった。" * 2, "เจ้าหน้าที่เฝ้าดูลมตลอดทั้งคืนและย้ายสายยางขึ้นไปบนเนินเขา" * 2]),
    "text beside an article": (MENU + "{}<article><p>Read this too.</article>" + MENU, [LONG, LONG]),
}


@pytest.mark.parametrize("kind", PLAIN_PAGES)
def test_main_text_without_article_elements(kind):
    around, blocks = PLAIN_PAGES[kind]
    got = main_text(around.format("".join(f"<p>{b}</p>" for b in blocks)), train_tree(*labelled_blocks())).split("\n")
    assert [g for g in got if g != "Read this too."] == [b.strip() for b in blocks]


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![foo", "<!x>", "<?x", "&#xffffffff;", "<a" * 50, "</p></a></div>" * 100])
def test_malformed_pages_still_give_their_text(odd):
    """Broken markup made up for the test."""
    page = f"{MENU}<article><p>{LONG}</p>{{}}<p>{LONG}</p></article>"
    assert main_text(page.format(odd), train_tree(*labelled_blocks())).startswith(LONG.strip())


@pytest.mark.parametrize("tag", ["b", "div", "p", "form", "a", 'div class="widget"'])
def test_many_unclosed_tags_take_seconds(tag):
    started = time.process_time()
    main_text(f"<article><p>{LONG}</p></article>" + f"<{tag}>x </i></section>" * 100_000, train_tree(*labelled_blocks()))
    assert time.process_time() - started < 30


@pytest.mark.parametrize("wrapper", ['div class="content no-sidebar"', 'div class="elementor-widget"', 'div class="widget"', 'form id="aspnetForm"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_of_the_whole_page_are_no_frames(wrapper, inner):
    """Made-up pages with a wrapper around everything; frames inside it still go."""
    page = (f'<{wrapper}><nav>{MENU}</nav><{inner}><h1>Fire</h1><p>{LONG}</p></{inner}><div class="comments-area"><p>{LONG}No!</p></div>'
            f'<div class="site-footer">All rights reserved</div></{wrapper.split()[0]}>')
    assert main_text(page, train_tree(*labelled_blocks())) == f"Fire\n{LONG.strip()}"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = ["", " ", "  two  spaces ", "Plain English words, and unbelievable constructions!", "日本語 😀 é́", "a\nb\tc\r\n", " " * 45 + "x" * 70,
         "aaaaabaaab ababab", "%%%### $$$&&& ***", "\x00\x7f", "https://example.org/a?b=c_d", "ÀÉÎõü ß"]


def test_ids_equal_the_library(model_file):
    import sentencepiece

    library, own = sentencepiece.SentencePieceProcessor(model_file=model_file), Transducer(model_file)
    for text in TEXTS:
        assert own.encode(text) == library.encode(text), text


def test_documents_survive_the_round_trip(spark, model_file):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    encoded = encode_documents(docs, model_file)
    assert {r.doc_id: r.exact for r in encoded.collect()} == dict.fromkeys(range(len(TEXTS)), True) | {99: None}
    assert {r.doc_id: r.text for r in decode_documents(encoded, model_file).collect()} == dict(enumerate(TEXTS)) | {99: None}


def test_perplexity_tells_noise_from_language(spark):
    rng = np.random.default_rng(1)
    words = "the fire moved north along dry grass while crews watched wind and smoke over hills".split()
    prose = [" ".join(rng.choice(words, 80)) for _ in range(120)]
    noise = ["".join(rng.choice(list("qzxjk#%&!?"), 400)) for _ in range(20)]
    rows = [(i, t, "en") for i, t in enumerate(prose + noise)] + [(500, None, "en"), (501, "x y", None), (502, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.filter("doc_id < 90").select("doc_id")
    got = {r.doc_id: r.kept for r in quality_by_perplexity(docs, trusted, quantile=1.0).collect()}
    assert len(got) == len(rows)
    assert sum(got[i] for i in range(90, 120)) >= 28
    assert not any(got[i] for i in range(120, 140))
    assert (got[500], got[501], got[502]) == (False, True, True)


def test_probabilities_of_a_context_sum_to_one(spark):
    folder = train_model(spark.createDataFrame([("en", "abracadabra abba"), ("en", "cab")], "lang string, text string"), 3)
    model = list(model_runs(*file_system(folder)))
    for context in (b"ab", b"zz", b"\0\0", b"ra"):
        code = (context[0] << 16) + (context[1] << 8) + np.arange(256)
        assert abs(np.exp(log_probabilities(code, {"en": 0}, model, 3)).sum() - 1) < 1e-5


def test_small_languages_have_a_threshold(spark):
    """Made-up languages of two to four trusted texts each."""
    text = "the crews watched the wind and the smoke over the hills "
    rows = [(10 * lang + i, text * (i + 2), f"l{lang}") for lang in range(12) for i in range(2 + lang % 3)]
    noise = [(1000 + lang, "#q%zx&" * 40, f"l{lang}") for lang in range(12)]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")
    got = quality_by_perplexity(docs, docs.filter("doc_id < 1000").select("doc_id")).collect()
    assert all(r.threshold is not None for r in got)
    assert not any(r.kept for r in got if r.doc_id >= 1000)


def test_every_ngram_counts_however_large_the_model(spark):
    """More than three million made-up n-grams, and a small language beside them whose n-grams are all rare."""
    rng = np.random.default_rng(7)
    rows = [("big", "".join(map(chr, rng.integers(33, 127, 400_000)))) for _ in range(9)] + [("small", "rare words of a small language")]
    model = train_model(spark.createDataFrame(rows, "lang string, text string"))
    assert spark.read.parquet(model).filter("level = 5").count() > 3_000_000
    docs = spark.createDataFrame([(1, "small", rows[-1][1]), (2, "big", rows[0][1][:2000]), (3, "big", rows[-1][1] * 9), (4, "none", "x"), (5, "big", "")],
                                 "doc_id long, lang string, text string")
    whole = {r.doc_id: r.perplexity for r in score_documents(docs, model).collect()}
    assert whole[1] < 10 and whole[2] < 0.5 * whole[3] and whole[4] is None and whole[5] is None


def test_archives_give_back_every_page(spark):
    long = "<p>" + "é" * 700
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "e", None), (6, "f", long + "x")]
    folder = new_run_dir(spark, "archive-test")
    manifest = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in read_archives(spark, folder, manifest).collect()}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert r.payload is None if page_id == 1 else bytes(r.payload) == payload


def test_damaged_archives_are_noticed():
    good = record_bytes(1, "u", b"x" * 5000, None, "2025-01-01T00:00:00Z")
    assert len(list(read_records(io.BytesIO(good * 3)))) == 3
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(good + good[:-9])))
