"""Operators on single texts: tokens, pieces, pages, languages, toxicity and edit fingerprints."""

import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatlens.llm import edit_prints, html_text, language, packing, pieces, token_counts, toxicity
from threatlens.llm.tokens import read_vocabulary, text_encoder

# Invented texts, with odd white space, scripts and signs.
TEXTS = [None, "", " ", "a", "two words", "  lead and  double ", "line\n\nbreak \n end", "Ünï ñ 日本語 🎉 it's 42!!",
         "same", "same", "word " * 3000]
ROWS = "doc_id long, text string, lang string, part int, share double, length int"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns named like those that operators use inside."""
    return spark.createDataFrame([(k, text, None, k, 0.5, 1) for k, text in enumerate(TEXTS)], ROWS)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # their names in a text are plain text
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_equal_those_of_the_tokenizer_file(encode):
    encoder = text_encoder(read_vocabulary())
    long_space = ["a" + " " * 120_000 + "b\n", "a" + "\n" * 120_000 + "b" + " " * 120_000]
    for text in [*TEXTS[1:], "<|end|> <|endoftext|>", *long_space]:
        assert np.array_equal(encoder(text), encode(text))
    assert len(encoder(" " * 2_000_000 + "b")) == 2_000_000


def test_limits_equal_brute_force(docs, encode):
    lengths = [len(encode(text)) for text in TEXTS]
    report = token_counts.limit_report(token_counts.length_histogram(docs, read_vocabulary()))
    for row in report.collect():
        assert row["kept_tokens"] == sum(min(n, row["length"]) for n in lengths)
        assert row["longer_documents"] == sum(n > row["length"] for n in lengths)
    for row in token_counts.at_limits(report, [0, 7, 9999]).collect():
        assert row["kept_tokens"] == sum(min(n, row["limit"]) for n in lengths)
    assert token_counts.length_quantiles(report, [1.0]).first()["length"] == max(lengths)


def test_packing_keeps_every_token_in_place(docs, encode):
    rows = packing.pack_documents(docs, read_vocabulary(), capacity=64).collect()
    ids = {k: encode(text) + [2] for k, text in enumerate(TEXTS)}
    used = {}
    for row in rows:
        part = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert zlib.crc32(np.array(part, dtype="<u4").tobytes()) == row["ids_crc32"]
        assert row["length"] == 64 or row["piece"] == 0
        used.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert sum(row["length"] for row in rows) == sum(map(len, ids.values()))
    for spans in used.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(used) <= -(-sum(map(len, ids.values())) // 64) + 1


def test_pieces_decode_to_the_text(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = docs.select("text", pieces.encode_text(F.col("text"), model).alias("ids"))
    for row in encoded.select("text", pieces.decode_ids(F.col("ids"), model).alias("back")).collect():
        assert row["back"] == (row["text"] or "")
    codec = pieces.PieceCodec(model)
    # the best score over all ways to cut a word, by trying each piece at each end
    values = {piece: value for piece, (_, _, value) in codec.automaton.items()}
    for word in ["▁threatening", "▁banana", "▁the"]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[k] + values.get(word[k:end], -1e12) for k in range(end)))
        ids = np.frombuffer(codec.best(word), dtype=np.int32)
        by_id = {i: value for _, (_, i, value) in codec.automaton.items()}
        assert sum(by_id[i] for i in ids) == pytest.approx(best[-1])


def test_pieces_keep_every_sign_and_cut_long_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    for text in ["▁", "a▁b", " ▁ ▁▁  x▁ ", "▁the the", "two  spaces   and\n\n  more ", "日本▁語  🎉"]:
        assert codec.decode(codec.encode(text)) == text
    # a word is cut alike alone and in a text with double spaces
    assert codec.encode("some words here  ").tolist()[:3] == codec.encode("some words here").tolist()[:3]
    long = "words  and more " * 100_000
    tracemalloc.start()
    ids = codec.encode(long)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert codec.decode(ids) == long and peak < 40 * len(long)


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""),
    ("<header>Site</header><article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>Fo</b>ur"
     "<div class='ad-slot'>Buy</div><aside>Side</aside></article><footer>End</footer>", "A & B\n\nOne two three\n\nFour"),
    ("<main><p>Text</p><section id=comments><p>First!</p></section><script>'<p>no'</script></main>", "Text"),
    ("<div><ul><li><a>One</a><li><a>Two</a><li><a>Three</a><li><a>Four</a></ul><p>" + "Long text. " * 20
     + "<p>Short.</div>", ("Long text. " * 20).strip() + "\n\nShort."),
    ("<article><p>cut &am", "cut &am"), ("<article><p>cut</p", "cut")])
def test_main_text(source, text):
    assert html_text.main_text(source) == text


@pytest.mark.parametrize("source, text", [
    ("<div class='content no-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<div class='elementor-widget-text-editor'><p>Text</p></div>", "Text"),
    ("<form id=page><nav>Menu</nav><article><p>Text</p></article></form><footer>End</footer>", "Text"),
    ("<div class=sidebar><article>The longer text</article></div><article>Short</article>", "The longer text\n\nShort"),
    ("<div id=content><p>The longer text</p></div><aside><article>Teaser</article></aside>", "The longer text"),
    ("<article><p>Text</p><div id=comments><article>A long comment</article></div></article>", "Text"),
    ("<article><h2 id=related-work>Work</h2><section id=search-methods><p>Text</p></section>"
     "<a id=search></a><a title='a hidden gem' href=/>Gem</a> shines<div class='related-posts'>More</div></article>",
     "Work\n\nText\n\nGem shines"),
    ("<div id=main-menu role=menu>Home</div><p>Text</p>", "Text")])
def test_names_hide_no_main_text(source, text):
    assert html_text.main_text(source) == text


@pytest.mark.parametrize("source, text", [
    ("<article><h1><a href=/>Title</a></h1><p>A</p><p>B</p><p>C</p><p>D</p><ul><li><a href=1>1</a><li><a href=2>2</a>"
     "<li><a href=3>3</a></ul><p>E<p><a href=/>Last</a></article>", "Title A B C D 1 2 3 E Last"),
    ("<article><a name=x><p>Text</p><p>More</p></article>", "Text More"),
    ("<div><a name=x><p>Text</p><p>More</p></div>", "Text More")])
def test_main_text_keeps_links_of_the_article(source, text):
    assert html_text.main_text(source).split() == text.split()


LONG = ("Long text. " * 20).strip()


@pytest.mark.parametrize("source, text", [
    # links with text of the same element on both sides
    (f"<div><p>{LONG}</p><ul><li><a href=1>A</a><li><a href=2>B</a><li><a href=3>C</a></ul><p>End.</p></div><div>More</div>",
     f"{LONG}\n\nA\n\nB\n\nC\n\nEnd."),
    (f"<form id=aspnet><ul><li><a href=/>Home</a></ul><div><p>{LONG}</p></div></form>", LONG),
    (f"<div id=widget-container><p>{LONG}</p><div class=ad>Buy</div></div>", LONG),
    (f"<div><p>{LONG}</p></div><div class=comments><p>{LONG * 9}</p></div>", LONG),
    ("<div><h1>Short</h1></div><div class=ad>A longer advert than text.</div>", "Short")])
def test_pages_without_marks_keep_their_whole_text(source, text):
    assert html_text.main_text(source) == text


@pytest.mark.parametrize("start", ["", "<p><table><td>", "<li>"])
def test_deeply_nested_pages_take_no_longer(start):
    began = time.monotonic()
    assert html_text.main_text(start + "<div>" * 60_000 + "Text") == "Text"
    assert time.monotonic() - began < 10  # searching all open elements each time takes minutes


def test_marks_are_only_a_hint():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")
    pages = pq.read_table(folder)["html"].to_pylist()
    assert len(pages) >= 200
    for page in pages:
        assert html_text.main_text(re.sub(r"<(/?)(article|main)\b", r"<\1div", page)) == html_text.main_text(page)


@pytest.mark.parametrize("icon", ["<svg class='a>b' />", "<svg/>", "<svg><path/>Icon</svg>", "<svg-icon name=x></svg-icon>"])
def test_main_text_goes_on_after_an_icon(icon):
    assert html_text.main_text(icon + "<article><p>Text" + icon + " and more</p></article>") == "Text and more"


def test_language_of_held_out_texts(spark):
    # Invented two-language corpus.
    words = {"xx": ["gro", "mek", "tash", "urk"], "yy": ["lia", "neo", "sui", "aeo"]}
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(rng.choice(words[lang], 12)), lang) for k in range(60) for lang in words]
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [("MEK tash urk!", "xx"), ("neo 12 sui", "yy"), (None, "und"), ("12 !", "und"), ("", "und")]
    found = spark.createDataFrame(tests, "text string, lang string").select(
        "lang", language.predict(F.col("text"), learned).alias("p")).collect()
    assert all(row["lang"] == row["p"]["lang_pred"] and 0 <= row["p"]["score"] <= 1 for row in found)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.learn(empty) is None


def test_a_rare_language_keeps_its_contexts(spark):
    # A made-up language of very many signs, and one of a few words.
    signs = "".join(map(chr, np.random.default_rng(4).integers(0x4E00, 0x9FA5, 400_000)))
    rows = [(0, signs + signs, "xx"), (1, "lia neo", "yy")]
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert learned.languages == ["xx", "yy"]
    assert learned.bits([language.letters("lia neo")])[0].argmin() == 1


def test_code_lengths_equal_a_plain_model_however_many_languages():
    # Invented languages over a few letters, so that most share some runs and lack others.
    rng = np.random.default_rng(6)
    samples = {f"l{k:02d}": "".join(rng.choice(list("abcdefgh")[k % 5:k % 5 + 3] + [" "], 60)) for k in range(40)}
    counts = {lang: Counter(data[at - length:at] for length in range(1, language.ORDER + 2)
                            for at in range(max(length, language.ORDER + 1), len(data) + 1))
              for lang, data in ((lang, language.letters(text)) for lang, text in samples.items())}
    table = pd.DataFrame([(lang, len(run), int.from_bytes(run, "big"), n) for lang, runs in counts.items() for run, n in runs.items()],
                         columns=["lang", "length", "run", "n"])
    trees = language.ContextTrees(table)
    assert sum(len(direct.bits) for direct, _ in trees.levels) == len(table)  # nothing is kept for what a language lacks

    def cost(seen, run):
        if not run:
            return 8
        after = [n for other, n in seen.items() if len(other) == len(run) and other[:-1] == run[:-1]]
        if run in seen:
            return np.log2((sum(after) + len(after)) / seen[run])
        return (np.log2((sum(after) + len(after)) / len(after)) if after else 0) + cost(seen, run[1:])

    texts = [language.letters(text) for text in ("abc bca", "hgf ab zé", "", "ddd " * 9)]
    expected = [[sum(cost(counts[lang], text[max(0, at - language.ORDER):at + 1]) for at in range(language.ORDER, len(text)))
                 for lang in trees.languages] for text in texts]
    assert np.allclose(trees.bits(texts), expected, rtol=1e-5)


def test_toxicity_learns_unlisted_words(spark):
    # Made-up insult "zorkface" among made-up prose.
    rng = np.random.default_rng(2)
    words = ["river", "stone", "cloud", "table", "green", "walk"]
    rows = [(k, " ".join(rng.choice(words, 9)) + (" zorkface" if k % 5 == 0 else "")) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    tests = spark.createDataFrame([("you zorkface", 1), ("green river", 0), ("", 0), (None, 0)], "text string, bad int")
    scored = tests.select("bad", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((row["score"] >= 0.3) == bool(row["bad"]) for row in scored)
    assert toxicity.learn(docs.limit(0), labels.limit(0))[2] < 0


def test_edited_copies(docs):
    rows = {row["doc_id"]: row for row in edit_prints.compare_with_edits(docs).collect()}
    texts = [text or "" for text in TEXTS]
    for k, text in enumerate(texts):
        after, half = texts[k - 1], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k]["near_edited"] <= 1
    assert rows[8]["fingerprint"] == rows[9]["fingerprint"] and rows[9]["near_next"] == 1
    assert edit_prints.compare_with_edits(docs.limit(0)).count() == 0


def test_small_edits_stay_near(spark):
    rng = np.random.default_rng(3)
    text = " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300))
    other = " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300))
    prints = edit_prints.fingerprints([text, text[:700] + "new " + text[702:], other])
    assert edit_prints.likeness(prints[[0]], prints[[1]])[0] > 0.85 > 0.2 > edit_prints.likeness(
        prints[[0]], prints[[2]])[0]
    frame = spark.createDataFrame([(row.tobytes(),) for row in prints], "fingerprint binary")
    assert edit_prints.near_pairs(frame).count() == 1


@pytest.mark.parametrize("least", [0.8, 0.9])
def test_near_pairs_equal_brute_force(spark, least):
    rng = np.random.default_rng(5)
    prints = []
    for filled in [64] * 12 + [63, 48, 30, 12, 6, 3, 1] * 3:
        first = np.where(np.arange(64) < filled, rng.integers(1, 256, 64), 0).astype(np.uint8)
        for part in (0.1, 0.18, 1 / 3):  # slots that differ, spread evenly
            other = first.copy()
            changed = np.linspace(0, filled - 1, int(filled * part + 1e-9)).astype(int)
            other[changed] = other[changed] % 255 + 1
            prints += [first, other]
    prints = np.unique(np.array(prints), axis=0)
    a, b = np.triu_indices(len(prints), 1)
    near = edit_prints.likeness(prints[a], prints[b]) >= least
    expected = {(prints[x].tobytes(), prints[y].tobytes()) for x, y in zip(a[near], b[near])}
    frame = spark.createDataFrame([(row.tobytes(),) for row in prints], "fingerprint binary")
    found = [(bytes(row["a"]), bytes(row["b"])) for row in edit_prints.near_pairs(frame, least).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_copies_of_a_toxic_text_do_not_outvote_the_labels(spark):
    # Made-up prose; one long toxic text has 60 copies, whose 300 words all become voters.
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "table", "green") for b in "abcdefgh"]
    long_text = " ".join(["zorkface", *("".join(rng.choice(list("klmnoprstu"), 8)) for _ in range(300))])
    texts = [" ".join(rng.choice(words, 9)) + (" zorkface" if k % 8 == 0 else "") for k in range(800)] + [long_text] * 60
    labels = [int("zorkface" in text) for text in texts]
    model = toxicity.learn(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                           spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"))
    tests = spark.createDataFrame([("rivera zorkface", 1), ("rivera stoneb", 0), (long_text, 1)], "text string, bad int")
    scored = tests.select("bad", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((row["score"] >= 0.3) == bool(row["bad"]) for row in scored)
