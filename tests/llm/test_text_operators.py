"""The text operators against brute force, library results and exact round trips. All texts
here are made up for the tests."""

import os
import random
import string
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabml.llm import (
    decontamination,
    hidden_markov,
    html_text,
    language_id,
    line_templates,
    near_duplicates,
    piece_tokens,
    quality,
    token_files,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, score string"


def _random_texts(n, seed=1, words=400):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(30, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, one-word, repeated and near-equal texts, and a column named like an output."""
    texts = _random_texts(12)
    rows = [(i, t, "xx", "own") for i, t in enumerate(texts)]
    rows += [(20, None, None, None), (21, "", "xx", None), (22, "word", None, None), (23, " \t\n", "xx", None)]
    rows += [(30, texts[0], "xx", None), (31, texts[0] + " more", "xx", None), (32, texts[1].upper(), "xx", None), (32, texts[1].upper(), "xx", None)]
    return spark.createDataFrame(rows, SCHEMA)


def _groups(rows, k, low, high):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    label = [key for key, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and high * len(a & b) >= low * len(a | b) and label[i] > label[j]:
                    label[i], changed = label[j], True
    return sorted((key, len(s), g) for (key, _), s, g in zip(rows, sets, label))


@pytest.mark.parametrize("k, low", [(3, 90), (5, 80), (2, 60)])
def test_near_duplicate_groups_equal_brute_force(spark, odd_docs, k, low):
    base = _random_texts(3, seed=5, words=6)  # few words, so all shingles are frequent
    near = [(100 + i, " ".join(w if (i * 7 + p) % 29 else "new" for p, w in enumerate(base[i % 3].split())), "xx", None) for i in range(24)]
    docs = odd_docs.union(spark.createDataFrame(near, SCHEMA))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates.near_duplicate_groups(docs, k=k, threshold=(low, 100))
    assert sorted(map(tuple, got.collect())) == _groups(rows, k, low, 100)


def test_frequent_shingles_are_indexed_in_pairs():
    hashes = np.arange(1, 21, dtype=np.uint64)
    assert len(near_duplicates._prefix(np.arange(20), hashes, (80, 100), 100.0)) == 5
    assert len(near_duplicates._prefix(np.full(20, 500), hashes, (80, 100), 100.0)) == 15  # pairs of six


def test_recurring_lines_stay_in_one_document(spark):
    own = _random_texts(6, seed=3)
    banner = "please read the terms of use for build 17 before you go on"
    rows = [(i, f"{t}\n{banner.replace('17', str(i))}", "xx", None) for i, t in enumerate(own)]
    rows += [(50, own[0], "xx", None), (60, None, None, None), (61, "", None, None)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == own[i] and got[i].n_dropped == 1 for i in range(1, 6))
    assert got[50].text == own[0] and got[60].text is None and got[61].text == ""


def _without_lines(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.drop_recurring_lines(docs, **options).orderBy("doc_id").collect()]


def test_copies_lose_boilerplate_and_stay_copies(spark):
    own = _random_texts(3, seed=11)
    body = "\n".join(" ".join(own[1].split()[i : i + 9]) for i in range(0, 27, 9)) + "\n" + own[2]
    banner = "please read the terms of use before you go on"
    assert _without_lines(spark, [f"{own[0]}\n{banner}", f"{body}\n{banner}", f"{body}\n{banner}"]) == [f"{own[0]}\n{banner}", body, body]


def test_short_lines_go_if_more_frequent_than_chance(spark):
    own = _random_texts(30, seed=12, words=40)
    common = " ".join(own[0].split()[:2])  # two of forty words meet by chance
    texts = [f"{t}\n{common}" if i < 12 else t for i, t in enumerate(own)]
    notice = "\nall rights reserved"
    assert _without_lines(spark, [t + notice for t in texts]) == [texts[0] + notice, *texts[1:]]


def test_rows_of_numbers_recur_only_if_equal(spark):
    own, rng = _random_texts(4, seed=13), random.Random(13)
    rows = [" ".join(str(rng.randint(100, 999)) for _ in range(9)) for _ in range(3)]
    texts = [f"{t}\n{row}" for t, row in zip(own, [*rows, rows[0]])]
    assert _without_lines(spark, texts) == texts[:3] + own[3:]


def test_lines_with_one_variable_part_recur(spark):
    own, rng = _random_texts(40, seed=14), random.Random(14)
    word = lambda: "".join(rng.choices("klmnop", k=8))
    tails = [[word() for _ in range(8)] for _ in range(20)]
    lines = [" ".join(["a", "line", "begins", "here", *t]) for t in tails]
    lines += [" ".join(["a", "line", "begins", "here", *t[:i % 8], word(), *t[i % 8 + 1 :]]) for i, t in enumerate(tails)]
    texts = [f"{t}\n{line}" for t, line in zip(own, lines)]
    assert _without_lines(spark, texts) == texts[:20] + own[20:]


def _plain_templates(line):
    """What lines of one template have in common, in plain Python."""
    parts = line.lower().split()
    masked = ["#" if any(c in "0123456789" for c in w) else w for w in parts]
    n, out = len(parts), {tuple(parts)}
    for i in range(3):
        a, b = 4 + i * (n - 4) // 3, 4 + (i + 1) * (n - 4) // 3
        fixed = masked[:a] + masked[b:]
        if n >= 8 and sum(w != "#" for w in fixed) >= 2 / 3 * n:
            out.add((n, i, *fixed))
    return out


def test_recurring_lines_equal_a_plain_search(spark):
    own, rng = _random_texts(60, seed=21, words=200), random.Random(21)
    # few different beginnings, words and lengths, so that leaves are crowded and lines nearly agree
    line = lambda: " ".join([rng.choice("ab"), "x", "y", "z", *rng.choices(["p", "q", "7", "88", "R"], [9, 1, 1, 1, 1], k=rng.choice([4, 5, 9, 14]))])
    texts = ["\n".join([t, *[line() for _ in range(rng.randint(1, 5))]]) for t in own]
    seen, want = {}, []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        want.append("\n".join(x for x in lines if all(seen.get(t, i) == i for t in _plain_templates(x))))
        for x in lines:
            for t in _plain_templates(x):
                seen.setdefault(t, i)
    assert sum(map(len, want)) < sum(map(len, texts)) - 500
    assert _without_lines(spark, texts) == want


def test_benchmark_items_are_found_by_containment(spark):
    item = "One small step, for a man; one giant leap for all of mankind today"
    texts = [f"before {item.upper()} after", item.replace("today", "now"), "one small step for a man", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_item, r.n_found) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(0, 7): (10, 10), (1, 7): (10, 9)}


def test_pieces_equal_the_library(spark, odd_docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    parts = [*"abt .,\n\té梦▁😀", "the", "ing", "  ", "    ", " print", "</s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)]
    docs = odd_docs.union(spark.createDataFrame([(200 + i, t, None, None) for i, t in enumerate(texts)], SCHEMA))
    for r in piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, path), path).collect():
        ids = library.encode(r.text or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    two_passes = piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, path), path)
    one_pass = piece_tokens.round_trip_pieces(docs, path)
    assert one_pass.columns == two_passes.columns and one_pass.exceptAll(two_passes).isEmpty() and two_passes.exceptAll(one_pass).isEmpty()
    assert piece_tokens.round_trip_pieces(docs.limit(0), path).count() == 0


def test_long_runs_after_two_spaces_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = piece_tokens.PieceCodec(f.read())
    for text in ("  " + "".join(random.Random(18).choices("abcdeinorst", k=100_000)), " " * 100_000 + "end"):
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode(text)


def test_signs_and_marks_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = piece_tokens.PieceCodec(f.read())
    rng = random.Random(19)
    parts = [*"²³¹½¼①Ⅷªº٣ ab\u00e9m_", *string.punctuation, "20 m². The", "m²)", " x"]
    for text in ["20 m². The", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(40_000))]:
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode(text), text


def test_packed_ids_come_back():
    rng = random.Random(2)
    for _ in range(200):
        ids = np.array([rng.getrandbits(rng.choice([0, 1, 5, 16, 33, 60, 61, 64])) for _ in range(rng.randint(0, 200))], np.uint64)
        assert (token_files.unpack(token_files.pack(ids), len(ids)) == ids).all()


def test_token_files_keep_order_and_ids(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(odd_docs, path, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    for r, want in zip(got, sorted(odd_docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = library.encode(want.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, np.uint32).tolist()) == (want.doc_id, start, ids)
        start += len(ids)


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(6)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two", None) for i in range(40)]
    rows += [(90, None, "one", None), (91, "123 !?", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    languages = language_id.fit_language_vectors(docs.where("doc_id < 20"))
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, languages).collect()}
    assert all(got[i] == ("one" if i % 2 else "two") for i in range(40)) and got[90] == got[91] == "und"
    assert language_id.predict_language(docs, {}).where("lang_pred != 'und'").isEmpty()


def test_texts_unlike_any_language_go_and_unlabelled_corpora_stay(spark):
    rng = random.Random(16)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two", None) for i in range(40)]
    rows += [(50, make("abcde"), None, None), (51, make("klmnop"), None, None), (52, "123 !?", None, None), (53, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = lambda df: sorted(r.doc_id for r in corpus_pipeline.keep_language(spark, df, "").collect())
    assert kept(docs) == [*range(40), 50]
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [*range(40), 50, 51]
    clashing = docs.withColumn("score", F.lit("mine")).withColumn("lang_pred", F.lit("x")).withColumn("floor", F.lit(9))
    assert {(r.score, r.lang_pred, r.floor) for r in corpus_pipeline.keep_language(spark, clashing, "").collect()} == {("mine", "x", 9)}


def test_quality_separates_labelled_classes(spark):
    good = [(i, t, 1) for i, t in enumerate(_random_texts(150, seed=8))]
    bad = [(200 + i, t.replace(" ", "%% "), 0) for i, t in enumerate(_random_texts(150, seed=9))]
    rows = spark.createDataFrame(good + bad + [(900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.where("doc_id % 3 != 1"))
    scored = quality.score_quality(rows, model).where("doc_id % 3 = 1 AND quality IS NOT NULL AND text IS NOT NULL").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    assert quality.fit_quality(rows.where("quality = 1")) is None


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-5, 6, (300, 12))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 2, "vec_id long, vector array<long>")
    got = sorted(map(tuple, vector_search.top_inner_products(rows, rows.where("vec_id % 20 = 0"), k=7).collect()))
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:7]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert got == want


def test_segment_bounds_hold():
    x, y = np.random.default_rng(1).normal(size=(2, 50, 30))
    for segments in (1, 4, 16):
        bound = vector_search.segment_statistics(x, segments) @ vector_search.segment_statistics(y, segments).T
        assert (bound >= x @ y.T - 1e-9).all()


def test_forward_recursion_sums_over_all_state_paths():
    from itertools import product

    rng = np.random.default_rng(5)
    part = lambda *shape: (lambda a: a / a.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.MarkovModel(part(3), part(3, 3), part(3, 4).T)
    symbols = np.array([0, 3, 1, 1, 2])
    total = 0.0
    for path in product(range(3), repeat=5):
        p = model.start[path[0]] * model.emits[symbols[0], path[0]]
        for t in range(1, 5):
            p *= model.moves[path[t - 1], path[t]] * model.emits[symbols[t], path[t]]
        total += p
    got, _ = hidden_markov._forward(model, symbols, np.array([0]), np.array([5]))
    assert np.isclose(got[0], np.log(total))


def test_expected_counts_of_long_texts_have_one_start_and_all_moves():
    rng = np.random.default_rng(17)
    part = lambda *shape: (lambda a: a / a.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.MarkovModel(part(3), part(3, 3), part(3, 4).T)
    symbols, offsets = rng.integers(0, 4, 1004), np.array([0, 3, 1003, 1004])
    starts, moves, emits = hidden_markov.expected_counts(model, symbols, offsets)
    assert np.allclose([starts.sum(), moves.sum()], [3, 1001]) and np.allclose(emits.sum(axis=1), np.bincount(symbols))


def test_word_model_scores_odd_rows(spark, odd_docs):
    got = hidden_markov.score_texts(odd_docs, odd_docs.where("doc_id < 10")).collect()
    assert len(got) == odd_docs.count() and all(np.isfinite([r.score, r.base_score]).all() for r in got)
    assert {r.n_tokens for r in got if not (r.text or "").strip()} == {1}


def test_visible_text_layout():
    page = "<title>no</title><ul><li>a<li>b</ul><p>one<p hidden>no<p>two<br>three<table><tr><th>h<th>long<tr><td>1&lt;<td>2</table><script>x<b</script>"
    assert html_text.visible_text(page) == "- a\n- b\n\none\n\ntwo\nthree\n\nh  | long\n1< | 2"
    assert [html_text.visible_text(p) for p in (None, "", "a<b", "</p>x", "<div style='display: none'>x")] == ["", "", "a", "x", ""]


def test_an_open_head_ends_where_the_body_begins():
    pages = ["<html><head><title>t</title><body><p>text", "<head><meta charset=x><p>text", "<head><style>x</style> text", "<head><noscript><p>no</noscript></head>text"]
    assert [html_text.visible_text(p) for p in pages] == ["text"] * 4


def test_formulas_drawings_and_choices_show_their_text():
    assert html_text.visible_text("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>.") == "so x=1."
    drawing = "<svg><title/><defs><text>no</text></defs><desc>no</desc>no<text>Jan</text><text>F<tspan>eb</tspan></text></svg>end"
    assert html_text.visible_text(drawing) == "Jan\nFeb\nend"
    assert html_text.visible_text("in <select><option>red<option selected>blue</select> ink") == "in blue ink"
    assert html_text.visible_text("<select><option disabled>no<optgroup label=no><option>red<option>blue</select>") == "red"
    assert html_text.visible_text("<select multiple><optgroup label=ink><option>red<option>blue</select>") == "ink\nred\nblue"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert line_templates.drop_recurring_lines(none).isEmpty()
    assert hidden_markov.score_texts(none, none).isEmpty()
    assert language_id.fit_language_vectors(none) == {}
    assert quality.fit_quality(none.selectExpr("doc_id", "text", "1 AS quality")) is None
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_inner_products(vectors, vectors, k=3).isEmpty()


def test_labelled_sample_takes_each_labelled_document_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(1000)] + [(None, "no key")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 1200, 2)] + [(0, 1), (4, None), (7, None), (None, 1)], "doc_id long, quality int")
    whole = quality.labelled_sample(docs, labels).collect()
    assert sorted(r.doc_id for r in whole) == list(range(0, 1000, 2)) and {r.doc_id for r in whole if r.quality} == {0}
    assert 50 < quality.labelled_sample(docs, labels, rows=100).count() < 150
