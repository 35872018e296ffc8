"""Text operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest

from claimwise.llm import fuzzy_lines, groups, language, mixing, order_minhash, pieces, sentence_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, line string"


def documents(spark, texts, langs=None, sources=None):
    """Rows with two extra columns whose names the operators use themselves."""
    rows = [(i, t, langs and langs[i], sources and sources[i], None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, vocabulary=3000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


def test_components_match_plain_union_find(spark):
    r = random.Random(3)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    edges += [(500, i) for i in range(501, 600)] + [(7, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = {x.id: x.component for x in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: root(x) for a, b in edges if a != b for x in (a, b)}
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("keys", [1, 8])
def test_links_reach_every_member_of_unlike_groups(spark, keys):
    # One bucket holds 40 groups of three, another one a single item; ids link if their hundreds agree.
    ids = [100 * g + k for g in range(40) for k in range(3)]
    rows = [(i, [1] + [1000 * k + i for k in range(1, keys)]) for i in ids] + [(7777, [2] * keys)]
    items = spark.createDataFrame(rows, "id long, keys array<long>")
    found = groups.linked_components(items, lambda ids: ids.select("id", (ids.id / 100).cast("long").alias("content")),
                                     lambda x, y: x == y)
    assert {x.id: x.component for x in found.collect()} == {i: i - i % 100 for i in ids}


def test_near_duplicates(spark):
    base = prose(1, 400).split()
    edited = base[:100] + ["new"] + base[101:300] + base[302:]
    far = base[:200] + prose(2, 200).split()
    texts = [" ".join(base), " ".join(edited), " ".join(far), " ".join(base).upper() + "\n", None, "", "   ", "one two",
             "one two", prose(5, 20_000), "same " * 500, "same " * 499]
    found = {r.doc_id: (r.group_id, r.kept) for r in order_minhash.near_duplicates(documents(spark, texts)).collect()}
    assert {d: g for d, (g, _) in found.items()} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10,
                                                     11: 10}
    assert all(kept == (d == g) for d, (g, kept) in found.items())
    twice = documents(spark, texts[:2])
    assert order_minhash.near_duplicates(twice.union(twice)).count() == 4
    assert order_minhash.near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_of_short_texts(spark):
    # From 8 words on, one more word at the end leaves a similarity of 0.8 or more.
    texts = [prose(1000 + i, 8 + i % 23) for i in range(230)]
    both = [x for i, t in enumerate(texts) for x in (t, f"{t} more{i}")]
    found = {r.doc_id: r.group_id for r in order_minhash.near_duplicates(documents(spark, both)).collect()}
    assert found == {i: i - i % 2 for i in range(len(both))}


def characters(seed, number, first=0x4E00):
    r = random.Random(seed)
    return "".join(chr(first + r.randrange(40)) for _ in range(number))


@pytest.mark.parametrize("first", [0x4E00, 0x3041, 0x0E01])
def test_near_duplicates_in_scripts_without_blanks(spark, first):
    # Made-up text of random characters.
    text = characters(1, 200, first)
    texts = [text, f"{text[:90]}{text[91:]}", characters(2, 200, first)]
    found = {r.doc_id: r.group_id for r in order_minhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2}


@pytest.mark.parametrize("first, stop", [(0x4E00, "。"), (0x3041, "！」"), (0x0E01, " ")])
def test_repeated_passages_in_scripts_without_blanks(spark, first, stop):
    # Made-up text of random characters.
    passage = "".join(characters(i, 18, first) + stop for i in range(3))
    texts = [characters(5 + 2 * i, 15, first) + stop + passage + characters(6 + 2 * i, 15, first) for i in range(2)]
    found = sentence_spans.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.removed_words, r.text) for r in found] == [(1, 54, texts[1].replace(passage, ""))]


def test_aligned_similarity_is_the_share_of_runs_in_order():
    words = prose(1, 100).split()
    same, swapped = " ".join(words), " ".join(words[50:] + words[:50])
    assert order_minhash.aligned_similarity(same, same) == 1
    # 96 runs each; both halves keep 46, but only one half is in order.
    assert order_minhash.aligned_similarity(same, swapped, 0.2) == pytest.approx(46 / (96 + 96 - 46))


def shingle_set(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def test_repeated_lines_match_all_pairs(spark):
    r = random.Random(4)
    lines = [prose(i, r.randrange(1, 40), 60) for i in range(60)]
    lines += [" ".join(x.split()[:-1] + ["end"]) for x in lines[:30]] + lines[:10]
    r.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)] + [None, "", "\n \n", "  " + lines[0] + "\r\n\n"]
    places = [(d, n, x.strip()) for d, t in enumerate(texts) if t for n, x in enumerate(t.split("\n")) if x.strip()]
    parent = list(range(len(places)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    sets = [shingle_set(x) for *_, x in places]
    for i in range(len(places)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    want = {places[i][:2]: places[root(i)][:2] for i in range(len(places)) if root(i) != i}
    docs = documents(spark, texts)
    gone = fuzzy_lines.repeated_lines(docs)
    assert {(x.doc_id, x.line_no): (x.kept_doc_id, x.kept_line_no) for x in gone.collect()} == want
    left = {x.doc_id: x.text for x in fuzzy_lines.without_lines(docs, gone).collect()}
    assert left == {d: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in want)
                    for d, t in enumerate(texts)}
    assert fuzzy_lines.repeated_lines(documents(spark, [])).count() == 0


def test_many_lines_leave_a_long_document(spark):
    # Splitting the text again for each line that stays would take minutes.
    docs = documents(spark, ["\n".join(f" line {i}" for i in range(60_000))])
    dropped = spark.range(0, 60_000, 2).selectExpr("0L as doc_id", "cast(id as int) as line_no")
    left = fuzzy_lines.without_lines(docs, dropped).first().text
    assert left == "\n".join(f" line {i}" for i in range(1, 60_000, 2))


def test_white_space_around_lines_does_not_count(spark):
    texts = ["a made-up line", *(x for c in " \t\r\f\v" for x in (f"{c}a made-up line", f"a made-up line{c}")), " \t\r\f\v"]
    gone = fuzzy_lines.repeated_lines(documents(spark, texts)).collect()
    assert sorted((x.doc_id, x.kept_doc_id) for x in gone) == [(i, 0) for i in range(1, 11)]


def test_lines_are_compared_by_all_runs_of_five_characters():
    lines = ["ab cdef", "ab cdefg", "人口 x", "人口🙂人口人口", "人口🙂人口人口人口", "abcde", "x", "x" * 9, prose(1, 30), prose(1, 28)]
    sets = [{x[i:i + 5] for i in range(max(1, len(x) - 4))} for x in lines]
    assert [len(fuzzy_lines.line_shingles(x)) for x in lines] == [len(s) for s in sets]
    for x, a in zip(lines, sets):
        assert [fuzzy_lines.line_similarity(x, y) for y in lines] == [len(a & b) / len(a | b) for b in sets]
    # A line's sketch doesn't depend on the lines around it.
    alone = np.concatenate([fuzzy_lines.line_sketches([x]) for x in lines], axis=1)
    assert (fuzzy_lines.line_sketches(lines) == alone).all()


def test_sketches_need_few_arrays_beside_their_lines():
    # Every further array of a batch is another walk through memory for each line.
    lines = [prose(i, 40) for i in range(300)]
    fuzzy_lines.line_sketches(lines)
    tracemalloc.start()
    try:
        fuzzy_lines.line_sketches(lines)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 45 * sum(map(len, lines))


def test_near_equal_lines_share_a_band_and_most_packed_bits():
    # 2,000 pairs of made-up lines just above the least similarity.
    r, pairs = random.Random(5), []
    while len(pairs) < 2000:
        x = prose(r.random(), 20)
        at = [r.randrange(len(x)) for _ in range(3)]
        y = "".join("#" if i in at else c for i, c in enumerate(x))
        if 0.8 <= fuzzy_lines.line_similarity(x, y) < 0.84:
            pairs.append((x, y))
    a, b = (fuzzy_lines.line_sketches(side) for side in zip(*pairs))
    n = fuzzy_lines.BANDS
    apart = [sum((d | d >> 1 & 0x7FFFFFFFFFFFFFFF).__and__(0x5555555555555555).bit_count() for d in pair)
             for pair in (a[n:] ^ b[n:]).T.tolist()]
    found = (a[:n] == b[:n]).any(axis=0) & (np.array(apart) <= fuzzy_lines.MOST_APART)
    assert found.mean() > 0.985


def test_lines_of_one_long_word_are_compared_whole(spark):
    # Made-up addresses: all start alike, only the last is nearly the one before it.
    pages = ["kittens-and-their-first-winter", "prices/2019/steel", "q?id=77120934"]
    last = "https://www.example.org/" + "-".join(prose(8, 30).split())
    texts = [f"https://www.example.org/{p}" for p in pages] + [last, last + "#2"]
    gone = fuzzy_lines.repeated_lines(documents(spark, texts)).collect()
    assert [(x.doc_id, x.kept_doc_id) for x in gone] == [(4, 3)]


def test_repeated_passages(spark):
    passage = ". ".join(prose(50 + i, 20) for i in range(3)) + "."
    short = "A line that many share. It is short."
    texts = [f"{prose(1, 30)}.\n{passage}\n{short}", f"{short}\n{passage.upper()}\n{prose(2, 30)}.", f"{prose(3, 60)}.\n{short}",
             None, "", passage, f"{prose(4, 25)}.\n{passage}\n{prose(5, 25)}.\n{passage}"]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in sentence_spans.repeated_passages(docs).collect()}
    assert sorted(found) == [1, 5, 6]
    assert all(r.first_doc_ids == [0] for r in found.values())
    assert [found[i].removed_words for i in (1, 5, 6)] == [60, 60, 120]
    assert found[5].text.strip() == "" and short in found[1].text and "W2" not in found[1].text.replace(short, "")
    left = {r.doc_id: r.text for r in sentence_spans.without_passages(docs).collect()}
    assert left[0] == texts[0] and left[3] is None and left[2] == texts[2]
    inside = sentence_spans.repeated_passages(documents(spark, [f"{passage}\n{prose(9, 30)}.\n{passage}"])).first()
    assert inside.removed_words == 60 and inside.first_doc_ids == [0]
    assert sentence_spans.repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("sizes", [(18, 15, 6, 13), (18, 15, 13, 6), (30, 15, 3, 3), (5, 5, 45), (45, 4, 4), (12, 12, 12, 12, 12)])
def test_a_repeated_passage_goes_to_its_last_sentence(spark, sizes):
    passage = " ".join(prose(70 + i, n) + "." for i, n in enumerate(sizes))
    texts = [f"{prose(1, 9)}.\n{passage}\n{prose(2, 30)}.", f"{prose(3, 30)}.\n{passage}\n{prose(4, 9)}."]
    found = sentence_spans.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.removed_words) for r in found] == [(1, sum(sizes))]
    assert found[0].text.split() == f"{prose(3, 30)}. {prose(4, 9)}.".split()


def test_a_passage_cut_out_of_the_middle_of_sentences_is_found(spark):
    # Of the 55 shared words, 25 stand in whole sentences; the other passage shares 40 words only and stays.
    whole = f"{prose(40, 12)}. {prose(41, 13)}."
    passage = f"{prose(42, 15)}. {whole} {prose(43, 15)}"
    short = f"{prose(44, 7)}. {prose(45, 12)}. {prose(46, 13)}. {prose(47, 8)}"
    around = [(prose(50 + k, 9), prose(60 + k, 9)) for k in range(4)]
    texts = [f"{a} {p} {b}." for p, (a, b) in zip([passage, passage, short, short], around)]
    found = sentence_spans.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.first_doc_ids, r.removed_words) for r in found] == [(1, [0], 25)]
    assert found[0].text.split() == texts[1].replace(whole, "").split()


def test_sentences_join_to_the_text():
    assert sentence_spans.sentences("กข  กข ก") == ["กข  ", "กข ", "ก"]
    for text in ["One. Two!  Three\nfour?\n\n", "", "no end", "a.b c... d”. e", "\n", "x.\n", "人。口！」人", "กข  กข ก"]:
        assert "".join(sentence_spans.sentences(text)) == text


def test_language_of_held_out_documents(spark):
    # Made-up languages: words drawn from different syllables.
    sounds = {"xa": ["the", "ing", "tion", "wh"], "xb": ["eau", "oux", "que", "le"], "xc": ["sch", "ung", "ß", "ein"]}
    r = random.Random(1)
    texts, langs = [], []
    for i in range(400):
        lang = r.choice(sorted(sounds))
        words = ["".join(r.choices(sounds[lang], k=r.randrange(1, 4))) for _ in range(r.choice([3, 30, 300]))]
        texts.append(" ".join(words)), langs.append(lang)
    texts += [None, "", "12 34 !?", "İ" * 50 + " the"]
    langs += ["xa", "xb", None, None]
    docs = documents(spark, texts, langs)
    model = language.train(docs.filter(~language.held_out()))
    rows = language.identify(docs.withColumn("score", docs.doc_id), model).collect()
    right = [r.lang_pred == r.lang for r in rows if r.doc_id < 400]
    assert np.mean(right) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    assert [r.lang_pred for r in rows if 400 <= r.doc_id < 403] == ["und"] * 3
    assert language.train(documents(spark, [None, "x"], ["xa", None])).languages == ["und"]


def test_mix_comes_near_its_targets(spark):
    r = random.Random(2)
    sources = [r.choice(["a", "b", "c", "small", None]) if i % 3 else "big" for i in range(600)] + [None, "none", "a"]
    texts = [prose(i, 3 if s == "small" else r.choice([1, 50, 900])) for i, s in enumerate(sources)]
    texts[-3:] = [None, "", "  x\x0by"]
    docs = documents(spark, texts, None, sources)
    sizes, taken = mixing.mixed_pieces(docs)
    size = {x.doc_id: x for x in sizes.collect()}
    assert size[600].size == 0 and size[602].size == 3
    used = {}
    for p in taken.collect():
        assert 0 <= p.first_word and p.first_word + p.words <= size[p.doc_id].size
        used[p.doc_id] = used.get(p.doc_id, 0) + p.words
    assert all(n <= 3 * size[d].size for d, n in used.items())
    total = sum(x.size for x in size.values())
    assert sum({x.source: x.target for x in size.values()}.values()) == pytest.approx(total)
    for s in {x.source for x in size.values()}:
        own = [x for x in size.values() if x.source == s]
        assert sum(used.get(x.doc_id, 0) for x in own) == pytest.approx(own[0].target, rel=0.02, abs=4)
    rows = mixing.mixed_documents(docs, taken)
    assert rows.columns == docs.columns
    words = {}
    for x in rows.collect():
        words[x.doc_id] = words.get(x.doc_id, 0) + len([w for w in x.text.split() if w]) + (x.doc_id == 602)
    assert sum(words.values()) == pytest.approx(sum(used.values()), abs=3)
    assert sorted(map(tuple, taken.collect())) == sorted(map(tuple, mixing.mixed_pieces(docs)[1].collect()))
    assert mixing.mixed_pieces(documents(spark, []))[1].count() == 0


def test_targets_stop_at_three_times_the_source():
    found = mixing.targets({"a": 10, "b": 100, None: 100})
    # Weights 1, 2, 3: a gives 30 at most, the other 180 are shared 2 to 3.
    assert found == {"a": 30.0, "b": pytest.approx(72), None: pytest.approx(108)}


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_of_the_model(spark, model_file):
    import sentencepiece

    r = random.Random(5)
    texts = ["".join(r.choices("abcdeéß ,.人▁ \n🙂", k=r.randrange(60))) for _ in range(300)]
    texts += ["", " ", " " * 45, "the  quick   brown fox", "x" * 3000, "\x00", "ﬁ Ⅳ", prose(1, 5000)]
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = {r.doc_id: r for r in pieces.tokenize(documents(spark, texts + [None]), model_file).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == model.encode(text), text
        assert rows[i].n_tokens == len(rows[i].token_ids) and rows[i].round_trip == ("▁" not in text)
    assert rows[len(texts)][1:] == (None, None, None)
    assert pieces.tokenize(documents(spark, []), model_file).count() == 0


def test_near_texts_are_never_ruled_out_by_their_odd_bits():
    r = np.random.default_rng(5)
    for n in (1, 5, 40, 700, 9000):
        a = r.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[n // 10:], r.integers(0, 2**63, n // 10).astype(np.uint64)])
        x, y = order_minhash.odd_sketches(np.concatenate([a, b]), np.array([len(a), len(b)]))
        differ = sum(int(v).bit_count() for v in (x ^ y).view(np.uint64))
        assert differ <= len(np.setxor1d(a, b)) <= (len(a) + len(b)) / 9 + 1e-6


def test_small_sources_meet_their_targets_in_a_mix_of_large_blocks(spark, monkeypatch):
    # With few slots a block has about 1,000 words, as in a corpus of 67 million.
    monkeypatch.setattr(mixing, "LEAST_SLOTS", 64)
    texts = [prose(i, 700) for i in range(100)] + [prose(200 + i, 100) for i in range(5)] + [prose(300, 3), None, ""]
    sources = ["a"] * 100 + ["b"] * 5 + ["c", "d", None]
    sizes, pieces = mixing.mixed_pieces(documents(spark, texts, sources=sources))
    taken = {r.doc_id: r.words for r in pieces.groupBy("doc_id").agg({"words": "sum"}).toDF("doc_id", "words").collect()}
    given, want = {}, {}
    for r in sizes.collect():
        assert taken.get(r.doc_id, 0) <= 3 * r.size
        given[r.source], want[r.source] = given.get(r.source, 0) + taken.get(r.doc_id, 0), r.target
    assert want["b"] == 1500 and want["c"] == 9
    assert all(abs(given[s] - want[s]) <= 1 for s in want)
    assert pieces.select("slot").distinct().count() == pieces.agg({"slot": "max"}).first()[0] + 1
