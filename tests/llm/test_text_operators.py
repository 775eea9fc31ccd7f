"""Corpus operators on small made-up texts, against brute force and round trips."""

from __future__ import annotations

import math
import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from erpflow.llm import chat_format, decontamination, language_id, line_frequency, lm_scoring, metric_search, near_duplicates, pieces, toxicity, url_filter
from erpflow.llm.words import blocks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
ENGLISH = "the river runs past the old mill and under the stone bridge where children watch the slow brown water every summer evening"
GERMAN = "der fluss fliesst an der alten muehle vorbei und unter der steinernen bruecke wo die kinder jeden abend das wasser sehen"


def documents(spark, texts):
    rows = [(i, t, "de" if t and "fluss" in t else "en", f"site{i % 2}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_words_follow_the_definition():
    texts = ["a  B\tc\n", "", None, "ÀB c", " x"]
    got = [[b.word(w) for w in range(b.bounds[i], b.bounds[i + 1])] for b in blocks(pa.array(texts)) for i in range(len(b))]
    assert got == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    one = next(blocks(pa.array(["Word word wörd WORD"]))).hash
    assert one[0] == one[1] == one[3] != one[2]


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 150)) for _ in range(6)]
    texts = [edited(b, *rng.integers(0, 150, k)) for b in base for k in (0, 0, 1, 1, 2, 3, 5)] + [None, "", " ", "one two", "One TWO", "one two three"]
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_chains_of_edited_copies_stay_together(spark):
    rng = np.random.default_rng(5)
    text = " ".join(f"w{x}" for x in rng.integers(0, 5000, 400))
    # Made-up copies, many of them linked only through others.
    texts = [edited(text, *rng.integers(0, 400, 5)) for _ in range(250)]
    sets = [{tuple(w[i : i + 5]) for i in range(396)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_parity_marks_never_exceed_the_differences():
    rng = np.random.default_rng(8)
    for common, own in ((0, 1), (50, 3), (400, 90), (3000, 2000)):
        hashes = rng.integers(0, 2**64, common + 2 * own, dtype=np.uint64)
        a, b = hashes[: common + own], np.delete(hashes, slice(common, common + own))
        differing = near_duplicates.parity_mark(a) ^ near_duplicates.parity_mark(b)
        bits = int(np.unpackbits(differing.view(np.uint8)).sum())
        assert bits <= 2 * own and (bits - 2 * own) % 2 == 0
        assert own > 90 or bits > own


def test_unlinked_copies_make_pairs_in_proportion(spark, monkeypatch):
    made = []
    candidates = near_duplicates.candidate_pairs
    monkeypatch.setattr(near_duplicates, "candidate_pairs", lambda *given: made.append(candidates(*given)) or made[-1])
    rng = np.random.default_rng(6)
    text = " ".join(f"w{x}" for x in rng.integers(0, 5000, 300))
    # Made-up copies: close to the text, but each pair just too different to be linked.
    texts = [edited(text, *rng.choice(300, 7, replace=False)) for _ in range(300)]
    counts = []
    for n in (150, 300):
        made.clear()
        rows = near_duplicates.near_duplicate_groups(documents(spark, texts[:n]), percent=85).collect()
        assert sum(r.kept for r in rows) > 0.9 * n
        counts.append(sum(pairs.count() for pairs in made))
    assert counts[1] < 3 * counts[0] and counts[1] < 300 * 32


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(7)
    base = " ".join(f"w{x}" for x in rng.integers(0, 5000, 2000))
    docs = documents(spark, [base, edited(base, 900), "apart from the other two texts"])
    once = near_duplicates.near_duplicate_groups(docs).collect()
    often = near_duplicates.near_duplicate_groups(docs.union(docs).union(docs)).collect()
    assert sorted(often) == sorted(once * 3)
    assert [r.component_id for r in sorted(once)] == [0, 0, 2]


def test_boilerplate_lines_go_and_pages_stay(spark):
    texts = [f"menu\nown line {i}\n\n menu " for i in range(20)] + ["copied page\nwith two lines"] * 20 + [None, ""]
    out = {r.doc_id: r for r in line_frequency.drop_boilerplate_lines(documents(spark, texts)).collect()}
    assert len(out) == len(texts) and out[3].text == "own line 3\n" and out[3].dropped_lines == 2
    assert out[25].text == texts[25] and out[40].text is None and out[41].text == ""


def test_long_lines_are_boilerplate_at_a_lower_share(spark):
    passage = " ".join([ENGLISH] * 3)
    texts = [f"own line {i}" + (f"\n{passage}\nshort line" if i < 12 else "") for i in range(400)]
    out = {r.doc_id: r.text for r in line_frequency.drop_boilerplate_lines(documents(spark, texts)).collect()}
    assert out == {i: t.replace(f"{passage}\n", "") for i, t in enumerate(texts)}


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.permutation(t.split())) for t in (ENGLISH, GERMAN) for _ in range(30)]
    models = language_id.train_language_models(language_id.labelled_rows(documents(spark, texts)))
    asked = documents(spark, ["the children run under the bridge", "die kinder sehen die alte muehle", "123 !?", None, ""])
    found = {r.doc_id: r for r in language_id.identify_languages(asked, models).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert not found[3].accepted and 0 <= found[0].score <= 1
    assert {r.lang_pred for r in language_id.identify_languages(asked, None).collect()} == {"und"}


def test_character_models_are_distributions(spark):
    models = language_id.train_language_models(language_id.labelled_rows(documents(spark, [ENGLISH, GERMAN] * 8 + [ENGLISH[i:] for i in range(40)])))
    letters = sorted(set(ENGLISH + GERMAN))
    for context in ("the ", "xq", " wa"):
        total = np.zeros(len(models.languages))
        for letter in letters:
            symbols = np.array([32, *map(ord, context + letter)], dtype=np.uint32)
            total += 10.0 ** models.symbol_scores(symbols, np.array([0, len(symbols)]))[-1]
        assert (total <= 1.001).all() and (total > 0.8).all()


def test_pieces_give_back_the_text(spark):
    vocabulary = pieces.default_vocabulary()
    texts = [ENGLISH, "  two  spaces ", "tabs\tand\r\nlines\n\n", "U+2581 ▁ itself", "emoji 😀 and \u0001", "é" * 500, "", None, "x" * 1000, "a.b,c  "]
    encoded = pieces.encode_texts(documents(spark, texts), vocabulary, dictionary_units=20)
    decoded = {r.doc_id: r.decoded for r in pieces.decode_pieces(encoded, vocabulary).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_runs_without_spaces_are_solved_whole(spark):
    """The score of 200 Chinese characters against a plain search over all cuts."""
    vocabulary = pieces.default_vocabulary()
    text = "".join(np.random.default_rng(2).choice(list("中国人民大学生活动中心上海市中国家在不是有我他这年月日第一二三"), 200))
    (row,) = pieces.encode_texts(documents(spark, [text]), vocabulary, decoded=True).collect()
    assert row.decoded == text
    scores = {i: vocabulary.scores[p] for p, i in vocabulary.ids.items()}
    # A character without a piece of its own is written as three bytes.
    written = sum(scores.get(i, pieces.BYTES_SCORE / 3) for i in row.pieces)
    best = [0.0]
    for end in range(1, len(text) + 1):
        cuts = [best[s] + vocabulary.scores[text[s:end]] for s in range(max(0, end - vocabulary.longest), end) if text[s:end] in vocabulary.scores]
        best.append(max([*cuts, best[end - 1] + pieces.BYTES_SCORE if text[end - 1] not in vocabulary.scores else -math.inf]))
    assert written == pytest.approx(best[-1])


def test_relational_paths_are_the_best_ones(spark):
    vocabulary = pieces.default_vocabulary()
    units = [" the", " bridge", "...", "é▁x", " wörter", "\n"]
    for row in pieces.solve_units(spark.createDataFrame([(u,) for u in units], "unit string"), vocabulary).collect():
        path = pieces._with_bytes(row.unit, [(p.id, p.start) for p in row.path], vocabulary)
        assert path == pieces.best_path(row.unit, vocabulary, vocabulary.longest)
    word = "▁bridge"
    every = [[word[a:b] for a, b in zip((0, *cut), (*cut, len(word)))] for k in range(len(word)) for cut in combinations(range(1, len(word)), k)]
    best = max(sum(vocabulary.scores[p] for p in path) for path in every if all(p in vocabulary.ids for p in path))
    found = [vocabulary.contents[i].decode().replace(" ", "▁") for i in pieces.best_path(" bridge", vocabulary, vocabulary.longest)]
    assert math.isclose(sum(vocabulary.scores[p] for p in found), best)


def test_benchmark_items_are_found_whole_and_paraphrased(spark):
    rng = np.random.default_rng(2)
    items = [" ".join(f"term{x}" for x in rng.integers(0, 900, 30)) + "." for _ in range(8)]
    filler = lambda n: " ".join(f"fill{x}" for x in rng.integers(0, 900, n))
    texts = [f"{filler(100)} {items[2]} {filler(90)}", filler(300), f"{filler(7)} {edited(items[5], 3, 9, 15, 21, 26)}", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(99, None)], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 2), (2, 5)]
    assert decontamination.benchmark_leaks(documents(spark, texts), benchmark.where("item_id = 99")).count() == 0
    assert decontamination.common_subsequence(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 3, 2, 2])) == 3


def test_repeated_and_reordered_benchmark_items_are_found(spark):
    rng = np.random.default_rng(7)
    items = [" ".join(f"term{i}x{x}" for x in rng.permutation(30)) + "." for i in range(8)]
    items += [items[0], *(" ".join(f"same{x}" for x in rng.permutation(30)) + "." for _ in range(3))]
    texts = [" ".join(f"fill{x}" for x in rng.integers(0, 900, 80)) + f" {item} end" for item in (items[0], items[10])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (0, 8), (1, 10)]


def test_chats_read_back_as_written(spark):
    # Made-up turns that hold the markers of the format itself.
    turns = [(1, 0, "user", "a<|end|>b"), (1, 1, "assistant", "<\\|text|> <"), (1, 2, None, None), (2, 0, "assistant", "é\n"), (2, 0, "assistant", "é\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.parse_conversation(found[1].formatted) == [(r or "", t or "") for _, _, r, t in [turns[2], *turns[:2]]] or chat_format.parse_conversation(
        found[1].formatted
    ) == [(r or "", t or "") for _, _, r, t in turns[:3]]
    data = found[2].formatted.encode()
    assert [data[a:b].decode() for a, b in zip(found[2].loss_begin, found[2].loss_end)] == ["é\n", "é\n"]
    assert chat_format.format_conversations(rows.where("false")).count() == 0


def test_url_rules(spark):
    urls = ["http://a.net/x", "http://net", "https://WWW.Example.net/en/1?q", "http://example.com/de/", "http://example.com/den", "ftp://notexample.com/de/", None, "no url", "http://x.org/fr/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, blocked=url_filter.BLOCKED_SITES, allowed=url_filter.ALLOWED_SITES).collect()}
    none = (None, "allow")
    assert [found[i] for i in range(len(urls))] == [("net/", "block"), none, ("example.net/en/", "allow"), ("example.com/de/", "block"), none, none, none, none, ("org/fr/", "allow")]


def test_cascade_is_exact_on_its_universe():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 50_000, dtype=np.uint64))
    listed, others = keys[:700], keys[700:]
    first = url_filter.BloomFilter.of(listed, 0.01, 0)
    cascade = url_filter.Cascade([first]).extended(listed, others[first.has(others)])
    assert cascade.has(listed).all() and not cascade.has(others).any() and len(cascade.levels) > 1


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((700, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [math.nan] * 8), (902, [math.inf] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    found = metric_search.top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    assert {tuple(r) for r in found} == expected


def test_severity_is_learned(spark):
    # Made-up stand-ins for insults.
    bad = ["grumpf", "blarg", "snorf"]
    rng = np.random.default_rng(8)
    rows = [(i, " ".join([*rng.permutation(ENGLISH.split())[:12], *(f"{w}," for w in bad[: i % 4])]), int(i % 4 > 0)) for i in range(400)]
    model = toxicity.train_severity(spark.createDataFrame(rows, "id long, text string, toxic int"))
    found = {r.doc_id: r for r in toxicity.grade_severity(documents(spark, ["the old mill", "old grumpf mill", "grumpf blarg snorf", None]), model).collect()}
    assert [found[i].toxic for i in range(4)] == [False, True, True, False]
    assert found[2].expected_severity > found[1].expected_severity > found[0].expected_severity
    assert toxicity.train_severity(spark.createDataFrame(rows[:0], "id long, text string, toxic int")) is None


def test_attention_gradients():
    model = lm_scoring.AttentionModel(*[a.astype(np.float64) for a in lm_scoring.AttentionModel.new(7, 5).arrays()])
    windows = np.random.default_rng(0).integers(0, 7, (3, 32))
    windows[0, :16] = -1
    targets = np.random.default_rng(1).integers(-1, 7, (3, 16))
    loss, slopes = lm_scoring.gradients(model, windows, targets)
    for array, slope in zip(model.arrays(), slopes):
        at = np.unravel_index(np.argmax(abs(slope)), slope.shape)
        array[at] += 1e-6
        assert math.isclose((lm_scoring.gradients(model, windows, targets)[0] - loss) / 1e-6, slope[at], rel_tol=1e-3)
        array[at] -= 1e-6


def test_a_training_step_changes_all_parameters_at_once():
    model = lm_scoring.AttentionModel.new(7, 5)
    before = [a.copy() for a in model.arrays()]
    trainer = lm_scoring.Trainer(model, 0.01)
    assert all(np.shares_memory(a, trainer.values) for a in trainer.model.arrays())
    classes, bounds = np.arange(400) % 6, np.array([0, 100, 400])
    windows, positions = lm_scoring.make_windows(classes, bounds, 7)
    targets = np.where(positions >= 0, classes[positions], -1)
    loss = lm_scoring.gradients(trainer.model, windows, targets)[0]
    for _ in range(100):
        trainer.learn(classes, bounds)
    assert lm_scoring.gradients(trainer.model, windows, targets)[0] < loss / 4
    assert all((a == b).all() for a, b in zip(model.arrays(), before))


def test_text_scores(spark):
    subwords = lm_scoring.load_subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    train = [ENGLISH, ENGLISH[:60], None, "Old OLD mill"]
    rows = {r.doc_id: r for r in lm_scoring.score_texts(documents(spark, ["the unseen", None]), documents(spark, train), subwords).collect()}
    tokens = [w for t in train for w in [*(t or "").lower().split(), None]]
    base = lambda text: sum(math.log10((tokens.count(w) + 1) / (len(tokens) + len(set(tokens)) + 1)) for w in text)
    assert (rows[0].n_tokens, rows[0].n_known, rows[0].train_tokens) == (3, 2, len(tokens))
    assert math.isclose(rows[0].base_score, base(["the", "unseen", None])) and math.isclose(rows[1].base_score, base([None]))
    assert rows[0].score < rows[1].score < 0
    wordless = lm_scoring.score_texts(documents(spark, ["the unseen", None]), documents(spark, [None, " "]), subwords).collect()
    assert all(r.n_known == 1 and math.isfinite(r.score) for r in wordless)


def test_every_text_trains_the_model(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "LEAST_STEPS", 1, raising=False)
    subwords = lm_scoring.load_subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # Made-up texts of one word each, which no other text has.
    words = sorted(w.decode() for w in subwords.token_byte_values() if w.isalpha() and w.islower() and len(w) > 3)[:2500]
    texts = spark.createDataFrame([(w,) for w in words], "text string")
    counts = texts.mapInArrow(lm_scoring._word_counts, "word long, count long")
    model = lm_scoring.train_text_model(texts, counts, subwords)
    seen = np.zeros(len(model.event_log), dtype=bool)
    seen[lm_scoring.word_events(words, subwords)[0]] = True
    assert len(words) == 2500 and model.event_log[seen].min() > model.event_log[~seen].max()


def test_unseen_texts_are_likelier_than_under_single_words(spark):
    subwords = lm_scoring.load_subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    words, rng = ENGLISH.split(), np.random.default_rng(3)
    # Made-up texts in which every word is followed by one of two others.
    def walk(n, at=0):
        return " ".join(words[at := (2 * at + int(rng.integers(1, 3))) % len(words)] for _ in range(n))

    scored = lm_scoring.score_texts(documents(spark, [walk(60) + " unseen" for _ in range(20)]), documents(spark, [walk(60) for _ in range(100)]), subwords)
    assert scored.where("score <= base_score").count() == 0


@pytest.mark.parametrize("number", range(5))
def test_stages_take_empty_tables(spark, sf_dir, number):
    name, stage = corpus_pipeline.STAGES[number]
    docs = documents(spark, ["x"]).where("false").drop("component_id")
    out = stage(spark, docs, sf_dir)
    assert out.count() == 0
    assert number == 4 or out.columns == docs.columns


def test_labelled_sample_joins_known_labels_once(spark):
    docs = spark.createDataFrame([(1, "one", "x"), (2, None, "x"), (3, "three", "x"), (None, "none", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, 1), (3, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    assert [tuple(r) for r in toxicity.labelled_sample(docs, labels).collect()] == [(1, "one", 0)]
    assert toxicity.labelled_sample(docs, labels.where("false")).count() == 0
