"""Text operators against brute-force answers on small made-up rows, odd ones included."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripyard.llm import vector_search
from tripyard.llm.bpe import TOKENIZER_FILE, encode_and_decode, encoder, read_definition, tokenizer_path
from tripyard.llm.line_dedup import drop_repeated_lines, repeated_near_lines, within_edits
from tripyard.llm.ngram_join import FREQUENT, drop_near_copies, near_copy_groups
from tripyard.llm.packing import best_fit, evolve, packed_documents
from tripyard.llm.passage_dedup import cut_passages, drop_repeated_passages
from tripyard.llm.quality_rules import judged_documents
from tripyard.llm.sharding import interleaved_shards
from tripyard.llm.token_files import TOKENIZER_FILE as WORD_FILE
from tripyard.llm.token_files import WordEncoder, token_starts, write_token_files
from tripyard.llm.toxicity import toxicity_scores, train
from tripyard.llm.vector_search import Best, MTree, top_inner_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = ["", " ", "\n\n", "a", "a<|endoftext|> b", "  two  spaces\n\n x", "tab\there", "it's we'LL 12345 ½", "日本語 🎉 émigré", "\x1c x\x85y", "a\r\nb  \n c"]


def _prose(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain, copied, nearly copied, very long, empty and null ones, and a repeated row."""
    rng = random.Random(3)
    texts = ["\n".join(_prose(rng, 40) for _ in range(3)) for _ in range(30)]
    texts += texts[:4]
    texts += [t.replace(t.split()[20], "changed", 1) for t in texts[:6]]
    texts += [_prose(rng, 9000), None, *ODD_TEXTS]
    made = [(i, t, "en" if i % 3 else None, f"s{i % 4}", None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return [*made, made[2], (None, texts[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copy_groups_match_all_pairs(docs, rows, none):
    got = {r.doc_id: r for r in near_copy_groups(docs, size=4, percent=85).collect() if r.doc_id is not None}
    sets = {i: _shingles(t, 4) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_copy_groups(none).count() == 0


@pytest.mark.parametrize("frequent", [FREQUENT, 8])
def test_texts_made_of_common_phrases_link_like_all_pairs(spark, frequent):
    rng = random.Random(11)
    phrases = [_prose(rng, 12) for _ in range(12)]
    texts = [" ".join(rng.choice(phrases) if rng.random() < share else _prose(rng, 6) for _ in range(rng.choice([1, 3, 12]))) for share in (0.5, 0.9, 1.0) for _ in range(60)]
    texts += [" ".join([*t.split()[: rng.randrange(1, 12)], "made", "up", *t.split()[12:]]) for t in texts[::3]]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    sets = [_shingles(t, 5) for t in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < len(texts) - 20
    assert {r.doc_id: r.component_id for r in near_copy_groups(table, frequent=frequent).collect()} == dict(enumerate(group))


def test_near_copies_keep_one_of_each_group(spark, docs):
    kept = drop_near_copies(spark, docs, "")
    assert sorted(kept.columns) == sorted(docs.columns)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert {0, 1, 2, 3} <= set(ids) and not {30, 31, 32, 33} & set(ids) and None in ids


def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(1500):
        a, b = (bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(2))
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            following = [i]
            for j, y in enumerate(b, 1):
                following.append(min(line[j] + 1, following[-1] + 1, line[j - 1] + (x != y)))
            line = following
        assert all(within_edits(a, b, k) == (line[-1] <= k) for k in range(4))


def test_repeated_and_near_lines(spark, none):
    base = "the quick brown fox jumps over the lazy dog every day"
    texts = [f"{base}\none", f"two\n{base.replace('quick', 'quack')}\nthree", f"{base[1:]}\none", f"{base} and all through the night\n\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.line) for r in repeated_near_lines(table).collect()} == {(1, 1), (2, 0), (2, 1)}
    left = {r.doc_id: r.text for r in drop_repeated_lines(spark, table, "").collect()}
    assert left == {0: texts[0], 1: "two\nthree", 2: "", 3: texts[3]}
    assert drop_repeated_lines(spark, none, "").count() == 0


def test_near_lines_match_all_pairs(spark):
    """Made-up lines around the lengths where the number of edits changes."""
    rng = random.Random(12)
    lines = []
    for length in [3, 18, 19, 20, 21, 22, 38, 39, 40, 41, 42, 70] * 3:
        line = "".join(rng.choice("abc dé") for _ in range(length)).strip() or "x"
        lines.append(line)
        for _ in range(3):
            at = rng.randrange(len(line) + 1)
            line = rng.choice([line[:at] + "z" + line[at:], line[:at] + line[at + 1 :], line[:at] + "y" + line[at + 1 :]])
            lines.append(line)
    rng.shuffle(lines)
    raw = [line.encode() for line in lines]
    group = list(range(len(lines)))
    for i, a in enumerate(raw):
        for j, b in enumerate(raw[:i]):
            shorter = min(len(a), len(b))
            if group[i] != group[j] and within_edits(a, b, 2 if shorter >= 40 else 1 if shorter >= 20 else 0):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, line, 1) for i, line in enumerate(lines)], "doc_id long, text string, component int")
    assert {r.doc_id for r in repeated_near_lines(table).collect()} == {i for i, g in enumerate(group) if g != i}


def test_repeated_passages_keep_offsets(spark, docs, none):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"start\n{passage}\nend", f"é other\n{passage.upper().replace(' ', '  ')}", passage, "start", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r["__removed"]] for r in cut_passages(table).collect() if r["__removed"]}
    assert found == {1: [(8, len(texts[1]))], 2: [(0, len(passage))]}
    assert {r.doc_id: r.text for r in drop_repeated_passages(spark, table, "").collect()} == {0: texts[0], 1: "é other", 2: "", 3: "start", 4: None}
    assert drop_repeated_passages(spark, docs, "").count() == docs.count()
    assert drop_repeated_passages(spark, none, "").count() == 0


def test_passages_inside_lines_go(spark):
    sentences = [" ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(6)]
    passage = " ".join(sentences)
    texts = [f"An own start. {passage} An own end.\nNext.", f"Another start {passage} Another end.", f"One more. {passage}\nLast line.", f"Short quote: {sentences[1]} No more.", " . a", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_repeated_passages(spark, table, "").collect()}
    assert left == {0: texts[0], 1: f"Another start {sentences[0]} Another end.", 2: "One more.\nLast line.", 3: texts[3], 4: " . a", 5: None}


def test_passages_that_start_and_end_inside_sentences_lose_their_whole_sentences(spark):
    first, whole, last = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 20), ("b", 18), ("c", 20)))
    texts = [f"One {first}. {whole}. {last} one. See you soon.", f"Two {first}. {whole}. {last} two. See you soon."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_repeated_passages(spark, table, "").collect()}
    assert left == {0: texts[0], 1: f"Two {first}. {last} two. See you soon."}


def test_bpe_equals_the_library_and_decodes(docs, rows, none):
    path = tokenizer_path(TOKENIZER_FILE)
    bpe, library = encoder(read_definition(path)), Tokenizer.from_file(path)
    for _, text, *_ in rows:
        ids = np.frombuffer(bpe.encode(text or ""), dtype="<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert bpe.decode(ids) == (text or "")
    assert encode_and_decode(docs, path).count() == docs.count() and encode_and_decode(none, path).count() == 0


def test_crossover_saves_sequences_that_best_fit_decreasing_needs():
    """Made-up sizes that fill 40 sequences in threes, where the largest pieces mislead a greedy packing."""
    rng, sizes = random.Random(5), []
    for _ in range(40):
        large, middle = rng.randint(380, 490), rng.randint(251, 258)
        sizes += [large, middle, 1000 - large - middle]
    rng.shuffle(sizes)
    packed = evolve(sizes, 1000, [], seed=1)
    assert sorted(i for b in packed for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 1000 for b in packed)
    assert len(packed) <= len(best_fit(list(range(len(sizes))), sizes, 1000)) - 3


def test_packing_is_gapless_and_tight(docs, rows, none):
    path = tokenizer_path(TOKENIZER_FILE)
    pieces = packed_documents(docs, path, capacity=256).collect()
    library, expected = Tokenizer.from_file(path), []
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 256 or 256 if len(ids) > 256 else len(ids)
        for number, low in enumerate([0, *range(first, len(ids), 256)]):
            part = ids[low : low + 256] if low else ids[:first]
            expected.append((doc_id, number, low, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())))
    assert sorted(map(repr, expected)) == sorted(repr((p.doc_id, p.piece, p.start, p.length, p.ids_crc32)) for p in pieces)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.1 * sum(sequences.values()) / 256 + 4
    assert packed_documents(none, tokenizer_path(TOKENIZER_FILE)).count() == 0


def test_token_files_round_trip(spark, docs, rows, scratch, none):
    path = tokenizer_path(WORD_FILE)
    library, words = Tokenizer.from_file(path), WordEncoder(read_definition(path))
    for text in ODD_TEXTS:
        assert np.frombuffer(words.encode(text), dtype="<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    write_token_files(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, os.path.join(scratch, "tokens"))
    texts, start = {i: t for i, t, *_ in rows if i is not None}, 0
    for r in sorted(token_starts(spark, os.path.join(scratch, "tokens")).collect()):
        assert r.start == start and list(r.ids) == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        start += r.n_tokens
    write_token_files(none, path, os.path.join(scratch, "none"))
    assert token_starts(spark, os.path.join(scratch, "none")).count() == 0


def test_shards_are_even_and_mixed(docs, rows, none):
    got = interleaved_shards(docs, 5).collect()
    counts = [sorted(r.slot for r in got if r.shard == s) for s in range(5)]
    assert all(c == list(range(len(c))) for c in counts) and max(map(len, counts)) - min(map(len, counts)) <= 1
    for source in ("s0", "s1", "s2", "s3"):
        held = [sum(r.source == source for r in got if r.shard == s) for s in range(5)]
        assert max(held) - min(held) <= 2
    assert sorted(r.text_crc32 for r in got) == sorted(zlib.crc32((t or "").encode()) for _, t, *_ in rows)
    assert interleaved_shards(none, 5).count() == 0


def test_quality_statistics_and_outliers(spark, none):
    rng = random.Random(5)
    texts = [_prose(rng, rng.randrange(80, 300)) for _ in range(300)]
    texts += [" ".join(f"{w} |" for w in _prose(rng, 90).split()), "a b c " * 40, "x y\n \nx y\nx y z", None, ""]
    table = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in judged_documents(table).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert sum(got[i].kept for i in range(300)) >= 298
    assert not any(got[i].kept for i in range(300, 305))
    assert judged_documents(none).count() == 0


def test_small_sources_are_judged_by_their_language_or_all_rows(spark):
    """Made-up texts; the odd ones have a bar after every word."""
    rng = random.Random(6)
    plain = lambda: _prose(rng, rng.randrange(80, 300))
    odd = lambda: " ".join(f"{w} |" for w in _prose(rng, 90).split())
    made = [(plain(), "en", "web") for _ in range(300)]
    made += [(odd(), "en", "forum") for _ in range(6)] + [(odd(), "en", "mail"), (odd(), "de", "web"), (odd(), None, None)]
    made += [(plain(), "en", "news"), (plain(), "fr", "web"), (plain(), None, "web")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id long, text string, lang string, source string")
    judged = judged_documents(table).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert len(judged) == len(made)
    assert not kept & set(range(300, 309))
    assert {309, 310, 311} <= kept


def test_toxicity_on_held_out_rows(spark, none):
    rng = random.Random(9)
    made = []
    for i in range(400):
        words = _prose(rng, 60).split()
        if i % 4 == 0:
            words[10:10] = [rng.choice(["zorkish", "zorkly", "zorker"]), "quuxed"]
        made.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    model = train(table, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity_scores(table, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(y) for i, _, y in made[300:]]) > 0.97
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity_scores(odd, model).collect())
    assert train(table, labels.where("toxic = 0")).score("anything") < 0.3
    assert toxicity_scores(none, train(table, labels.limit(0))).count() == 0


def test_toxicity_scores_keep_to_class_shares_beyond_the_sample(spark, monkeypatch):
    """Made-up texts, one in ten toxic, with a word that three times as many of the toxic ones hold."""
    monkeypatch.setattr("tripyard.llm.toxicity.SAMPLE_ROWS", 300)
    rng = random.Random(4)
    made = [(i, "plain words " + "zorkish " * (rng.random() < (0.2, 0.6)[i % 10 == 0]) + "here", int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scores = [r.score for r in toxicity_scores(table, train(table, table.select("doc_id", "toxic"))).collect()]
    assert abs(np.mean(scores) - 0.1) < 0.04
    assert max(scores) < 0.35


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 6).astype(float).tolist() for i in range(400)}
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [1.0, 2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>")
    got = {}
    for r in sorted(top_inner_products(table.where("vec_id % 20 = 0"), table, 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for query in range(0, 400, 20):
        scores = [(-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query]
        assert got[query] == [(-s, i) for s, i in sorted(scores)[:5]]
    assert top_inner_products(table.limit(0), table.limit(0), 5).count() == 0


def test_vector_search_sends_no_large_rows_and_bounds_its_tasks(spark, monkeypatch):
    """With room for a few vectors a task, queries and candidates meet in many small groups, and the answers stay exact."""
    monkeypatch.setattr("tripyard.llm.vector_search.SHARE_BYTES", 600)
    monkeypatch.setattr("tripyard.llm.vector_search.BLOCK_BYTES", 60)
    rng = np.random.default_rng(6)
    points = rng.integers(-9, 10, (500, 6))
    table = spark.createDataFrame([(i, p) for i, p in enumerate(points.astype(float).tolist())], "vec_id long, vector array<double>")
    groups, search = spark.sparkContext.accumulator(0), vector_search._search

    def counted(*settings):
        run = search(*settings)

        def count(key, queries, candidates):
            assert queries.nbytes + candidates.nbytes < 5_000
            groups.add(1)
            return run(key, queries, candidates)

        return count

    monkeypatch.setattr(vector_search, "_search", counted)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(table.where("vec_id % 20 = 0"), table, 5).collect()}
    assert groups.value >= 12
    for query in range(0, 500, 20):
        scores = sorted((-int(points[query] @ p), i) for i, p in enumerate(points) if i != query)[:5]
        assert [got[query, k + 1] for k in range(5)] == [(i, -s) for s, i in scores]


@pytest.mark.parametrize("made", ["spread", "clustered", "copies"])
def test_metric_trees_match_brute_force_below_inner_nodes(made):
    rng = np.random.default_rng(1)
    points = np.floor(rng.normal(0, 8, (4000, 16)))
    if made == "clustered":
        points = np.floor(rng.normal(0, 60, (40, 16)))[rng.integers(0, 40, 4000)] + np.floor(rng.normal(0, 2, (4000, 16)))
    if made == "copies":
        points[rng.random(4000) < 0.5] = points[0]
    ids, norm = rng.permutation(4000), float((points**2).sum(axis=1).max())
    best, scored = Best(ids[::20], 20), 0
    for start in (0, 2000):
        tree = MTree(ids[start : start + 2000], points[start : start + 2000].astype(np.float32), norm, page=64)
        tree.search(points[::20].astype(np.float32), best)
        scored += tree.scored
    for k, (own, query) in enumerate(zip(ids[::20], points[::20])):
        scores = points @ query
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:20]
        assert best.ids[k].tolist() == ids[order].tolist() and best.scores[k].tolist() == scores[order].tolist()
    if made == "clustered":
        assert scored < 0.1 * 200 * 4000
