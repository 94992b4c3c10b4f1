"""Text operators against plain versions, on small made-up texts with nulls, empty and repeated rows."""

import os
import random
from collections import Counter
from math import lgamma, log, pi

import numpy as np
import pytest
import sentencepiece

from tablecraft.llm import context_tree, jaccard, language, lm_scoring, mixing, pieces, simhash, substrings, toxicity
from tablecraft.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, score string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _texts(n=60, seed=5):
    """Made-up texts: random words, shared passages, copies with a word changed, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "be", "co", "de", "é", "X"]) for _ in range(rng.randint(1, 3)))
    passage = [word() for _ in range(30)]
    out = []
    for k in range(n):
        words = [word() for _ in range(rng.randint(0, 80))]
        if k % 3 == 0:
            words[5:5] = passage
        if k % 7 == 6:
            words = out[k - 1].split()
            if len(words) > 40:
                words[rng.randrange(len(words))] = "changed"
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out + [None, "", " \n ", "one", out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[3], (None, rows[3][1], None, None)], DOCS)


def _rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.mark.parametrize("window,doublings", [(13, 2), (13, 1), (9, 4), (4, 2), (1, 1)])
def test_repeated_windows_are_removed_where_an_earlier_document_has_them(docs, window, doublings):
    rows = _rows(docs)
    first = {}
    for i, t in rows:
        words = (t or "").split()
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                first[key] = min(i, first.get(key, i))
    expected = Counter()
    for i, t in rows:
        words = (t or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        expected[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    assert Counter(map(tuple, substrings.remove_repeated(docs, window, doublings).collect())) == expected


def test_removal_can_keep_spacing_and_columns(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = spark.createDataFrame([(1, passage, "a"), (2, f"x\n y {passage}\nz  z", "b"), (3, "\ta  b ", None)],
                                 "doc_id bigint, text string, kept_by string")
    found = substrings.remove_repeated(rows, keep_spacing=True, carry=("kept_by",))
    assert {(r.doc_id, r.kept, r.kept_by) for r in found.collect()} == {
        (1, passage, "a"), (2, "x\n y z  z", "b"), (3, "\ta  b ", None)}


@pytest.mark.parametrize("length,percent", [(4, 85), (2, 50)])
def test_similar_groups_equal_all_pairs(docs, length, percent):
    rows = _rows(docs)
    sets = []
    for _, t in rows:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets.append({tuple(words[k : k + length]) for k in range(len(words) - length + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = Counter()
    for k, (i, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        expected[i, len(sets[k]), min(ids) if ids else None] += 1
    assert Counter(map(tuple, jaccard.similar_groups(docs, length, percent).collect())) == expected


def test_rows_without_an_id_link_others_and_an_id_may_have_two_texts(spark):
    words = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    rows = [(1, words(0, 10)), (None, words(2, 12)), (2, words(4, 14)),
            (5, words(50, 60)), (5, words(70, 80)), (6, words(51, 61)), (7, words(71, 81))]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), length=1, percent=60)
    assert Counter((r.doc_id, r.component_id) for r in found.collect()) == Counter(
        [(1, 1), (None, 1), (2, 1), (5, 5), (5, 5), (6, 5), (7, 5)])


def test_profiles_never_differ_in_more_than_the_sets_do():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 4000, n).astype(np.uint64)) for n in (0, 1, 2, 50, 51, 900, 5000, 5000)]
    first = np.cumsum([0] + [len(s) for s in sets])
    found = jaccard.profiles(np.concatenate(sets), first).reshape(len(sets), -1)
    for a, one in zip(sets, found):
        for b, two in zip(sets, found):
            apart = sum(int(x).bit_count() for x in (one ^ two).view(np.uint64))
            assert apart <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (99, 100), (7, 7), (None, 3)], "a int, b int")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(41)} | {(99, 99), (100, 99)}


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the model file in TOKENIZER_DIR")
def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "    ", "\n", "é", "日", "\U0001f600", "==", "\x00", "tion", "1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in pieces.encode_texts(rows, pieces.load_model(MODEL)).collect()}
    assert all(found[k].pieces == library.encode(t) and found[k].lossless for k, t in enumerate(texts))
    assert found[-1].pieces == found[-2].pieces == []


def test_scores_are_probabilities_and_the_baseline_is_exact(docs):
    tree = context_tree.learn_context_tree(docs)
    contexts = [int.from_bytes(c) for c in (b"\xff" * 5, b"an be", b"xx an", b"passa", b"\xff\xffano", b"\0\0\0\0\0")]
    every = docs.sparkSession.createDataFrame([(c << 8 | b,) for c in contexts for b in range(256)], "gram bigint")
    found = Counter()
    for r in tree.log10(every).where(f"shiftright(gram, 8) in ({', '.join(map(str, contexts))})").collect():
        found[r.gram >> 8] += 10.0 ** r.log10
    assert len(found) == len(contexts) and np.allclose(list(found.values()), 1, atol=1e-9)
    scored = lm_scoring.score_texts(docs, tree, lm_scoring.count_tokens(docs)).collect()
    tokens = [(i, [w.encode().lower() for w in (t or "").split()] + [None]) for i, t in _rows(docs)]
    counts = Counter(w for _, ws in tokens for w in ws)
    total = sum(counts.values())
    base = lambda ws: sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == sorted(
        (i or -1, len(ws), len(ws), round(base(ws), 6)) for i, ws in tokens)


def test_every_context_of_the_training_texts_is_weighed(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcd é") for _ in range(rng.randint(0, 60))) for _ in range(40)]
    counts = {}  # context and the bits before -> how often a zero and a one followed
    steps = []
    for t in texts:
        data = b"\xff" * 5 + t.encode() + b"\xff"
        for k in range(5, len(data)):
            bits = f"{data[k]:08b}"
            steps.append((t, data[k - 5 : k], bits))
            for bit in range(8):
                for length in range(6):
                    counts.setdefault((data[k - length : k], bits[:bit]), [0, 0])[int(bits[bit])] += 1
    block = lambda a, b: lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)
    deeper, weighted = Counter(), {}
    for context, before in sorted(counts, key=lambda c: -len(c[0])):
        node = context, before
        own = block(*counts[node])
        weighted[node] = own if len(context) == 5 else np.logaddexp(own, deeper[node]) - log(2)
        if context:
            deeper[context[1:], before] += weighted[node]
    expected = Counter()
    for t, context, bits in steps:
        for bit in range(8):
            chance, free = 0.0, 1.0
            for length in range(6):
                node = context[5 - length :], bits[:bit]
                own = 1.0 if length == 5 else np.exp(block(*counts[node]) - weighted[node]) / 2
                chance += free * own * (counts[node][int(bits[bit])] + 0.5) / (sum(counts[node]) + 1)
                free *= 1 - own
            expected[t] += np.log10(chance)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scored = lm_scoring.score_texts(docs, context_tree.learn_context_tree(docs), lm_scoring.count_tokens(docs)).collect()
    found = {r.doc_id: r.score for r in scored}
    times = Counter(texts)
    assert np.allclose([found[k] for k in range(40)], [expected[t] / times[t] for t in texts], atol=1e-6)


def test_scores_without_anything_to_learn_from(docs):
    none = docs.where("false")
    scored = lm_scoring.score_texts(docs, context_tree.learn_context_tree(none), lm_scoring.count_tokens(none))
    assert scored.count() == docs.count() and scored.where("n_known > 0 or score >= 0").isEmpty()


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(k, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", "d", None])) for k in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows + [(3, None, "e")], "doc_id bigint, text string, source string"))
    found = mixed.groupBy("source_size", "target").agg({"*": "count"}).count()
    assert found == 6 and mixed.where("copies > 3 or copies < 0").isEmpty()
    by = mixed.selectExpr("source_size", "target", "copies * size taken").groupBy("source_size", "target").sum("taken").collect()
    assert all(abs(taken - target) <= 2 for _, target, taken in by)
    total = sum(r.source_size for r in by)
    assert abs(sum(r.target for r in by) - total) < 1e-6 * total


def test_rates_are_those_of_entropy_balancing(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice("abc"), int(rng.lognormvariate(3, 1))) for k in range(900)] + [(900, None, 5), (901, None, 50), (902, "a", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    sizes = {source: np.array([s for _, of, s in rows if of == source and s]) for source in ("a", "b", "c", None)}
    goals = {"a": 2.2, "b": 0.3, "c": 1.0, None: 3.0}
    targets = spark.createDataFrame([(s, int(v.sum()), float(goals[s] * v.sum())) for s, v in sizes.items()],
                                    "source string, source_size long, target double")
    found = {r.source: r for r in mixing.balanced_rates(sized, targets).collect()}
    for source, size in sizes.items():
        low, high = -50.0, 50.0  # of the tilt for one word, by halving
        for _ in range(200):
            tilt = (low + high) / 2
            taken = (size * np.minimum(np.exp(np.minimum(tilt * size, 700)), 3)).sum()
            low, high = (tilt, high) if taken < goals[source] * size.sum() else (low, tilt)
        rates = np.minimum(np.exp(np.minimum(found[source].tilt * size / found[source].mean, 700)), 3)
        assert rates == pytest.approx(np.minimum(np.exp(np.minimum(tilt * size, 700)), 3), rel=1e-5)


def test_scores_do_not_depend_on_the_order_of_rows(docs):
    def scores(rows):
        tree = context_tree.learn_context_tree(rows)
        found = lm_scoring.score_texts(rows, tree, lm_scoring.count_tokens(rows)).collect()
        return sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in found)

    assert scores(docs.repartition(7)) == scores(docs.orderBy("text").coalesce(1))


def test_language_network_on_held_out_texts():
    # made-up languages of different syllables
    rng = random.Random(3)
    make = lambda s: " ".join("".join(rng.choices(s, k=rng.randint(1, 3))) for _ in range(rng.randint(8, 90)))
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "ñe", "ll"]}
    sample = lambda n: [(make(s).encode(), k) for k, s in kinds.items() for _ in range(n)]
    network = language.train_network(*map(list, zip(*sample(100))))
    texts, labels = zip(*sample(40))
    best, chance = network.predict(list(texts))
    assert np.mean([network.languages[b] == k for b, k in zip(best, labels)]) > 0.97 and (chance <= 1).all()


def test_texts_without_letters_have_no_language(docs):
    found = language.predict_languages(docs.selectExpr("doc_id", "'12 3!' text"), None)
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}


def test_toxic_stems_match_in_disguise_but_not_in_exception_phrases():
    # made-up insults in made-up texts
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choices(["river", "stone", "cloud", "meadow", "lamp"], k=20))
    toxic = [plain() + " grobnik " + plain() for _ in range(60)]
    clean = [plain() for _ in range(200)] + [plain() + " saint grobnik " + plain() for _ in range(8)]
    lexicon = toxicity.learn_lexicon(toxic + clean, [1] * 60 + [0] * 208, least_odds=2.0)
    for text in ("a GR0BNIK here", "a grоbnik here", "a grob​niks here"):
        assert lexicon.score(text) > 0.7
    for text in ("a saint grobnik here", "a lamp", "", None):
        assert lexicon.score(text) < 0.5


def test_fingerprints_of_equal_near_and_other_texts(docs):
    near, equal, other = (t.encode() for t in ("a b c d e f g h i j k x", "a b c d e f g h i j k l", "q r s t u v w"))
    prints = simhash.fingerprints([near, equal, other, equal, b""])
    alike = simhash.likeness(prints, prints[[1, 3, 1, 1, 4]])
    assert alike[1] == alike[3] == alike[4] == 1 and alike[0] > 0.6 > alike[2]


def test_next_text_in_descending_order(docs):
    unique = docs.where("doc_id != 3").dropDuplicates(["doc_id"])
    order = sorted(((i, t or "") for i, t in _rows(unique)), reverse=True)
    following = [t for _, t in order[1:] + order[:1]]
    assert {r.doc_id: r.next_text for r in simhash.with_next(unique).collect()} == dict(zip((i for i, _ in order), following))


def test_near_fingerprints_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 256, (6, simhash.BITS // 8), np.uint8)
    prints = [base[k % 6].copy() for k in range(40)]
    for p in prints:
        for _ in range(rng.integers(0, 6)):
            p[rng.integers(len(p))] ^= 1 << rng.integers(8)
    texts = sorted({p.tobytes().hex() for p in prints})
    bits = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    expected = {(a, b, bits(a, b)) for a in texts for b in texts if a < b and bits(a, b) <= simhash.RADIUS}
    found = simhash.near_fingerprints(spark.createDataFrame([(t,) for t in texts + texts[:3]], "fingerprint string"))
    assert {tuple(r) for r in found.collect()} == expected
    rows = [(k, t, "clash") for k, t in enumerate(texts + texts[:3] + [None])]
    counted = simhash.count_near(spark.createDataFrame(rows, "a bigint, fingerprint string, end string"))
    near = Counter(t for a, b, _ in expected for t in (a, b))
    assert sorted(map(tuple, counted.collect())) == [(*row, near[row[1]]) for row in rows]


def test_empty_tables(docs):
    none = docs.where("false")
    for found in (substrings.remove_repeated(none), jaccard.similar_groups(none), mixing.mix_sources(none),
                  simhash.with_next(none), toxicity.score_toxicity(none, toxicity.ToxicityLexicon({}))):
        assert found.count() == 0
