"""Token alignment, wording of sources and toxicity, against plain versions on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import alignment, divergence, tokens, toxicity


def file_content(name: str) -> bytes:
    with open(tokens.tokenizer_path(name), "rb") as f:
        return f.read()


# --- tokens of two vocabularies -----------------------------------------------------------------


def plain_alignment(texts):
    """Expected rows by walking along both token lists of each text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_tokens = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=tokens.tokenizer_path("piece_bpe_32k.model"))
    content = tokens.Encoder(file_content("byte_bpe_50k.tiktoken")).content

    def piece(i):
        name = b_tokens.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_tokens.is_byte(i) else name.replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        if not text or b"".join(content[i] for i in a) != whole or b"".join(map(piece, b)) != whole:
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        ends_a = np.cumsum([len(content[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(piece(i)) for i in b]).tolist()
        spans = [[0, *ends_a], [0, *ends_b]]
        links.append([
            (x, y) for i, x in enumerate(a) for j, y in enumerate(b)
            if max(spans[0][i], spans[1][j]) < min(ends_a[i], ends_b[j])
        ] if len(a) < 300 else None)
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        n_links = len(a) + len(b) - len(groups)
        rows.append((len(a), len(b), len(groups), n_links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows, links


ODD = [
    None, "", " ", "word", "  two  blanks ", "line\n\n end \t", "a▁b", "<s> <|endoftext|> </s>", "naïve 日本語 🙂🙂 ß", "\x00 x",
    "internationalisation unbelievably " * 3, "internationalisation unbelievably " * 3,
]


@pytest.mark.parametrize("frequent", [1 << 20, 5, 0])
def test_token_overlap(spark, frequent):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("abc é\n.", k=rng.randint(1, 80))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, links string").repartition(3)
    got = sorted(alignment.token_overlap(docs, file_content("byte_bpe_50k.tiktoken"), file_content("piece_bpe_32k.model"), frequent).collect())
    rows, links = plain_alignment(texts)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) for r in got] == rows
    counts = Counter(x for linked in links for x in linked)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert [(r.n_best, r.count_sum) for r in got] == [(sum(counts[x] == most[x[1]] for x in l), sum(counts[x] for x in l)) for l in links]


def test_long_texts_are_entered_at_several_places():
    rng = np.random.default_rng(3)
    a, b = (np.unique(np.r_[rng.choice(9_999, 4_000, replace=False) + 1, 10_000]) for _ in range(2))
    whole = alignment.walk(a, b, np.array([0]))
    parts = alignment.walk(a, b, alignment.entries(a, b, np.array([0]), lane=100))
    for x, y in zip(whole, parts):
        assert np.array_equal(np.sort(x), np.sort(y))
    assert np.array_equal(a[whole[2]][np.argsort(whole[2])], np.intersect1d(a, b))


def test_token_overlap_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = file_content("byte_bpe_50k.tiktoken"), file_content("piece_bpe_32k.model")
    assert alignment.token_overlap(docs, *files).count() == 0
    same = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    got = alignment.token_overlap(same, *files).collect()
    assert len(got) == 3 and len({tuple(r)[1:] for r in got}) == 1


# --- wording of sources ----------------------------------------------------------------------------


def plain_divergence(rows, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(divergence.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    expected = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for other, s in counts if other == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10**9 * (count[t] + 1) // total for t in kept]

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            far = [(-sum((p - q) ** 2 // q for p, q in zip(share[s], share[o])), o) for o in sources if o != s]
            own = [(-((p - q) ** 2 // q), t) for p, q, t in zip(share[s], usual, kept) if counts[lang, s][t] and p > q]
            for part, found in (("pair", sorted(far)), ("term", sorted(own)[:top])):
                expected |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(found)}
    return expected


def test_source_divergence(spark):
    rng = random.Random(4)
    words = ["Red", "red", "red,", "(red", "blue", "BLUE!", "étude", "Étude", "x1y", "no-one", "日本", "rare", "rare.", "rare;", "9"]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(words[: rng.randint(3, 15)], k=rng.randint(0, 12))))
        for _ in range(80)
    ]
    rows += [("fr", "only", "twice twice, (twice"), ("fr", "none", None), ("fr", "none", ""), ("fr", "other", "Twice")]  # in two documents
    rows += [("it", s, f"{c}thrice") for s, c in (("a", ""), ("a", "("), ("a", '"'))]  # in three, with a chunk each
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int").repartition(3)
    assert {tuple(r) for r in divergence.source_divergence(docs, top=3).collect()} == plain_divergence(rows, 3)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_very_many_words_are_exact(spark):
    n = 10**13
    got = spark.range(1).select(divergence._share(f"{n}L", f"{3 * n}L")).first()[0]
    assert got == 1 + 10**9 * (n + 1) // (3 * n) == divergence.shares(np.array([n]), np.array([3 * n]))[0]


# --- toxicity -----------------------------------------------------------------------------------------


def test_grammar_weighs_insults_by_their_clause():
    lexicon = toxicity.Lexicon({"idiot.": 4.0})

    def points(text):
        return sum(p for *_, p in toxicity.read(text, lexicon)[0])

    plain = points("what an idiot")
    assert points("you are an idiot") > plain > points("they said idiot") > points("they said not an idiot") > 0
    assert points("never an idiot") < plain
    assert points("I will hurt you") > 0 == points("this may hurt") == points("I will not hurt you") == points("")
    assert points("not now, what an idiot") == plain  # a negation ends with its clause


def test_composed_machine_equals_its_parts_in_turn():
    parts = [toxicity.NEGATION, toxicity.REPORTED_SPEECH, toxicity.AIMED_INSULT, toxicity.AIMED_THREAT]
    rng = random.Random(6)
    for _ in range(200):
        state, states = 0, [0] * 4
        for read in rng.choices(toxicity.CLASSES, k=12):
            state, written, weight = toxicity.GRAMMAR[state, read]
            expected = 1.0
            for i, arcs in enumerate(parts):
                states[i], read, w = arcs.get((states[i], read), (states[i], read, 1.0))
                expected *= w
            assert (written, weight) == (read, expected)


def toxic_texts(rng, n):
    """Made-up texts; those with label 1 hold invented insults, some of them inflected."""
    syllables = ["ta", "ro", "mi", "len", "sk", "ou", "ver", "di"]
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 60))]
        label = int(i % 5 == 0)
        for _ in range(4 * label):
            words[rng.randrange(len(words))] = rng.choice(["Grubbel", "grubbelt", "grubbelung", "zonk"])
        yield i, " ".join(words), label


def test_held_out_toxicity(spark):
    docs = spark.createDataFrame(list(toxic_texts(random.Random(7), 600)), "doc_id long, text string, toxic int").repartition(3)
    model = toxicity.fit(docs.where("doc_id % 3 > 0"))
    assert not {"taro", "mile"} & set(model.insults)
    got = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.98 * len(got)
    worst = next(r for r in got if r.toxic)
    assert any(re.search("(?i)grubbel|zonk", worst.text[c.start : c.end]) for c in worst.clauses)


def test_toxicity_of_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "123 ..."), (2, "zonk " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = toxicity.score_toxicity(docs, toxicity.Model({"zonk.": 3.0}, np.array([1.0, 1.0, 1.0, -3.0]))).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert sorted(r.score >= 0.5 for r in got) == [False, False, False, True]
    nothing = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit(nothing)).where("score > 0.5").count() == 0
    one_kind = spark.createDataFrame([("fine", 0), (None, 0), ("odd", None)], "text string, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit(one_kind)).where("score > 0.5").count() == 0
