"""Corpus operations against plain single-machine versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from cohortlens.llm import (
    bktree, components, decontamination, language, licenses, lines, packing, passages, quality, queries, secrets, sharding, simhash, tokens,
)

SCHEMA = "doc_id long, text string, id string, place int, words string, key long"


def frame(spark, texts, parts=3):
    """Texts numbered from 0, with extra columns named like those that operations use inside."""
    rows = [(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def odd_texts():
    """Phrases that recur in many texts, with null, empty, blank, one-word and long texts."""
    rng = random.Random(5)
    words = ["red", "Ärger", "seven", "été", "fox", "runs", "日本", "under", "a", "bridge", "x1", "stone"]
    phrases = [" ".join(rng.choices(words, k=rng.randint(3, 25))) for _ in range(15)]
    texts = ["\n".join(rng.choices(phrases, k=rng.randint(1, 6))) for _ in range(60)]
    return [None, "", " \n\t ", "word", "a " * 500, *texts, texts[0], texts[1] + " more", "one two " * 3000, None]


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_are_contiguous_and_even(spark, odd_texts):
    got = sorted(sharding.byte_shards(frame(spark, odd_texts), 7).collect())
    sizes = [len((t or "").encode()) + 16 for t in odd_texts]
    assert [r["size"] for r in got] == sizes
    assert [r.text_crc32 for r in got] == [zlib.crc32((t or "").encode()) for t in odd_texts]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    for k in range(7):
        assert [r.slot for r in got if r.shard == k] == list(range(sum(r.shard == k for r in got)))
        assert abs(sum(r["size"] for r in got if r.shard == k) - sum(sizes) / 7) <= max(sizes)


def test_shards_split_one_repeated_id(spark):
    docs = spark.createDataFrame([(1, "same")] * 50 + [(None, "x")], "doc_id long, text string")
    got = sharding.byte_shards(docs, 5).collect()
    assert set(Counter(r.shard for r in got).values()) <= {10, 11}


def test_simhash_groups(spark, odd_texts):
    def fingerprint(text):
        words = low(text).split(" ") and words_of(low(text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in odd_texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (p ^ prints[j]).bit_count() <= 3) for p in prints]
    got = sorted(simhash.simhash_groups(frame(spark, odd_texts)).collect())
    assert [(r.fingerprint, r.component_id) for r in got] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_trees_find_every_neighbour():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 6)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ np.bitwise_xor.reduce(flips[:, :k], axis=1) for k in range(1, 7))]))
    roots = np.zeros(len(prints), np.int64)
    a, b = bktree.search(np.arange(len(prints)), roots, prints, bktree.build(roots, prints), 3)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    np.fill_diagonal(near, False)
    assert set(zip(a, b)) == set(zip(*np.nonzero(near)))


def test_large_shards_are_split_without_losing_links(spark):
    prints = spark.createDataFrame([(1 << i,) for i in range(60)] + [(0,)], "print long")  # all within 2 bits
    links = simhash.fingerprint_links(prints, 3, shard_rows=7)
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (200, 200)], "a long, b long")
    got = dict(components.connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(101)}, 200: 200, 300: 200}


@pytest.mark.parametrize("hot", [20_000, 2])
def test_repeated_passages(spark, odd_texts, hot):
    seen, expected = set(), []
    for i, text in enumerate(odd_texts):
        words, gone = words_of(text), set()
        for k in range(len(words) - 9):
            window = tuple(words[k : k + 10])
            if window in seen:
                gone |= set(range(k, k + 10))
            seen.add(window)
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(tuple, passages.remove_repeated_passages(frame(spark, odd_texts), 10, hot).collect())) == expected


def test_passages_of_texts_that_share_an_id(spark):
    """Different texts keep what only they have; equal rows count as one."""
    run = " ".join(f"w{i}" for i in range(30))
    own = " ".join(f"v{i}" for i in range(45))
    rows = [(1, run), (1, own), (2, f"{run} end"), (2, f"{run} end"), (None, run), (3, own), (3, own)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed) for r in got) == {
        (1, 30, 0): 1, (1, 45, 0): 1, (2, 31, 30): 2, (None, 30, 0): 1, (3, 45, 45): 2,
    }


def test_benchmark_overlap(spark, odd_texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [odd_texts[7], "Fox, runs!", odd_texts[9].upper(), "", None, "nowhere to be found"]
    windows = {}
    for i, text in enumerate(items):
        words = words_of(low(text), pattern)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    expected = set()
    for i, text in enumerate(odd_texts):
        words, hit, found = words_of(low(text), pattern), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if names := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= names
        expected.add((i, len(words), len(hit), tuple(sorted(found))))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for rows in (200_000, 5):
        got = decontamination.benchmark_overlap(frame(spark, odd_texts), bench, block_rows=rows).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got} == expected and len(got) == len(expected)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def test_repeated_lines(spark):
    rng, words = random.Random(2), "ant bee cat dog eel fox gnu hen".split()
    base = [rng.choices(words, k=rng.randint(2, 14)) for _ in range(25)]
    texts = [None, "", "\n\n", "Ant, bee!\nant bee"]
    for _ in range(80):
        chosen = []
        for line in rng.choices(base, k=4):
            line = list(line)
            if rng.random() < 0.5:  # one or two edits
                for _ in range(rng.randint(1, 2)):
                    at = rng.randrange(len(line))
                    line[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            chosen.append(" ".join(line))
        texts.append("\n".join(chosen))
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            own = words_of(low(line), "[a-z]+")
            near = any(own == e or len(own) >= 8 and len(e) >= 8 and one_edit(own, e) for e in earlier)
            left += [line] * (not own or not near)
            earlier += [own] if own else []
        expected[i] = None if text is None else "\n".join(left)
    got = lines.remove_repeated_lines(frame(spark, texts))
    assert got.columns == [*frame(spark, []).columns, "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_secrets_and_their_ledger(spark, scratch_dir):
    # Made-up credentials.
    texts = ["é password = 'hunter22' token:ab", "AKIA" + "B" * 16 + " " + "0af" * 9, None, "", "Secret=abcdefgh", "Secret=abcdefgh"]
    ledger = os.path.join(scratch_dir, "ledger")
    found = {r.doc_id: [tuple(f) for f in r.found] for r in secrets.scan_secrets(frame(spark, texts), ledger).collect()}
    assert found == {
        0: [("assign", 2, 22)], 1: [("access", 0, 20), ("hex", 21, 48)], 2: [], 3: [], 4: [("assign", 0, 15)], 5: [("assign", 0, 15)],
    }
    assert spark.read.parquet(ledger).count() == 4  # distinct contents
    changed = (secrets.RULES[0], secrets.Rule("access", 2, r"AKIA[A-Z0-9]+", 30), secrets.RULES[2])
    again = secrets.scan_secrets(frame(spark, [*texts, "new token=12345678"]), ledger, changed).collect()
    assert {r.doc_id: len(r.found) for r in again} == {0: 1, 1: 1, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1}
    scanned = Counter(tuple(r.rules) for r in spark.read.parquet(ledger).collect())
    assert scanned == {("assign@1", "access@1", "hex@1"): 4, ("access@2",): 4, ("assign@1", "access@2", "hex@1"): 1}


def test_encoder_equals_the_published_tokenizer():
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(tokens.tokenizer_path(), "rb") as f:
        encoder = tokens.Encoder(f.read(), limit=50, added=tokens.added_tokens(path))
    rng, parts = random.Random(4), [" ", " ", "\n", "\t", "a", "b's", "é", "1", "²", ".", "'ll", "\xa0", "\x1c", "日", "  ", "\r\n", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def fewest_bins(lengths, capacity):
    """A number of bins that no packing stays below: long pieces can't share one, and pieces of at
    least k must go beside those that leave room for them."""
    best = 0
    for k in range(1, capacity // 2 + 1):
        large = [x for x in lengths if 2 * x > capacity]
        room = sum(capacity - x for x in large if x <= capacity - k)
        small = sum(x for x in lengths if k <= x and 2 * x <= capacity)
        best = max(best, len(large) + max(0, -(-(small - room) // capacity)))
    return best


def test_packing_round_trip(spark, odd_texts):
    pieces = tokens.token_pieces(frame(spark, odd_texts), 64, 2, with_ids=True)
    rows = packing.pack(pieces, 64).collect()
    with open(tokens.tokenizer_path(), "rb") as f:
        encoder = tokens.Encoder(f.read())
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in own), []) == [*np.frombuffer(encoder.encode(text or ""), "<u4").tolist(), 2]
        assert all(r.length == 64 for r in own[1:])
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= fewest_bins([r.length for r in rows], 64) + 1


def test_packing_cuts_texts_in_small_batches(spark):
    def rows_at_once(batches):
        for b in batches:
            yield pd.DataFrame({"length": [len(b)] * len(b)})

    pieces = spark.range(3000).coalesce(1).mapInPandas(rows_at_once, "length long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.length for r in packing.pack(pieces, 1000).collect()} == {1000}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_exchanges_empty_bins():
    counts = {6: 2, 5: 2, 4: 2, 3: 4, 2: 1}  # 48 in all: best fit is not perfect for capacity 12
    before = packing.best_fit(counts, 12)
    after = packing.improve(before, 12)
    assert sum((Counter({x: n * k for x, k in Counter(p).items()}) for p, n in after.items()), Counter()) == counts
    assert all(sum(p) <= 12 for p in after)
    assert sum(after.values()) <= sum(before.values())


def test_languages(spark):
    english, german = "the cat and the dog went to town with this thing", "der Hund und die Katze gehen nicht in das Haus"
    greek = "η γάτα και ο σκύλος πάνε στην πόλη"
    rows = [("en", english), ("de", german), ("el", greek)] * 5 + [(None, english), ("en", None)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ("de", "el", "en")
    mixed = f"{english}. {english}. {german}. {german}."
    texts = [english, german, greek, None, "", "123 !?", mixed, "日本"]
    got = {r.doc_id: r for r in language.identify(frame(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "el", "und", "und", "und"]
    assert [s.lang for s in got[6].spans] == ["en", "de"] and got[6].spans[1].start == mixed.index("der")
    assert all(0 <= r.score <= 1 for r in got.values())


def test_scripts_of_no_known_language(spark):
    english, german = "the cat and the dog went to town", "der Hund und die Katze gehen nicht in das Haus"
    model = language.fit(spark.createDataFrame([("en", english), ("de", german)] * 5, "lang string, text string"))
    texts = ["今天天气很好，我们去公园。", "AI技术正在改变世界各地人们的生活", f"{english} 今天天气", "தமிழ் ஒரு மொழி"]
    got = [r for r in sorted(language.identify(frame(spark, texts), model).collect())]
    assert all(r.lang_pred in ("de", "en") and r.score == 0 for r in (got[0], got[3]))
    assert got[1].score < 0.2 and [s.lang for s in got[0].spans] == ["und"]
    assert got[2].lang_pred == "en" and 0.8 < got[2].score < 1 and [s.lang for s in got[2].spans] == ["en", "und"]


def test_decoding_is_the_best_path():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scores, penalty = -rng.random((6, 3)) * 4, 1.5
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        value = lambda p: scores[np.arange(6), p].sum() - penalty * (np.diff(p) != 0).sum()
        assert value(language.decode(scores, penalty)) == pytest.approx(max(map(value, paths)))


def test_quality_statistics(spark, odd_texts):
    docs = frame(spark, [*odd_texts, "# a | b <c>\nx\nx\n" * 9])
    weights = quality.likelihood_ratio(docs.where("doc_id < 30"), docs, buckets=256)
    got = {r.doc_id: r for r in quality.assess(docs, weights, -9.0).collect()}
    for i, text in enumerate([*odd_texts, "# a | b <c>\nx\nx\n" * 9]):
        words, full = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated), failed, not failed,
        )
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_likelihood_ratio_tells_wording_apart(spark):
    good, bad = "the river runs to the sea " * 6, "buy now cheap pills click here " * 6
    docs = frame(spark, [good, bad] * 10)
    weights = quality.likelihood_ratio(docs.where(docs.text == good), docs, buckets=256)
    ratio = {r.doc_id % 2: r.ratio for r in quality.assess(docs, weights, 0.0).collect()}
    assert ratio[0] > 0 > ratio[1]


def test_least_ratio_parts_good_from_bad(spark):
    good, bad = "the river runs to the sea " * 2, "the ##river runs$$ to the sea&&& " * 2
    tail = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(20)]
    rows = [(i, (good if i % 2 else bad) + tail[i], i % 2) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.likelihood_ratio(docs.where("quality = 1"), docs, buckets=4096)
    least = quality.least_ratio(docs, weights)
    assert {(r.doc_id % 2, r.kept) for r in quality.assess(docs, weights, least).collect()} == {(1, True), (0, False)}
    assert quality.least_ratio(docs.where("quality = 1"), weights) == float("-inf")


def test_quality_rule_rejects_unseen_junk(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    unseen = queries.labelled_documents(spark, tables, "part = 9")
    judged = quality.assess(unseen, *queries.quality_rule(spark, tables), id_col="quality").collect()
    kept = {kind: [r.kept for r in judged if r.quality == kind and not r.base_failed] for kind in (0, 1)}
    print({kind: (sum(k), len(k)) for kind, k in kept.items()})
    assert np.mean(kept[1]) > 0.98 and np.mean(kept[0]) < 0.05


def test_license_notices(spark):
    texts = ["Code of some kind.\nreleased under the MIT license\nand more of it", "Licensed under CC-BY-NC 4.0", None, "", "MIT", "The license of the house."]
    got = licenses.license_notices(frame(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.license) for r in got} == {(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0")}


def test_empty_tables(spark):
    none = frame(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert sharding.byte_shards(none, 3).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert decontamination.benchmark_overlap(none, bench).count() == 0
    assert decontamination.benchmark_overlap(frame(spark, ["a b"]), bench).first().n_hit == 0
    assert secrets.scan_secrets(none).count() == 0
    assert packing.pack(tokens.token_pieces(none, 64, 2), 64).count() == 0
    model = language.fit(none.selectExpr("text", "text as lang"))
    assert language.identify(frame(spark, ["a b"]), model).first().lang_pred == "und"
    assert quality.assess(none, quality.likelihood_ratio(none, none, 16), 0.0).count() == 0
    assert licenses.license_notices(none).count() == 0


def test_quality_labels_are_all_used(spark, tmp_path):
    n = 25_000  # made up for the test
    spark.range(n).selectExpr("id AS doc_id", "concat('text ', id) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(n).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.labelled_documents(spark, str(tmp_path), "quality = 1").count() == n
