"""Corpus operators on small tables, with odd rows: nulls, empty and long texts, repeats, clashing column names."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (components, decontamination, embeddings, languages, licenses, mixing, near_duplicates,
                        quality, sharding, tokens, words)

DOCS = "doc_id bigint, text string, source string, lang string, row string, shard int, passages int"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(60, i), "ab"[i % 5 == 0], "x", "r", 9, 9) for i in range(60)]
    rows += [(100, None, None, None, None, None, None), (101, "", "a", None, "r", 1, 1), (102, "?! 12", "c", "x", "r", 1, 1),
             (103, prose(30_000, 7), "a", "x", "r", 1, 1), (104, prose(60, 1), "b", "x", "r", 1, 1), (105, prose(60, 1), "b", "x", "r", 1, 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_shards_are_a_seeded_permutation(docs):
    def places(seed):
        out = sharding.shuffle_into_shards(docs, 4, seed, bucket_bytes=5000)
        return {r.doc_id: (r.shard, r.slot) for r in out.collect()}, out.columns

    first, columns = places(0)
    assert sorted(columns) == sorted([*docs.columns, "slot"]) and first == places(0)[0] != places(1)[0]
    sizes = [sorted(slot for shard, slot in first.values() if shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {16, 17}
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


@pytest.mark.parametrize("shares", [[1], [5, 3, 2], [1, 1, 97, 1], [7, 7, 7]])
def test_turns_stay_within_one_block_of_the_target(spark, shares):
    period = sum(shares)
    one = spark.createDataFrame([(shares, period)], "shares array<bigint>, period bigint")
    turns = mixing.period_turns(one).orderBy("turn").collect()
    assert [r.turn for r in turns] == list(range(period))
    done = np.zeros(len(shares))
    for t, r in enumerate(turns, 1):
        assert r.nth == done[r.lane]
        done[r.lane] += 1
        assert (abs(done - np.array(shares) * t / period) < 1).all()


def test_mix_holds_every_row_and_null_sources(spark, docs):
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), (None, 1.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights, block_rows=2, period=8).collect()
    assert {r.doc_id for r in out} == {r.doc_id for r in docs.collect()}
    assert len({r.position for r in out}) == len(out)
    counts = [sum(r.source == s for r in out) for s in ("a", "b")]
    assert abs(counts[0] - counts[1]) <= 4
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def earliest_deadline_first(shares, turns):
    """A plain loop over turns: the released block with the earliest deadline, the first lane of equal ones."""
    period, placed, out = sum(shares), [0] * len(shares), []
    for turn in range(turns):
        due = min((-(-(n + 1) * period // s), i) for i, (n, s) in enumerate(zip(placed, shares)) if n * period // s <= turn)[1]
        placed[due] += 1
        out.append(due)
    return out


@pytest.mark.parametrize("sizes, weights", [((6400, 70, 10), (1, 1, 1)), ((900, 300, 5), (0.9, 0.0995, 0.0005))])
def test_sources_keep_to_their_weights_at_every_position(spark, sizes, weights):
    names = "abc"
    rows = [(i, names[k]) for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame([*rows], "doc_id bigint, source string").withColumn("position", F.lit("clash"))
    target = spark.createDataFrame(list(zip(names, map(float, weights))), "source string, weight double")
    out = mixing.mix_sources(docs, target).toPandas().sort_values("position")
    assert list(out.position) == list(range(len(out))) and len(out[["doc_id", "source"]].drop_duplicates()) == len(rows)
    blocks = out.source.to_numpy().reshape(-1, mixing.BLOCK_ROWS)
    assert (blocks == blocks[:, :1]).all()
    taken = np.array([blocks[:, 0] == n for n in names]).cumsum(axis=1)
    ideal = np.outer(np.array(weights) / sum(weights), np.arange(1, len(blocks) + 1))
    assert np.abs(taken - ideal).max() < 1 + 0.001 * len(blocks) * (min(weights) < 0.01)
    period = 1000 if min(weights) > 0.01 else 40_000
    shares = [max(1, round(period * w / sum(weights))) for w in weights]
    assert [names[i] for i in earliest_deadline_first(shares, len(blocks))] == list(blocks[:, 0])
    # Every source repeats all its rows before any of them comes a further time.
    for _, part in out.groupby("source"):
        assert part.epoch.is_monotonic_increasing and part.groupby("epoch").doc_id.nunique().iloc[:-1].eq(part.doc_id.nunique()).all()


def test_language_of_held_out_text(spark):
    # Made-up languages: words over different letters.
    def text(i):
        letters = ("abcdefg", "efghijk", "опрст")[i % 3]
        return " ".join("".join(random.Random(i * 99 + k).choices(letters, k=5)) for k in range(40))

    rows = spark.createDataFrame([(i, text(i), "pqr"[i % 3]) for i in range(300)], "doc_id bigint, text string, lang string")
    model = languages.learn_languages(rows.where("doc_id < 240"))
    got = languages.identify_languages(rows.where("doc_id >= 240"), model)
    assert got.where("lang = lang_pred").count() == 60 and got.where("lang_score BETWEEN 0 AND 1").count() == 60
    assert [model.predict(t) for t in (None, "", "12 ?!")] == [("und", 0.0)] * 3
    assert model.predict("x")[0] in "pqr" and languages.LanguageFilter({}).predict("abc") == ("und", 0.0)


def test_more_than_64_languages_are_learned(spark):
    # Made-up languages, each with its own letters.
    def text(i, seed):
        return " ".join("".join(random.Random(seed * 1000 + k).choices([chr(0x4E00 + 9 * i + j) for j in range(9)], k=5)) for k in range(60))

    rows = spark.createDataFrame([(i * 100 + k, text(i, k), f"l{i:03}") for i in range(70) for k in range(4)], "doc_id bigint, text string, lang string")
    got = languages.identify_languages(rows.where("doc_id % 100 = 3"), languages.learn_languages(rows.where("doc_id % 100 < 3")))
    assert got.where("lang = lang_pred").count() == 70


def test_little_labelled_text_still_gives_scores(spark):
    rows = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog", 1), (2, "zq!! xk## vv@@ jj%% ww^^", 0)], "doc_id bigint, text string, quality int")
    model = quality.learn_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert model.score("a quick brown fox and the lazy dog") > model.score("vv@@ xk## jj%% zq!!")


def test_texts_with_one_letter_pass_the_language_stage(spark):
    rows = [(i, prose(60, i), "x") for i in range(40)] + [(100, "A.", "x"), (101, "12 ?!", "x"), (102, None, "x"), (103, "жщ цю", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 100]


def test_quality_of_held_out_text(spark):
    rows = spark.createDataFrame([(i, prose(80, i) if i % 3 else prose(80, i).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)],
                                 "doc_id bigint, text string, quality int")
    model = quality.learn_quality(rows.select("doc_id", "text"), rows.where("doc_id < 450").select("doc_id", "quality"))
    got = quality.score_quality(rows.where("doc_id >= 450").union(spark.sql("SELECT 0L, CAST(null AS string), null")), model)
    assert got.where("(quality_score > 0.5) = (quality = 1)").count() >= 145
    assert got.where("quality_score BETWEEN 0 AND 1").count() == 151
    assert quality.learn_quality(rows, rows.where("quality = 1")).score("any text") == 0.5


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 400, dtype=np.uint64)
    a, b = rng.uniform(0.2, 9, 300), rng.uniform(0.2, 9, 300)
    x, y = np.zeros(400), np.zeros(400)
    x[:300], y[100:] = a, b
    want = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    got = np.mean(near_duplicates.dart_signature(elements[:300], a, 4000) == near_duplicates.dart_signature(elements[100:], b, 4000))
    assert abs(got - want) < 0.04
    same = near_duplicates.dart_signature(elements[:1]) == near_duplicates.dart_signature(elements[:1])
    assert same.all()


def test_near_duplicate_classes_equal_brute_force(spark, docs):
    edited = []
    for i in range(12):
        word = prose(100, i).split()
        edited += [(1000 + i * 10 + k, " ".join(w if j not in range(7, 7 + k) else "zz" for j, w in enumerate(word))) for k in range(0, 14, 4)]
    # One refrain 40, 36 and 5 times: only the first two are alike.
    edited += [(2000 + n, f"{prose(60, 900)} {' '.join([prose(30, 901)] * n)}") for n in (40, 36, 5)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id bigint, text string"))

    def weighted(text):
        word = re.findall("[a-z0-9]+", (text or "").lower())
        runs = Counter(tuple(word[i:i + 5]) for i in range(max(1, len(word) - 4))) if word else {}
        return {(run, k) for run, n in runs.items() for k in range(n.bit_length())}

    sets = {r.doc_id: weighted(r.text) for r in rows.collect()}
    parent = {i: i for i in sets}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert got == {i: top(i) for i in sets}
    assert (got[2040], got[2005]) == (2036, 2005)
    assert near_duplicates.near_duplicate_classes(rows.limit(0)).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None))))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(range(60)) | {100, 101, 102, 103})


def test_edges_of_a_group_of_near_copies_are_linked(spark):
    """Copies of one text with 1 to 4 words changed: many are unlike the middle of the group but like each other."""
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(240):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(1, 4)):
            words[at] = f"x{rng.randrange(3)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both) and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_pairs_in_a_large_template_family_are_linked(spark, monkeypatch):
    """1,200 texts on one template are at 0.7 to each other; each has one partner at 0.83, with which it shares more words."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 64)
    template = [f"t{i}" for i in range(144)]
    texts = [" ".join(template + [f"p{i // 2}x{k}" for k in range(14)] + [f"o{i}x{k}" for k in range(16)]) for i in range(1200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert got == {i: i - i % 2 for i in range(1200)}


def test_components_of_random_links_and_of_none(spark):
    rng = random.Random(8)
    links = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)] + [(1, i) for i in range(600, 900)] * 2
    label = {i: i for link in links for i in link}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {i: low if c == high else c for i, c in label.items()}
    table = spark.createDataFrame(links, "a bigint, b bigint")
    assert {r.id: r.component for r in components.connected_components(table).collect()} == label
    assert components.connected_components(table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 500: 500}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 6, axis=0) + rng.normal(size=(360, 16)) * 0.2
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [1.0, None]), (903, [float("nan")] * 16), (904, []), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), shard_rows=100).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(360)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert [(got[i].n_links, got[i].component_id) for i in range(900, 907)] == [(0, i) for i in range(900, 905)] + [(1, 905), (1, 905)]


def test_passages_are_found_with_edits_only_where_they_are(spark, docs):
    passage, other = prose(40, 1234), prose(40, 4321)
    edited = passage.replace(passage[50], "#", 2).upper()
    more = [(2000, f"{prose(50, 70)} {passage}, {prose(9, 71)}"), (2001, f"{prose(50, 72)} {edited}"), (2002, passage[:40])]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string")).withColumn("passages", F.lit(1))
    items = spark.createDataFrame([(1, passage), (2, other), (3, None), (4, "short")], "item_id bigint, text string")
    found = {r.doc_id: [(p.item_id, p.edits) for p in r.passages] for r in decontamination.find_passages(rows, items).collect()}
    assert found.pop(2000) == [(1, 0)] and found.pop(2001)[0][0] == 1 and not any(found.values())


@pytest.mark.parametrize("at", [20, 50, 80])
def test_passage_with_a_deleted_letter_ends_a_document(at):
    passage = prose(40, 1234)[:100].strip()
    text = f"{prose(50, 70)} {passage[:at]}{passage[at + 1:]}"
    found = decontamination.PassageIndex([(1, passage)]).find(text)
    assert [(f["item_id"], f["edits"]) for f in found] == [(1, 1)] and found[0]["end"] <= len(words.words_of(text))


def test_edits_of_a_banded_alignment():
    assert decontamination.fewest_edits(b"abcdef", b"xxabcdefxx", 1) == (0, 8)
    assert decontamination.fewest_edits(b"abcdef", b"xabxdefxxx", 1) == (1, 7)
    assert decontamination.fewest_edits(b"abcdef", b"xxxxxxxxxx", 2) is None


@pytest.mark.parametrize("ids", [[], [7], [255, 256, 0, 70_000, 49_407], list(np.random.default_rng(2).integers(0, 2**20, 5000))])
def test_token_levels_round_trip(ids):
    read = tokens.TokenIds(tokens.encode_levels(np.array(ids, np.uint32)))
    assert read.all().tolist() == ids and [read[i] for i in range(len(ids))] == ids


def test_token_documents_equal_the_tokenizer(spark, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(-1, "It's Ñandú;\r\n\tça 12a'b's <|endoftext|>x 日本語 İ \x1c!"), (-2, "é ﬁ")]
    start = 0
    got = {r.doc_id: r for r in tokens.token_ids_of(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for key, text in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), tokens.zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_encoder_gives_memory_back():
    def held():
        with open("/proc/self/smaps_rollup") as f:
            return int(re.search(r"Pss_Anon:\s+(\d+)", f.read())[1]) >> 10

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        encoder = tokens.WordEncoder(f.read())
    tokens.pa.default_memory_pool().release_unused()
    assert len(encoder.encode(["some words of a text " * 1000] * 1000)) == 1000
    after = held()
    tokens.pa.default_memory_pool().release_unused()
    assert after - held() < 20


def test_token_ids_follow_the_source_mix(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"text {i}", "a" if i < 700 else "b") for i in range(900)], "doc_id bigint, text string, source string")
    mix = mixing.mix_sources(rows, mixing.tempered_weights(rows)).orderBy("position").collect()
    corpus_pipeline.mixed_sources(spark, rows, "").write.parquet(f"{tmp_path}/mix")
    got = corpus_pipeline.token_ids(spark, spark.read.parquet(f"{tmp_path}/mix"), "").orderBy("start").collect()
    assert [r.doc_id for r in got] == [r.doc_id for r in mix]


def test_license_notices_with_errors(spark):
    # Made-up notices, some with spelling errors.
    texts = ["Under the MIT License.", "the GNU Generel Public Licence", "cc by cc by", "an apache-license", "mitlicense", "", None]
    got = [r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()]
    assert [[p.label for p in r.places] for r in got] == [["mit"], [], ["cc-by"] * 2, ["apache"], [], [], []]
    assert [(n.label, n.first_word, n.end_word, n.errors) for n in got[1].notices] == [("gpl", 1, 5, 2)]
    assert [r.n_words for r in got] == [4, 5, 4, 3, 1, 0, 0]


@pytest.mark.parametrize("length", [150, 230])
def test_excerpts_are_found_wherever_they_start(length):
    item = prose(120, 77)
    index = decontamination.PassageIndex([(5, item), (6, "one two"), (7, "?!")])
    for at in range(0, len(item) - length, 7):
        # Cut at words, so that the excerpt holds at least ``length`` characters of whole words.
        start, end = item.rfind(" ", 0, at) + 1, item.find(" ", at + length)
        if end > 0:
            found = index.find(f"{prose(30, at)} {item[start:end]} {prose(30, at + 1)}")
            assert [(f["item_id"], f["edits"]) for f in found] == [(5, 0)]
    assert [f["item_id"] for f in index.find("zero ONE, two!")] == [6] and index.find("one twofold") == []


def test_search_equals_an_alignment_of_every_stretch():
    def plain(item, text):
        """Fewest edits between the item and any stretch of the text, by one long alignment."""
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item):
            above, row = row, [i + 1]
            for j, d in enumerate(text):
                row.append(min(above[j] + (c != d), row[j] + 1, above[j + 1] + 1))
        return min(row)

    pick = random.Random(3)
    found = 0
    for seed in range(40):
        item = prose(14, seed)
        changed = list(item)
        for _ in range(pick.randint(0, 9)):
            changed[pick.randrange(len(changed))] = pick.choice(["", "x", "yz"])
        text = f"{prose(20, seed + 500)} {''.join(changed)} {prose(20, seed + 900)}"
        item_words, text_words = words.words_of(item).decode(), words.words_of(text).decode()
        edits, limit = plain(item_words, text_words), int(len(item_words) * decontamination.EDIT_SHARE)
        got = decontamination.PassageIndex([(1, item)]).find(text) if len(item_words) <= decontamination.WINDOW else None
        if got is not None:
            assert [g["edits"] for g in got] == ([edits] if edits <= limit else []), (seed, edits, limit)
            found += bool(got)
    assert found > 5


def test_long_repetitive_texts_take_seconds(spark):
    phrase = "the cat sat on the mat and "
    rows = [(1, phrase * 370_000), (2, "cc by " * 1_700_000), (3, phrase * 200 + "the end " + prose(40, 8))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    items = spark.createDataFrame([(1, phrase * 20), (2, (phrase * 9).replace("mat", "hat")), (3, prose(40, 8))], "item_id bigint, text string")
    start = time.monotonic()
    leaks = {r.doc_id: sorted(p.item_id for p in r.passages) for r in decontamination.find_passages(docs, items).collect()}
    assert leaks == {1: [1, 2], 2: [], 3: [1, 2, 3]}
    counts = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(docs).selectExpr("doc_id", "n_words", "size(places)", "array_max(places.first_word)").collect()}
    assert counts[2] == (3_400_000, 1_700_000, 3_399_998) and time.monotonic() - start < 120
