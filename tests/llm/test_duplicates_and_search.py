"""Near duplicates, benchmark search and Hamming search against brute force."""

import math
import random
from collections import Counter

import pytest

from shelfspark.llm import components, decontaminate, hamming_search, weighted_minhash
from shelfspark.llm.shingles import hashed_words, shingle_hashes


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


def test_near_duplicates_form_classes(spark):
    base = words(1, 300)
    edited = base[:150] + ["changed"] + base[151:]
    chained = edited[:40] + ["again"] + edited[41:]
    rows = [(5, " ".join(base)), (9, " ".join(edited)), (7, " ".join(chained)), (3, " ".join(words(2, 300))),
            (11, " ".join(base).upper() + "!"), (12, " ".join(base[:150] + words(3, 150))),
            (20, None), (21, ""), (30, "two words"), (31, "Two words."), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    found = {r["doc_id"]: r["class_id"] for r in weighted_minhash.near_duplicates(docs).collect()}
    assert found == {5: 5, 9: 5, 7: 5, 11: 5, 3: 3, 12: 12, 20: 20, 21: 20, 30: 30, 31: 30}
    kept = weighted_minhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {5, 3, 12, 20, 30, None}
    assert weighted_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_loose_group_and_copies_become_one_class(spark):
    base = words(4, 200)
    rows = [(i, " ".join(base)) for i in range(100)]
    for i in range(100, 300):
        copy, at = list(base), random.Random(i).randrange(190)
        copy[at:at + 3] = words(i, 3)
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r["class_id"] for r in weighted_minhash.near_duplicates(docs).collect()}
    assert classes == {0}


def test_close_pairs_in_a_loose_family_are_found(spark):
    # All texts share most of their words, but only each two neighbours are similar enough.
    base, rows = words(12, 300), []
    for i in range(400):
        pair, own = random.Random(i // 2), random.Random(1000 + i)
        text = list(base)
        for draw, edits in ((pair, 4), (own, 1)):
            for at in draw.sample(range(300), edits):
                text[at] = "".join(draw.choices("klmnop", k=6))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bags = weighted_minhash.WeightedShingles(weighted_minhash.rarity_levels(docs))
    known = [bags.bag(text) for _, text in rows]
    least = 0.85
    similar = [(a, b) for b in range(400) for a in range(b) if bags.similarity(known[a], known[b]) >= least]
    assert 150 < len(similar) < 250
    classes = {r["doc_id"]: r["class_id"] for r in weighted_minhash.near_duplicates(docs, least).collect()}
    assert [(a, b) for a, b in similar if classes[a] != classes[b]] == []
    assert len(set(classes.values())) > 150


def test_similar_bags_equal_brute_force():
    bags, draw = weighted_minhash.WeightedShingles({}), random.Random(13)
    base, texts = words(13, 60) * 2, []
    for _ in range(100):
        text = list(base)
        for at in draw.sample(range(120), draw.randrange(1, 7)):
            text[at] = "".join(draw.choices("klmnop", k=6))
        texts.append(text + text[:draw.randrange(30)])
    known = [bags.bag(" ".join(text)) for text in texts]
    alike = lambda a, b: bags.similarity(known[a], known[b]) >= 0.8
    links = list(zip(*weighted_minhash.similar_bags(known, 0.8)))
    assert links and all(alike(a, b) for a, b in links)
    root = list(range(100))
    for a, b in links:
        root = [root[a] if r == root[b] else r for r in root]
    assert all(root[a] == root[b] for a in range(100) for b in range(a) if alike(a, b))


def test_sampled_values_agree_as_often_as_the_texts_are_similar():
    bags = weighted_minhash.WeightedShingles({})
    agree, similar = 0, 0.0
    for seed in range(60):
        one = words(seed, 120)
        other = one[:90] + words(seed + 1000, 30)
        a, b = bags.bag(" ".join(one)), bags.bag(" ".join(other))
        agree += (bags.sample(*a[:2]) == bags.sample(*b[:2])).mean()
        similar += bags.similarity(a, b)
    assert abs(agree - similar) / 60 < 0.04


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (50, 51), (60, 60)], "a long, b long")
    roots = {r["id"]: r["root"] for r in components.component_roots(links).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {51: 50}


def test_benchmark_items_are_found_in_place(spark):
    item, other = words(7, 30), words(8, 20)
    edited = item[:14] + item[15:]
    docs = [(1, " ".join(words(9, 50) + item + words(10, 50))), (2, " ".join(words(11, 80))),
            (3, " ".join(other).upper() + "."), (4, None), (5, ""), (6, " ".join(item[:12])), (7, " ".join(item + other + item)),
            (8, " ".join(edited[:10]))]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, similarity double")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (2, " ".join(other)), (3, "too short"), (4, None)],
                                  "item_id long, text string")
    found = decontaminate.find_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(1, 1, 50), (3, 2, 0), (7, 1, 0), (7, 2, 30)}
    assert {r["doc_id"] for r in decontaminate.without_items(docs, items).collect()} == {2, 4, 5, 6, 8}
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_every_text_of_a_benchmark_is_searched_for(spark):
    texts = [" ".join(words(20 + i, 20)) for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (2, None), (3, None)}


def test_edited_benchmark_items_equal_brute_force():
    draw, missed, similar = random.Random(14), 0, 0
    items = [words(100 + i, draw.randrange(30, 90)) for i in range(40)]
    index = decontaminate.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)], {})
    for _ in range(100):
        for i, item in enumerate(items):
            text = list(item)
            for at in draw.sample(range(len(text)), max(1, len(text) // 40)):
                text[at] = "".join(draw.choices("klmnop", k=6))
            one, other = (Counter(shingle_hashes(hashed_words(" ".join(t), index.words)).tolist()) for t in (text, item))
            if index.similarity(one, other) >= 0.8:
                similar += 1
                missed += i not in [found[0] for found in index.search(" ".join(text), 0.8)]
    assert similar > 1000
    assert missed == 0


def test_edits_and_cuts_are_found_alike_in_one_pass_or_many(spark, monkeypatch):
    draw, common = random.Random(15), words(60, 12)
    # Half of each item is a passage that many items share.
    items = [common + words(200 + i, draw.randrange(12, 60)) for i in range(30)]
    texts = []
    for item in items:
        edited = list(item)
        edited[draw.randrange(len(item))] = "changed"
        for text in (item[:-1], item[2:], edited, item):
            texts += [text, words(draw.randrange(999), 40) + text + words(draw.randrange(999), 9_000 if text is item else 5)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {tuple(r) for r in decontaminate.find_items(docs, benchmark).collect()}
    monkeypatch.setattr(decontaminate, "ITEM_BYTES_PER_PASS", 2_500)
    assert {tuple(r) for r in decontaminate.find_items(docs, benchmark).collect()} == found

    counts = Counter(s for item in items for s in set(zip(*(item[i:] for i in range(5)))))
    def similarity(window, item):
        one, other = (Counter(zip(*(t[i:] for i in range(5)))) for t in (window, item))
        weight = lambda bag: sum(n / (1 + math.log(counts[s])) if s in other else n for s, n in bag.items())
        return weight(one & other) / weight(one | other)

    expected = set()
    for doc, text in enumerate(texts):
        for i, item in enumerate(items):
            size = min(len(item), len(text))
            if len(set(item) & set(text)) > 12 and max(similarity(text[at:at + size], item)
                                                       for at in range(min(len(text) - size, 200) + 1)) >= 0.8:
                expected.add((doc, i))
    assert {(r[0], r[1]) for r in found} == expected
    assert len(expected) > 6 * len(items)


@pytest.mark.parametrize("k", [3, 10])
def test_nearest_codes_equal_brute_force(spark, k):
    draw = random.Random(k)
    centre = draw.getrandbits(63)
    codes = [(i, centre ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63))) for i in range(200)]
    codes += [(i, centre) for i in range(200, 260)] + [(300, None)]
    frame = spark.createDataFrame([(i, c, 1) for i, c in codes], "id long, code long, distance int")
    found = {}
    for r in hamming_search.nearest(frame, frame.where("id % 50 = 0"), k).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["id"]))
    known = {i: c for i, c in codes if c is not None}
    assert set(found) == {0, 50, 100, 150, 200, 250}
    for query, got in found.items():
        nearest = sorted(((known[query] ^ c).bit_count(), i) for i, c in known.items())[:k]
        assert [(d, i) for _, d, i in sorted(got)] == nearest
    assert hamming_search.nearest(frame.limit(0), frame.limit(0), k).count() == 0
    assert hamming_search.nearest(frame.limit(0), frame, k).count() == 0


def test_scattered_codes_equal_brute_force(spark):
    # Neighbours of unrelated codes lie far away, so the search has to grow its radius several times.
    draw = random.Random(5)
    codes = {i: draw.getrandbits(64) - (1 << 63) for i in range(3_000)}
    frame = spark.createDataFrame(list(codes.items()), "id long, code long")
    found = {}
    for r in hamming_search.nearest(frame, frame.where("id % 300 = 0"), 5).collect():
        found.setdefault(r["query_id"], []).append((r["distance"], r["id"]))
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert {q: sorted(got) for q, got in found.items()} == {
        q: sorted((apart(codes[q], c), i) for i, c in codes.items())[:5] for q in range(0, 3_000, 300)}


def test_sign_codes_fold_long_vectors(spark):
    draw = random.Random(6)
    vectors = [[draw.uniform(-1, 1) for _ in range(n)] for n in (0, 3, 64, 70, 200)] + [None, [None, 1.0, -1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>")
    for row in frame.select("id", hamming_search.sign_code(frame["vector"]).alias("code")).collect():
        vector = vectors[row["id"]]
        if vector is None:
            assert row["code"] is None
        else:
            sums = [sum(x or 0.0 for x in vector[i::64]) for i in range(64)]
            assert row["code"] % (1 << 64) == sum(1 << i for i, total in enumerate(sums) if total > 0)
