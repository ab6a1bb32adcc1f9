"""The corpus operators on small tables with odd rows; most are compared with a plain version."""

import hashlib
import random
from collections import Counter

import pytest

from ordermart.llm import (
    decontamination, fingerprints, licences, lines, mixing, near_duplicates, passages, secrets, sharding, toxicity,
)
from ordermart.llm.components import components
from ordermart.llm.licence_texts import TEXTS

SCHEMA = "doc_id long, text string, source string, shard string, n_words string, size string"
#: Made-up words.
WORDS = [a + b for a in ("ka", "lo", "mi", "su", "té", "ro") for b in ("ban", "der", "fil", "gus", "hom", "pra", "vi")]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id: NULL, empty and blank ones, copies, near copies, shared passages and a long one."""
    base, shared = prose(120, 1), prose(30, 2)
    line = "This made-up line is repeated by many of the documents"
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "one", 5: base, 6: base, 7: base + " end", 8: prose(60, 3)}
    texts |= {10 + i: f"{prose(40, 10 + i)} {shared}\n  {line.upper() if i % 2 else line} \n{prose(5, 90 + i)}" for i in range(8)}
    texts |= {30: "x y " * 60, 31: prose(20_000, 4), 32: f"{prose(9, 5)} {prose(9, 5)} {prose(9, 5)} {prose(9, 5)}"}
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "x", "x", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_an_edit_and_not_other_texts(docs, empty, texts):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, follower = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + follower[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
    assert rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1
    assert 0.3 < rows[31].near_edited < 0.7 and rows[8].near_next < 0.1
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_repeated_lines_stay_in_the_last_document_only(docs, empty, texts):
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert {i for i, r in rows.items() if r.n_dropped} == set(range(10, 17))
    assert rows[17].text == texts[17] and rows[10].text == "\n".join(texts[10].split("\n")[::2])
    assert rows[0].text == "" and rows[0].n_lines == 1 and rows[10].source == "b"
    assert lines.drop_repeated_lines(empty).count() == 0


def test_repeated_lines_are_the_same_without_a_broadcast(docs, monkeypatch):
    want = sorted(map(tuple, lines.drop_repeated_lines(docs).select("doc_id", "text", "n_dropped").collect()))
    monkeypatch.setattr(lines, "BROADCAST_KEYS", 0)
    assert sorted(map(tuple, lines.drop_repeated_lines(docs).select("doc_id", "text", "n_dropped").collect())) == want


def test_passages_match_a_plain_scan(docs, empty, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        want[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == want and want[6][2] == 120 and want[30][2] > 0
    assert passages.drop_repeated_passages(empty).count() == 0


def test_a_copy_read_by_another_task_goes_entirely(spark):
    # The windows of this text are judged in an order that comes back to the middle of a longer passage.
    text = prose(60, 2829)
    two = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").repartitionByRange(2, "doc_id")
    got = passages.drop_repeated_passages(two).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {1: (text, 0), 2: ("", 60)}


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.without_near_duplicates(empty).count() == 0


def test_chains_of_near_copies_are_one_group(spark):
    words = prose(200, 6).split()
    chain = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(20)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in got.collect()} == {0}


@pytest.mark.parametrize("task_links", [1000, 30])
def test_components_of_chains_and_stars(spark, task_links):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, i) for i in range(1001, 1020)] + [(1000, 1001), (7, 7), (-5, -5)]
    found = components(spark.createDataFrame(links, "a long, b long"), task_links)
    want = {i: 1 for i in range(1, 301)} | {i: 1000 for i in range(1000, 1020)} | {-5: -5}
    assert sorted((r.id, r.component) for r in found.collect()) == sorted(want.items())


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_are_found_in_other_case_and_punctuation(spark, docs, empty):
    item, other = prose(40, 7), prose(40, 8)
    items = spark.createDataFrame([(1, item, "x"), (2, other, "x"), (3, None, "x"), (4, "", "x")],
                                  "item_id long, text string, source string")
    leaky = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(90, f"{prose(30, 9)} {item.upper().replace(' ', ', ')}! {prose(9, 1)}"), (91, other[:60])], "doc_id long, text string"))
    assert [(r.doc_id, r.item_id, r.first_word) for r in decontamination.leaks(leaky, items).collect()] == [(90, 1, 30)]
    assert decontamination.without_leaks(leaky, items).count() == leaky.count() - 1
    assert decontamination.leaks(empty, items).count() == 0


def test_targets_stop_at_twice_a_source_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 300), (None, 600)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 200 and got["b"] == 600 and got[None] == pytest.approx(700)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.schedule(docs, block_words=50).collect()
    taken, size = Counter(), {}
    for r in rows:
        taken[r.source] += r.n_words
        size[r.doc_id] = size.get(r.doc_id, 0) + r.n_words
    assert all(abs(taken[r.source] - r.target) <= 1 for r in rows)
    assert all(size[r.doc_id] <= 2 * r.size for r in rows) and len(size) == docs.count()
    assert mixing.schedule(empty).count() == 0 and set(mixing.mixed_documents(docs).columns) == set(docs.columns)


def test_shards_are_even_and_keep_copies_together(spark, docs, empty):
    rows = [(i, f"text {i // 5}") for i in range(203)] + [(300 + i, "hot") for i in range(101)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 16).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == 304 and max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 16
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    spread = {g: len({r.shard for r in got if r.doc_id // 5 == g}) for g in range(40)}
    assert sum(n == 1 for n in spread.values()) >= 30
    assert sharding.with_shards(docs.union(docs), 4).count() == 2 * docs.count()
    assert sharding.balanced_shards(empty, 4).count() == 0


@pytest.mark.parametrize("large_part", [1 / 64, 1])
def test_copies_share_a_shard_beside_a_group_larger_than_shards(spark, monkeypatch, large_part):
    monkeypatch.setattr(sharding, "LARGE_PART", large_part)
    texts = ["hot"] * 534 + [f"pair {i // 2}" for i in range(800)] + [f"text {i}" for i in range(266)]
    got = sharding.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 16).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, n) for s in range(16) for n in range(100)]
    spread = {}
    for r in got:
        spread.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(spread.pop("hot")) == 6 and all(len(shards) == 1 for shards in spread.values())


def test_toxic_words_are_learned_with_gaps(docs):
    # Made-up insults.
    toxic = [f"{prose(30, 200 + i)} {['grobnik', 'splurfo', 'grobnikel'][i % 3]} {prose(10, i)}" for i in range(60)]
    model = toxicity.train(toxic, [prose(40, 500 + i) for i in range(120)])
    bad = [model.score(f"{prose(20, 900 + i)} {w}") for i, w in enumerate(("grobnik", "g-r-o-b-n-i-k", "g r o b n i k", "groxbnik"))]
    assert min(bad) >= toxicity.TOXIC
    assert max(model.score(prose(40, 700 + i)) for i in range(40)) < toxicity.TOXIC
    assert model.score(None) == model.score("") < toxicity.TOXIC and toxicity.train([], ["a"]).score("grobnik") < 0.5
    assert docs.filter(toxicity.toxicity(docs, model) >= toxicity.TOXIC).count() == 0


def test_licences_match_as_a_whole_or_by_a_notice(spark, empty):
    mit = "MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + TEXTS["MIT"].upper().replace("\n", " \r\n")
    rows = [(1, mit), (2, "some words\nReleased under the MIT Licence.\nmore"), (3, None), (4, ""), (5, TEXTS["MIT"] + " not")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, None, "MIT"), (2, 1, "MIT")]
    assert licences.find_licences(empty, licences.known_licences(spark)).count() == 0


def test_whole_licences_are_found_from_a_folder_of_files(spark, tmp_path):
    # A made-up licence.
    text = "Sample Licence\n\nYou may read this work.\nYou may copy it, too.\n"
    (tmp_path / "Sample-1.0.txt").write_text(text)
    known = licences.known_licences(spark, more=licences.licence_files(spark, str(tmp_path)))
    docs = spark.createDataFrame([(1, text.upper()), (2, TEXTS["ISC"]), (3, text + "not")], "doc_id long, text string")
    found = licences.find_licences(docs, known).collect()
    assert sorted(map(tuple, found)) == [(1, None, "Sample-1.0"), (2, None, "ISC")]


def test_forest_tells_secrets_from_digests(spark, empty):
    # Invented credentials and digests.
    made = [(i, hashlib.sha1(str(i).encode()).hexdigest()) for i in range(200)]
    rows = [(i, f"some words {'token = ' if i % 2 else 'commit '}{v} more") for i, v in made] + [(900, None), (901, "")]
    found = secrets.findings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.value) for r in found.collect() if len(r.value) == 40} == set(made)
    labelled = found.filter("doc_id < 100").selectExpr("*", "double(doc_id % 2 = 1 AND length(value) = 40) AS secret")
    model = secrets.train(labelled)
    judged = secrets.judge(found, model).filter("secret").collect()
    assert sorted((r.doc_id, r.value) for r in judged) == [(i, v) for i, v in made if i % 2]
    assert secrets.judge(secrets.findings(empty), model).count() == 0
    docs = spark.createDataFrame([*rows, *rows[:3], (None, rows[0][1]), (-1, None), (-2, "")], "doc_id long, text string")
    every = secrets.judge(secrets.findings(docs), model).filter("secret")
    assert sorted(map(str, secrets.leaked(docs, model).collect())) == sorted(map(str, every.collect()))


def test_secrets_are_candidates_wherever_they_stand_in_a_word(spark):
    # Invented credentials.
    key = hashlib.md5(b"made up").hexdigest()
    rows = [
        (f'a {{"token":"{key}","user":"bob"}} b', key, 'a {"token":"', "user"),
        (f"https://example.com/a?api_key={key}&lang=en", key, "https://example.com/a?api_key=", "lang"),
        (f'token="{key}";ttl=60', key, 'token="', "ttl"),
        ("password=kuTrewop; next", "kuTrewop", "password=", "next"),
        ("a:b:c:d:e0Fg==", "e0Fg==", "b:c:d:", ""),
    ]
    found = secrets.findings(spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "doc_id long, text string"))
    got = {(r.doc_id, r.value, r.before.strip(), r.after) for r in found.collect()}
    assert {(i, *r[1:]) for i, r in enumerate(rows)} <= got
