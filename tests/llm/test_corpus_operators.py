"""The corpus operators against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripkit.llm.byte_bpe import byte_bpe
from tripkit.llm.decontamination import find_contamination
from tripkit.llm.embedding_duplicates import embedding_duplicates, linked_pairs
from tripkit.llm.frequent import join_dealt
from tripkit.llm.language import UNDETERMINED, identify_languages, learn_languages
from tripkit.llm.licenses import NOTICES, scan_licenses
from tripkit.llm.near_duplicates import near_duplicates
from tripkit.llm.packing import _step, fill, improve, pack
from tripkit.llm.personal_data import KINDS, find_personal_data, mask_personal_data
from tripkit.llm.quality import learn_quality, score_quality
from tripkit.llm.repeated_passages import equal_suffixes, remove_repeated_passages
from tripkit.llm.tiles import connecting_links
from tripkit.llm.token_counts import count_tokens

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain".split()
ODD = [None, "", "  \n", "one", "é ü 😀", "x" * 5000]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, t, "a", 1, 2.0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, content int, tokens double")


def smallest_reachable(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_the_comparison_of_all_pairs(spark, width):
    rng = random.Random(width)
    base = [prose(rng, 80) for _ in range(6)]
    texts = ODD + base + base[:2]
    for text in base:
        for changes in (1, 2, 3, 4, 9):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(len(texts), links)
    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(table(spark, texts), width=width).collect()}
    assert got == {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}


def shingle_sets(texts, width=5):
    split = [text.split() for text in texts]
    return [{tuple(words[k : k + width]) for k in range(len(words) - width + 1)} for words in split]


def test_near_duplicates_are_complete_where_nodes_branch_and_clumps_are_dealt(spark):
    """Two templates with many copies each, and chains of texts that are near only to the next one."""
    rng = random.Random(8)
    texts = []
    for _ in range(2):
        template = prose(rng, 120).split()
        for _ in range(90):
            words = list(template)
            for _ in range(rng.choice((1, 1, 2, 5, 6))):
                words[rng.randrange(120)] = f"own{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    for _ in range(5):
        words = prose(rng, 120).split()
        for _ in range(12):
            words = words[9:] + prose(rng, 9).split()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = shingle_sets(texts)
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(len(texts), links)
    assert 7 < len(set(root)) < len(texts)
    found = near_duplicates(table(spark, texts), node=12, clump=10).collect()
    assert {r["id"]: r["component_id"] for r in found} == dict(enumerate(root))


def test_rows_of_a_large_group_that_leaders_connect_do_not_meet_again(spark):
    """Of 3000 rows in one group all but 40 are alike; the others pair up. Comparisons stay far below all pairs."""
    compared = []

    def compare(dealt):
        rows = [r.asDict() for r in dealt.collect()]
        tiles = {}
        for r in rows:
            tiles.setdefault(r["tile"], []).append(r)
        compared.append(sum(len(t) ** 2 for t in tiles.values()))
        links = set()
        for tile in tiles.values():
            kinds = {}
            for r in tile:
                kinds.setdefault((r["g"], 0 if r["id"] >= 40 else r["id"] // 2 + 1), []).append(r["id"])
            links |= {(ids[0], other) for ids in kinds.values() for other in ids[1:]}
        return spark.createDataFrame(sorted(links), "a long, b long")

    rows = spark.range(3000).selectExpr("id", "1L AS g").union(spark.range(3000, 3010).selectExpr("id", "2L AS g"))
    links = connecting_links(rows, "g", "id", 100, compare).collect()
    root = smallest_reachable(40, [(r["a"], r["b"]) for r in links if r["b"] < 40])
    assert root == [k - k % 2 for k in range(40)]
    assert len({r["b"] for r in links if 40 <= r["a"] < 3000} | {r["a"] for r in links if 40 <= r["a"] < 3000}) == 2960
    assert sum(compared) < 3000**2 / 10


def test_embeddings_link_as_all_pairs_do_in_tiles_of_any_size(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    vectors = [(centres[k % 8] + 0.22 * rng.normal(size=16)).tolist() for k in range(90)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(k, v, None if k == 5 else k % 2) for k, v in enumerate(vectors)]
    good = [k for k, v, label in rows if label is not None and k < 92]
    unit = {k: np.array(vectors[k]) / np.linalg.norm(vectors[k]) for k in good}
    links = [(a, b) for a in good for b in good if a < b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    assert len(links) > 50
    root = smallest_reachable(len(rows), links)
    expected = {k: (sum(k in x for x in links), root[k], root[k] == k) for k in range(len(rows))}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for tile in (4096, 20):
        got = {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_duplicates(df, tile=tile).collect()}
        assert got == expected


def test_quantised_products_never_lose_a_pair():
    vectors = np.random.default_rng(1).normal(size=(300, 3)) * np.logspace(-30, 30, 300)[:, None]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.9, 1))
    assert set(zip(*linked_pairs(vectors, 0.9, step=64), strict=True)) == set(zip(a, b, strict=True))


@pytest.mark.parametrize("block_bytes", [4_000_000, 200])
def test_contamination_marks_words_inside_windows(spark, block_bytes):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (20, 30, 4, 13)] + [None, "", "..."]
    texts = [*ODD, prose(rng, 50) + " " + items[0].upper() + "!", items[2] + ", " + prose(rng, 400), " - ".join(items[1].split()[3:17]), items[3]]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for k, item in enumerate(items):
        words = find(item)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(k))
    expected = {}
    for k, text in enumerate(texts):
        words, hit, names = find(text), set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= own
        expected[k] = (len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_contamination(table(spark, texts), benchmark, block_bytes=block_bytes).collect()
    assert {r["id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found} == expected
    assert sum(x[3] for x in expected.values()) == 3


def test_dealt_join_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(k, 1 if k % 3 else k % 50) for k in range(900)] + [(900, None)], "id long, key long")
    facts = rows.where("key <> 6").groupBy("key").count().selectExpr("key", "count AS uses", "key * 2 AS told")
    dealt = join_dealt(rows, facts, ["key"], ["id"], busiest=3, parts=4)
    plain = rows.join(facts.drop("uses"), "key")
    assert sorted(map(tuple, dealt.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))


def test_repeated_passages_go_and_all_else_stays(spark):
    rng = random.Random(9)
    shared, long = prose(rng, 50), prose(rng, 90)
    texts = [*ODD, "ab" * 150, prose(rng, 60) + shared + prose(rng, 9), shared[20:280] + "!", long, long, long[:150] + "?" + long[150:], shared[:199]]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for at in range(len(text) - 199):
            seen[text[at : at + 200]] = seen.get(text[at : at + 200], 0) + 1
    expected = {}
    for k, text in enumerate(data):
        gone = set()
        for at in range(len(text) - 199):
            if seen[text[at : at + 200]] > 1:
                gone |= set(range(at, at + 200))
        kept = bytes(c for at, c in enumerate(text) if at not in gone)
        expected[k] = (len(text), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest())
    found = remove_repeated_passages(table(spark, texts)).collect()
    assert {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected


def test_sorted_suffixes_with_equal_beginnings_are_found():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[2000:2100] = data[100:200]
    for length in (8, 11, 40):
        at = rng.permutation(len(data) - length + 1)
        order, group = equal_suffixes(data, at, length)
        strings = [data[k : k + length].tobytes() for k in at]
        found = [strings[k] for k in order]
        assert found == sorted(s for s in strings if strings.count(s) > 1)
        assert group.tolist() == [sorted(set(found)).index(s) for s in found]
    assert equal_suffixes(data[:0], at[:0], 8)[0].size == 0


def test_personal_data_has_its_forms_and_what_surrounds_them(spark):
    texts = [None, "", "a@b.c@d.e 1.2.3.4.5.6.7.8 256.1.1.1", "é 4111 1111 1111 1111 or +1 (988) 555-2485", "nothing 12 here"]
    texts += [f"member user{k}@site.example joined" for k in range(9)] + ["member QX77-1204 joined", "version 20240101 of it"]
    rows = {r["id"]: r for r in find_personal_data(table(spark, texts)).collect()}
    assert [[tuple(s) for s in rows[2][k]] for k in KINDS] == [[(0, 5)], [(10, 17), (18, 25)], [], []]
    assert [[tuple(s) for s in rows[3][k]] for k in KINDS] == [[], [], [(2, 21)], [(25, 42)]]
    assert [tuple(s) for s in rows[14]["identifiers"]] == [(7, 16)]
    assert not rows[15]["identifiers"] and not rows[4]["identifiers"]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(table(spark, texts)).collect()}
    assert masked[0] is None and masked[3] == "é <CARD> or <PHONE>" and masked[14] == "member <ID> joined" and masked[4] == texts[4]


def test_every_form_of_personal_data_teaches_both_sides(spark):
    texts = [f"member {w}@site.example, {w}" for w in WORDS[:9]] + [f"dial +1 (743) 555-382{k} {w}" for k, w in enumerate(WORDS[:9])]
    texts += [f"{w} +1 (988) 555-248{k} answers" for k, w in enumerate(WORDS[:9])]
    texts += ["member QX77-1204 left", "dial EXT-77120 now", "then ZZ-90817 answers", "take ROOM-4410 instead"]
    rows = {r["id"]: [tuple(s) for s in r["identifiers"]] for r in find_personal_data(table(spark, texts)).collect()}
    assert [rows[k] for k in range(27, 31)] == [[(7, 16)], [(5, 14)], [(5, 13)], []] and not any(rows[k] for k in range(27))


def test_license_lines_match_their_notice(spark):
    texts = [*ODD, "Some text.\nLICENSED under the apache license - version 2.0\nmore", "All rights of way are reserved for others today", NOTICES[4][1]]
    templates = spark.createDataFrame(NOTICES, "license string, notice string")
    found = sorted((r["id"], r["line"], r["license"]) for r in scan_licenses(table(spark, texts), templates).collect())
    assert found == [(6, 1, "Apache-2.0"), (8, 0, "GPL-2.0")]


def test_licence_texts_match_across_lines_and_within_them(spark):
    texts = dict(NOTICES)  # the last and longest notice of each licence
    wrapped = [" * " + line for line in textwrap.wrap(texts["MIT"], 76)]
    rows = [
        "Some code\n\n" + "\n".join(wrapped) + "\n\nint main", texts["MIT"].replace("AUTHORS OR ", ""), textwrap.fill(texts["BSD-3-Clause"], 80),
        "Copyright 2020 Example Inc. All rights reserved.", textwrap.fill(texts["GPL-3.0"], 70), "The rights of all were reserved.",
        "Released under the MIT\nLicense. " + prose(random.Random(1), 900) + "\nLicensed under CC BY 4.0. All rights reserved.",
    ]
    templates = spark.createDataFrame(NOTICES, "license string, notice string")
    found = sorted(scan_licenses(table(spark, rows), templates).collect())
    assert [(r["id"], r["line"], r["license"]) for r in found] == [
        (0, 2, "MIT"), (1, 0, "MIT"), (2, 0, "BSD-3-Clause"), (3, 0, "Proprietary"), (4, 0, "GPL-3.0"),
        (6, 0, "MIT"), (6, 2, "CC-BY-4.0"), (6, 2, "Proprietary"),
    ]
    assert found[0]["notice"] == "\n".join(wrapped)[3:] and found[0]["similarity"] == 1 and 0.98 < found[1]["similarity"] < 1
    assert found[3]["notice"] == "All rights reserved." and found[5]["notice"] == "Released under the MIT\nLicense."


def test_tokens_are_counted_once_and_packed_without_gaps(spark, tmp_path):
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    texts = [*ODD, "it's <|endoftext|> so", prose(rng, 700), prose(rng, 30), prose(rng, 30).replace(" ", "\n ")]
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    for _ in range(2):
        got = count_tokens(table(spark, texts), path, str(tmp_path / "cache"))
        assert {r["id"]: r["n_tokens"] for r in got.collect()} == expected
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len(texts) - 2  # null and blank texts are one content

    path = os.path.join(folder, "byte_bpe_50k.json")
    library, lengths, places = Tokenizer.from_file(path), {}, {}
    for r in pack(table(spark, texts), path, capacity=256).collect():
        lengths[r["id"]] = lengths.get(r["id"], 0) + r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert lengths == {k: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in enumerate(texts)}
    for own in places.values():
        assert all(sum(n for at, n in own if at < offset) == offset for offset, _ in own) and sum(n for _, n in own) <= 256


def test_local_search_empties_bins_that_exchanges_can_empty():
    lengths = np.array([6, 4, 5, 3, 2])
    improved = improve(lengths, np.array([0, 1, 1, 0, 2]), 10)
    assert improved.max() == 1 and np.bincount(improved, lengths).max() <= 10
    assert fill(np.zeros(0, np.int64), 10)[0].size == 0


def test_two_documents_of_a_bin_with_many_go_for_one_elsewhere():
    # Only the last two of the first bin's documents, of the same length, fit in place of another one.
    lengths, bins = np.array([2] * 10 + [9, 9] + [17, 82]), np.array([0] * 12 + [1, 1])
    given, taken, target = _step(lengths, bins, np.array([38, 99]), 0, 100)
    assert (sorted(given), list(taken), target) == ([10, 11], [12], 1)
    rng = np.random.default_rng(2)
    for top in (30, 60, 99):
        lengths = rng.integers(1, top, 300)
        bins, offsets = fill(lengths, 100)
        fills = np.bincount(bins, lengths)
        assert fills.max() <= 100 and fills.min() > 0 and np.all(offsets + lengths <= fills[bins])


def test_only_contents_without_a_stored_count_are_encoded(spark, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "cache")
    texts = ["one two", "one  two", "three " * 40, "x" * 500, None]
    first = count_tokens(table(spark, texts * 30), path, cache).count()
    second = {r["id"]: r["n_tokens"] for r in count_tokens(table(spark, [*texts, "four"]), path, cache).collect()}
    assert first == 150 and second[0] == second[1] == 2 and second[2] == 40 and second[4] == 0 and second[5] == 1
    assert spark.read.parquet(cache).count() == 5


def test_languages_and_quality_are_learned(spark):
    rng = random.Random(4)
    own = {"aa": "thing house water stone bread light".split(), "bb": "zulo kepa mirro vanta polli sergu".split()}
    rows = [(k, " ".join(rng.choice(own[lang]) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = {r["id"]: r for r in identify_languages(docs, learn_languages(docs.where("doc_id % 4 <> 2"))).collect()}
    assert all(found[k]["language"] == lang for k, _, lang in rows)
    assert [found[k]["language"] for k in (900, 901)] == [UNDETERMINED] * 2
    nothing = identify_languages(docs, learn_languages(docs.where("false"))).select("language").distinct().collect()
    assert [r[0] for r in nothing] == [UNDETERMINED]

    labels = spark.createDataFrame([(k, int(lang == "aa")) for k, _, lang in rows], "doc_id long, quality int")
    scored = {r["id"]: r for r in score_quality(docs, learn_quality(docs, labels.where("doc_id % 3 <> 1"))).collect()}
    assert all(scored[k]["predicted"] == int(lang == "aa") for k, _, lang in rows)
    assert 0 <= scored[900]["score"] <= 1


def test_languages_of_many_copies_are_learned(spark):
    rng = random.Random(6)
    own = {"aa": "thing house water stone bread light".split(), "bb": "zulo kepa mirro vanta polli sergu".split()}
    texts = {lang: [" ".join(rng.choice(own[lang]) for _ in range(30)) for _ in range(n)] for lang, n in (("aa", 3), ("bb", 60))}
    rows = [(text, "aa") for text in texts["aa"] for _ in range(400)] + [(text, "bb") for text in texts["bb"]]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=6)
    found = identify_languages(table(spark, texts["aa"] + texts["bb"]), model).orderBy("id").collect()
    assert [r["language"] for r in found] == ["aa"] * 3 + ["bb"] * 60


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs, templates = table(spark, ["x"]).where("false"), spark.createDataFrame(NOTICES, "license string, notice string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        near_duplicates(docs), find_contamination(docs, benchmark), remove_repeated_passages(docs), find_personal_data(docs),
        scan_licenses(docs, templates), pack(docs, os.path.join(folder, "byte_bpe_50k.json")),
        count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"), str(tmp_path / "cache")),
        embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ):
        assert result.count() == 0


def test_long_white_space_is_encoded_as_the_tokenizer_file_says():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for text in ("a" + " " * 100_007 + "b c", "\n" * 100_001, " " * 100_003 + "\n" + "x" + " " * 100_010):
        assert byte_bpe(path).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(byte_bpe(path).encode("a" + " " * 2_000_000 + "b")) > 2


def test_personal_data_in_a_long_list_of_numbers_is_found_at_its_place(spark):
    numbers = [f"n{k} a{k}@b.example" if k % 700 == 0 else f"n{k}x" for k in range(20_000)]
    text = " ".join(numbers)
    [found] = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [text[s["start"]:s["end"]] for s in found["email"]] == re.findall(r"a[0-9]+@b.example", text)
