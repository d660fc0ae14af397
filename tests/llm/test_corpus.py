"""Corpus operators against brute-force versions, round trips and held-out labels."""

import collections
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gigspark.llm import (decontamination, language, near_duplicates, packing, quality_model, quality_rules, queries,
                          repeated_passages, sharding, surrogates, url_filter)

DOCS = "doc_id long, text string"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def without_earlier(docs, size=50):
    """What is left of each text, by looking up every passage."""
    first, left = {}, {}
    for i, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - size + 1):
            first[data[p:p + size]] = min(first.get(data[p:p + size], i), i)
    for i, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - size + 1):
            if first[data[p:p + size]] < i:
                gone[p:p + size] = True
        left[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return left


@pytest.mark.parametrize("bucket_bytes", [12 << 20, 500])
def test_repeated_passages_match_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    common = words(30, 0)
    docs = [(i, f"{words(i % 5 * 9, i)} {common[i % 7:]} {words(8, i + 99)}") for i in range(40)]
    docs += [(50, docs[3][1]), (51, "z" * 200), (52, "z" * 49), (53, "zz" * 60), (54, None), (55, "")]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(spark.createDataFrame(docs, DOCS)).collect()}
    want = without_earlier(docs)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes - r.n_removed == len(want[i]) for i, r in got.items())


def test_long_rules_of_one_character_are_compared_to_their_end(spark):
    docs = []
    for c in map(chr, range(33, 127)):
        docs += [(len(docs), c * 200), (len(docs) + 1, c * 150 + " " + c * 49)]
    got = repeated_passages.without_repeats(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == without_earlier(docs)


def test_large_groups_lose_no_link(spark, monkeypatch):
    # Each text is similar to the next one only, while all share most of their words.
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(words[:150] + words[150 + 14 * i:200 + 14 * i]), None) for i in range(24)]
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", 1)
    monkeypatch.setattr(near_duplicates, "SKETCHES", 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == {0}


def test_classes_of_a_large_group_are_joined_by_few_links():
    rng, base = random.Random(5), [f"w{i}" for i in range(150)]
    texts = [" ".join(w if rng.random() > 0.025 else f"edit{rng.random()}" for w in base) for _ in range(60)]
    runs, at = near_duplicates.labelled_runs(pa.array(texts))
    own = [runs[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def joined(pairs):
        label = list(range(60))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return [label.index(x) for x in label]

    similar = [(a, b) for a in range(60) for b in range(a) if near_duplicates.aligned_share(own[a], own[b]) >= near_duplicates.SIMILARITY]
    cell = pa.table({"text": texts * 2, "class": [*range(60)] * 2, "apart": [True] * 60 + [False] * 60})
    links = list(zip(*near_duplicates._linked_classes(cell).to_pydict().values(), strict=True))
    assert joined(links) == joined(similar) and len(set(joined(similar))) > 1
    assert len(links) < 60 < len(similar)


def test_near_duplicates_form_classes(spark):
    base = [words(150, i) for i in range(4)]
    edited = base[0].split()
    edited[70] = "changed"
    rows = [(1, base[0]), (2, " ".join(edited)), (3, base[0].upper() + "!"), (4, base[1]), (5, base[1]),
            (6, base[2]), (7, base[3]), (8, base[3][:300] + words(90, 9)), (9, None), (10, None)]
    # A group of edited copies larger than what is compared in full.
    for i in range(30):
        copy = base[2].split()
        copy[i * 5] = f"edit{i}"
        rows.append((100 + i, " ".join(copy)))
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, **{100 + i: 6 for i in range(30)}}


def test_benchmark_passages_are_found_with_edits(spark):
    item = words(40, 1)
    changed = item[:30] + "#" + item[31:60] + item[62:]
    docs = [(1, words(60, 2) + " " + item), (2, changed.upper()), (3, words(50, 3) + item[:50] + words(50, 4)), (4, words(90, 5)),
            (5, item[60:190]), (6, None), (7, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    frame = spark.createDataFrame(docs, DOCS)
    found = decontamination.contaminated_documents(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7), (5, 7)}
    assert {r.doc_id for r in decontamination.without_benchmark(frame, benchmark).collect()} == {3, 4, 6, 7}


def test_benchmark_passages_are_found_with_a_changed_word_in_each(spark):
    item = words(60, 1)[:200]
    changed = "".join("#####" + item[i + 5:i + 40] if i % 80 == 40 else item[i:i + 40] for i in range(0, 200, 40))
    changed = changed[:60] + "##" + changed[62:140] + "##" + changed[142:]
    frame = spark.createDataFrame([(1, f"{words(40, 2)} {changed} {words(40, 3)}"), (2, words(90, 4))], DOCS)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated_documents(frame, benchmark).collect()} == {1}


def test_benchmark_passages_are_found_wherever_they_begin():
    rng = random.Random(5)
    items = [(i, words(60, i)[:n]) for i, n in enumerate([80, 119, 150, 230])]
    index = decontamination.build_index(items)
    copies = []
    for item, text in items:
        for at in range(len(text) - decontamination.PASSAGE + 1):
            copy = list(text[at:at + decontamination.PASSAGE])
            for _ in range(at % 9):
                i = rng.randrange(len(copy))
                copy[i:i + 1] = rng.choice(["", "#", copy[i] + "#"])
            copies.append((item, "".join(copy)))
    found = decontamination._search(index, pa.array([f"{words(9, 50 + i)} {c}" for i, (_, c) in enumerate(copies)]))
    assert all(item in {m["item_id"] for m in matches} for (item, _), matches in zip(copies, found, strict=True))


def test_short_benchmark_texts_are_found(spark):
    rows = [(1, "What is the capital of Peru?"), (2, "7 x 8 =?"), (3, "2+2=?"), (4, " "), (5, ""), (6, words(40, 1))]
    docs = [(1, "Asked: what is the capitol of Peru? Lima."), (2, "so 7 x 8 =? 56"), (3, "2+2=?"), (4, "What is the cost of a pear?"), (5, " ")]
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.contaminated_documents(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 1), (2, 2, 0), (3, 3, 0)}


def test_banded_edits_match_the_full_table():
    rng = np.random.default_rng(1)
    passages = rng.integers(97, 100, (20, decontamination.PASSAGE), np.uint8)
    regions = np.array([np.insert(np.delete(p, [5, 40]), [10, 10, 30], 97)[:80] for p in passages], np.uint8)
    regions = np.pad(regions, ((0, 0), (16, 16)), constant_values=1)
    for p, r, got in zip(passages, regions, decontamination.banded_edits(passages, regions), strict=True):
        row = np.zeros(len(r) + 1, int)
        for c in p:
            new = [row[0] + 1]
            for j, x in enumerate(r):
                new.append(min(row[j] + (x != c), row[j + 1] + 1, new[-1] + 1))
            row = np.array(new)
        assert got == row.min()


def test_short_benchmark_texts_count_between_word_edges(spark):
    docs = spark.createDataFrame([(1, "Yesterday it rained."), (2, "She said: Yes!"), (3, "yes"), (4, "eyes")], DOCS)
    items = spark.createDataFrame([(7, "yes")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated_documents(docs, items).collect()} == {2, 3}


def test_surrogates_are_distinct_and_consistent(spark):
    # All personal data here is made up for the test.
    text = ("Write to ann.lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, call +1 (212) 555-0142, host 10.0.0.7, card "
            "4111 1111 1111 1111; Mrs. Smith met Herr Braun. Version 2.0, page 12.")
    rows = [(1, text), (2, "host 10.0.0.7 and 10.0.0.8, Mrs. Smith"), (3, None), (4, "")]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, DOCS), "k", count_col="n").collect()}
    assert got[1].n == 7 and got[3].text is None and got[4].text == "" and "Version 2.0, page 12." in got[1].text
    for old in ("ann.lee", "555-0142", "10.0.0.7", "4111 1111", "Smith", "Braun"):
        assert old.lower() not in got[1].text.lower()
    assert re.search(r"call \+\d \(\d{3}\) \d{3}-\d{4}, host", got[1].text)
    mails = re.findall(r"\S+@[\w.]+\w", got[1].text)
    assert mails[0] == mails[1].lower() and mails[1].isupper()
    hosts = re.findall(r"\d+\.\d+\.\d+\.\d+", got[2].text)
    assert len(set(hosts)) == 2 and hosts[0] in got[1].text
    name = re.search(r"Mrs\. (\w+)", got[1].text)[1]
    assert name in got[2].text and name.endswith("a")
    card = re.sub(r"\D", "", re.search(r"card ([\d ]+)", got[1].text)[1])
    assert surrogates._luhn(card[:-1]) == int(card[-1])


def test_each_kind_of_personal_data_is_found_alone(spark):
    # All personal data here is made up for the test.
    alone = ["ann@mail.example.com", "10.0.0.7", "555 01 234 5678", "(20) 555-0142", "4111111111111111", "41 11 11 11 11 11 11 11",
             "4-1-1-1-1-1-1-1-1-1-1-1-1", "٤١ ١١ ١١ ١١ ١١ ١١ ١١ ١١", "ab12" * 8, "AB12" * 10, "Mrs. Smith", "Госпожа Иванова"]
    rows = [(i, f"see {text} there") for i, text in enumerate(alone)]
    got = surrogates.with_surrogates(spark.createDataFrame(rows, DOCS), "k", count_col="n").collect()
    assert [alone[r.doc_id] for r in got if r.n == 0 or alone[r.doc_id] in r.text] == []


def test_names_keep_their_surrogate_without_a_title():
    # The people are made up.
    text = "Mrs. Anna Smith called. Smith said so, and Anna's friend Mr Smith-Jones too. Smithers and smith stay."
    new, n = surrogates.replaced(text, b"k", {})
    first, last = re.search(r"Mrs\. (\w+) (\w+) called", new).groups()
    assert n == 4 and f"called. {last} said so, and {first}'s friend Mr " in new and new.endswith("too. Smithers and smith stay.")
    assert "Smith-Jones" not in new and surrogates.replaced("Mrs. Smith", b"k", {})[0] == f"Mrs. {last}"


def test_long_words_take_linear_time():
    for text in ("a" * 1_000_000, "ab-_9" * 200_000, "a@" * 300_000, "1" * 31 + "." * 500_000, "a@" + "b." * 300_000 + "1"):
        began = time.perf_counter()
        surrogates.replaced(text, b"k", {})
        assert time.perf_counter() - began < 3


def test_permutation_is_one_to_one():
    assert sorted(surrogates.permuted(b"k", "ip", i, 1000) for i in range(1000)) == list(range(1000))


def test_token_ids_are_those_of_the_tokenizer():
    whole, fast = Tokenizer.from_file(ranks()), packing.WordTokenizer(ranks())
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "a", "It's", "don't", "É", "ß", "123", "4567", "!?", "...", "\u00a0", "\U0001f600", "中文", "<|endoftext|>", "<|end", "x" * 40]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(fast(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_token_once(spark, odd_docs):
    tokenizer = packing.WordTokenizer(ranks())
    rows = [(i, words(i * 13 % 900, i)) for i in range(60)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS), ranks()).toPandas()
    for i, text in rows:
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert b"".join(own["ids"]) == tokenizer._encode(text) + bytes(4)
    sizes = pieces.ids.str.len() // 4
    assert sizes.groupby(pieces.sequence_id).sum().max() <= 1024
    assert len(packing.pack_documents(odd_docs, ranks()).select("doc_id").distinct().collect()) == 8


def test_shards_are_even_and_local(spark, scratch, odd_docs):
    rows = [(i, i % 50, f"s{i // 50}") for i in range(1003)]
    placed = sharding.write_shards(spark.createDataFrame(rows, "doc_id long, size int, source string"), f"{scratch}/a", ["size", "source"]).toPandas()
    counts = placed.groupby("shard").slot.agg(["size", "max"])
    assert len(placed) == 1003 and set(counts["size"]) == {62, 63} and (counts["size"] == counts["max"] + 1).all()
    assert placed.groupby("shard")["size"].agg(lambda s: s.max() - s.min()).mean() < 30
    assert sharding.write_shards(odd_docs, f"{scratch}/b", ["tag"]).count() == odd_docs.count()


def test_hilbert_neighbours_touch():
    x, y = (a.ravel() for a in np.meshgrid(np.arange(16), np.arange(16)))
    order = np.argsort(sharding.hilbert_index([x, y], 4))
    assert (np.abs(np.diff(x[order])) + np.abs(np.diff(y[order])) == 1).all()


def test_longest_listed_url_decides(spark):
    pages = spark.createDataFrame([(1, "http://a.Bad.org/x/y?q"), (2, "http://bad.org/z"), (3, "http://notbad.org/x/"), (4, None), (5, "bad.org/x/")],
                                  "page_id long, url string")
    listed = spark.createDataFrame([("bad.org/x/", "block", 1), ("org/", "allow", 1), (None, "block", 1)], "entry string, verdict string, priority int")
    got = {r.page_id: (r.host, r.path, r.listed, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {1: ("a.bad.org", "/x/y", "bad.org/x/", "block"), 2: ("bad.org", "/z", "org/", "allow"),
                   3: ("notbad.org", "/x/", "org/", "allow"), 4: ("", "", None, None), 5: ("", "", None, None)}


def test_unwanted_sites_are_blocked_under_every_ending(spark, scratch):
    sites = ["casino-win", "cheap-pills", "spam-farm", "free-bets", "ads-track", "adult-x", "fine"]
    urls = [f"https://www.{site}.example.{ending}/en/7" for site in sites for ending in ("com", "net", "org")]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/sites/pages.parquet")
    got = queries.page_verdicts(spark, f"{scratch}/sites").collect()
    assert {r.rule for r in got if r.host.endswith(".org")} == {"org/"}  # rules go before the listed sites
    assert {urls[r.page_id] for r in got if r.verdict == "block"} == {u for u in urls if "fine" not in u and ".org/" not in u}
    listed = {r.entry for r in queries.listed_urls(spark).collect()}
    assert all(f"{site}.example.org" in listed for site in sites[:-1])


def test_quality_counts_match_brute_force(spark):
    phrase = words(11, 3)
    rows = [(1, f"{phrase} x {phrase}\n{phrase}\n\n{phrase}"), (2, words(40, 1) + " # $$"), (3, None), (4, "\n \n"), (5, "a " * 30)]
    for r in quality_rules.quality_report(spark.createDataFrame(rows, DOCS)).collect():
        text = dict(rows)[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {j for i in range(len(found) - 7) if runs[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(found), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))


def test_languages_and_quality_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").toPandas()
    langs = queries.document_languages(spark, sf01).toPandas().merge(docs, on="doc_id")
    held = langs[langs.held_out]
    assert (held.lang_pred == held.lang).mean() > 0.98
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    seen, unseen = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1").toPandas()
    frame = spark.read.parquet(f"{sf01}/documents.parquet")
    scores = quality_model.quality_scores(frame, quality_model.fit(frame, seen)).toPandas().merge(unseen, on="doc_id")
    assert (scores.kept == (scores.quality == 1)).mean() > 0.93


def test_odd_and_empty_tables(spark, odd_docs):
    model = language.train({"en": "the cat and the dog", "de": "der hund und die katze"})
    benchmark = spark.createDataFrame([(1, words(40, 1))], "item_id long, text string")
    jobs = {
        "language": lambda d: d.select(language.identify(d, model).alias("found")),
        "classes": near_duplicates.duplicate_classes,
        "clean": lambda d: decontamination.without_benchmark(d, benchmark),
        "surrogates": lambda d: surrogates.with_surrogates(d, "k", count_col="n"),
        "quality": lambda d: quality_model.quality_scores(d, None),
        "rules": quality_rules.quality_report,
        "passages": repeated_passages.without_repeats,
    }
    for name, job in jobs.items():
        assert len(job(odd_docs).collect()) == 9, name
        assert job(odd_docs.limit(0)).collect() == [], name


def test_suffix_automaton_knows_all_substrings():
    text = np.frombuffer(b"abracadabra", np.uint8)
    edges = language.suffix_automaton(text)

    def known(part):
        state = 0
        for c in part:
            if c not in edges[state]:
                return False
            state = edges[state][c]
        return True

    parts = {bytes(text[i:j]) for i in range(11) for j in range(i, 12)}
    assert all(known(p) for p in parts) and not known(b"aa") and not known(b"abrab")


def test_labelled_runs_tell_repeats_apart():
    runs, starts = near_duplicates.labelled_runs(pa.array(["a b c d e a b c d e", "x", None]))
    assert starts.tolist() == [0, 6, 7, 7] and len(set(runs.tolist())) == 7
    assert pd.notna(near_duplicates.aligned_share(runs[:6], runs[:6]))
