"""Each corpus job against a plain version of it, over awkward small tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tenantscope.llm import (
    benchmark_overlap,
    components,
    language_model,
    license_scan,
    line_dedup,
    near_duplicates,
    preferences,
    quality_rules,
    source_mix,
    token_counts,
    url_rules,
)
from tests.llm.texts import SCHEMA, lower, odd_rows, odd_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_lines_in_many_documents_go(spark):
    docs, strip = odd_rows(), " \t\n\x0b\f\r"
    found = Counter(key for row in docs for key in {lower(line.strip(strip)) for line in (row[1] or "").split("\n")} - {""})
    expected = []
    for row in docs:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if found[lower(line.strip(strip))] < 4]
        expected.append((row[0], len(lines), len(lines) - len(kept), "\n".join(kept), row[4]))
    result = line_dedup.drop_repeated_lines(odd_table(spark), min_docs=4)
    assert in_order(result.select("doc_id", "n_lines", "n_dropped", "text", "row_key").collect()) == in_order(expected)


def test_quality_statistics(spark):
    def repeats(words):
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        return len({i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)})

    expected = []
    rows = [*odd_rows(), *((200 + i, "# a$ b%b | c&d *<e> " * n, "a", None, None, None, None) for i, n in enumerate((1, 7, 9)))]
    for row in rows:
        text = row[1] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeats(words) > 50 * len(words)
        expected.append((row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats(words), failed))
    result = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert in_order(result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()) == in_order(expected)
    assert result.filter("base_failed and kept").count() == 0


def test_quality_verdict(spark):
    prose = "\n".join("Here " + " ".join(f"word{i}{k}" for k in range(9)) + " end." for i in range(8))
    menu = "\n".join(f"Home {i} | News {i} | About {i} | Contact {i} | Imprint {i} | Search {i}" for i in range(8))
    rows = [(1, prose), (2, menu), (3, prose + "\nEnable JavaScript to see this page."), (4, "Short text."), (5, None)]
    result = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert {i: r.kept for i, r in result.items()} == {1: True, 2: False, 3: True, 4: False, 5: False}
    assert result[3].clean_text == prose


def test_paragraphs_stay_apart_and_furniture_goes(spark):
    first, second = ("\n".join(f"{name} {i} has some words of its own to tell." for i in range(5)) for name in ("Line", "Row"))
    furniture = ["Alle Rechte vorbehalten.", "Cliquez ici pour lire la suite.", "Aviso legal. Política de privacidad.", "All rights reserved."]
    docs = spark.createDataFrame([(1, f"{first}\n\n{second}"), (2, "\n".join([first, *furniture, "", second]))], "doc_id int, text string")
    assert {r.clean_text for r in quality_rules.judge_quality(docs).collect()} == {f"{first}\n\n{second}"}


def test_language_model_scores(spark):
    docs, smoothing = odd_rows(), 3.0
    held_out = [row[0] is not None and row[0] % 3 == 0 for row in docs]
    texts = [WORD.findall(lower(row[1] or "")) + ["\n"] for row in docs]
    train = [text for text, out in zip(texts, held_out, strict=True) if not out]
    count = Counter(word for text in train for word in text)
    pairs = Counter(pair for text in train for pair in zip(["\r", *text], text, strict=False))
    total, distinct = sum(count.values()), len(count)
    single = lambda w: (count[w] + 1) / (total + distinct + 1)
    context = count | {"\r": len(train)}
    after = lambda h, w: (pairs[h, w] + smoothing * single(w)) / (context.get(h, 0) + smoothing)
    expected = sorted((len(t), sum(count[w] > 0 for w in t), round(sum(math.log10(single(w)) for w in t), 6),
                       round(sum(math.log10(after(h, w)) for h, w in zip(["\r", *t], t, strict=False)), 6)) for t in texts)
    result = language_model.score_texts(odd_table(spark), F.col("doc_id") % 3 == 0, smoothing, block_bytes=2000).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in result) == expected
    assert {r.train_tokens for r in result} == {total}


def test_prose_lines_end_in_the_marks_of_their_script(spark):
    lines = ["यह एक वाक्य है।", "یہ ایک جملہ ہے۔", "هل هذه جملة؟", "Սա նախադասություն է։", "これは文です。」", "ይህ ዓረፍተ ነገር ነው።", "यह एक वाक्य", "A menu entry"]
    docs = spark.createDataFrame([(i, "\n".join([line] * 2)) for i, line in enumerate(lines)], "doc_id int, text string")
    kept = {r.doc_id: r.clean_text for r in quality_rules.judge_quality(docs).collect()}
    assert [bool(kept[i]) for i in range(len(lines))] == [True] * 6 + [False] * 2


@pytest.mark.parametrize("order", [1, 3, 4])
def test_language_models_of_other_orders(spark, order):
    docs, smoothing = odd_rows(), 3.0
    texts = [["\r", *WORD.findall(lower(row[1] or "")), "\n"] for row in docs]
    train = [text for row, text in zip(docs, texts, strict=True) if row[0] is None or row[0] % 3]
    count = Counter(tuple(text[i:i + n]) for text in train for n in range(1, order + 1) for i in range(len(text) - n + 1))
    words = {key: n for key, n in count.items() if len(key) == 1 and key != ("\r",)}

    def chance(before, word):
        if not before:
            return (words.get((word,), 0) + 1) / (sum(words.values()) + len(words) + 1)
        return (count[*before, word] + smoothing * chance(before[1:], word)) / (count[before] + smoothing)

    expected = sorted(round(sum(math.log10(chance(tuple(text[max(0, i - order + 1):i]), text[i])) for i in range(1, len(text))), 6) for text in texts)
    result = language_model.score_texts(odd_table(spark), F.col("doc_id") % 3 == 0, smoothing, block_bytes=2000, order=order).collect()
    assert sorted(r.score for r in result) == pytest.approx(expected, abs=2e-6)


def test_url_rules(spark):
    urls = ["http://Shop.EXAMPLE.net/en/1?x", "https://example.net/de/", "ftp://net/", "http://a.net", "http://internet/x", "x.org/fr/1",
            None, "", "http://a.b.org/fr/", "http://example.org/fr", "http://a.example.com/de/x/y#z", "http:///en/", "http://a.net/" + "s/" * 3000]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), (None, "/", "block")]

    def judge(url):
        at = (url or "").find("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", url[at + 3:]).groups() if at >= 0 else ("", "")
        host = lower(host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = [(i, url, "x") for i, url in enumerate(urls)] + [(None, urls[0], "y"), (0, urls[0], "x")]
    result = url_rules.judge_urls(spark.createDataFrame(pages, "page_id int, url string, rule string"),
                                  spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert in_order(result.select("page_id", "host", "path", "rule", "verdict").collect()) == in_order((i, *judge(url)) for i, url, _ in pages)


def test_mix_follows_targets_and_repeats(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(["w"] * pick.randint(0, 90)), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(600)] + [(1, None, "a")] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    result = source_mix.mix_documents(docs, block_words=8).collect()
    assert len(result) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in result)
    for source in ("a", "b", "c", None):
        own = [r for r in result if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
    assert sum({r.source: r.target for r in result}.values()) == pytest.approx(1.5 * sum(r["size"] for r in result))
    again = source_mix.mix_documents(docs.repartition(5), block_words=8).collect()
    assert in_order((r.doc_id, r.taken) for r in again) == in_order((r.doc_id, r.taken) for r in result)


def test_a_tiny_source_gets_its_share_beside_a_huge_one(spark):
    """On the arithmetic alone: shares of a source of 3,000 words in a mix of 100 TB, then the slots of a smaller mix."""
    sizes = {0: 15 * 10 ** 12, 1: 3000, 2: 64}
    targets = spark.createDataFrame([(place, size, 1.5 * size) for place, size in sizes.items()], "place long, source_size long, target double")
    total = sum(1.5 * -(-size // 32) for size in sizes.values())
    owners = {r.place: (r["from"], r.upto) for r in source_mix.point_owners(targets, 32).collect()}
    for place, size in sizes.items():
        share = (owners[place][1] - owners[place][0]) / source_mix.UNIT
        assert share * total == pytest.approx(1.5 * -(-size // 32), rel=0.01)
    small = targets.filter("place > 0").unionByName(spark.createDataFrame([(0, 32 * 10 ** 5, 4.8e6)], targets.schema))
    slots = {r.place: r["count"] for r in source_mix._schedule(small, 32, 2.0).groupBy("place").count().collect()}
    assert slots[1] == pytest.approx(141, abs=3) and slots[2] == pytest.approx(3, abs=1)


def test_mixed_texts_are_whole_pieces_in_order(spark):
    docs = odd_table(spark)
    pieces = source_mix.mix_texts(docs, block_words=7).orderBy("slot", "part").collect()
    taken = Counter()
    texts = defaultdict(list)
    for row in odd_rows():
        texts[row[0]].append(row[1] or "")
    for r in pieces:
        assert len(WORD.findall(r.text)) == r.words <= 7 and any(r.text in text for text in texts[r.doc_id])
        taken[r.doc_id] += r.words
    expected = Counter()
    for r in source_mix.mix_documents(docs, block_words=7).collect():
        expected[r.doc_id] += r.taken
    assert +expected == taken
    once = source_mix.mix_texts(spark.createDataFrame([(1, " A\n\nb  c d.\te ", "a")], "doc_id int, text string, source string"), block_words=2, share=1.0)
    assert {r.text for r in once.collect()} == {" A\n\nb", "  c d.", "\te"}


def test_near_duplicate_links_are_complete(spark):
    """Random fingerprints with neighbours at 1 to 4 flipped bits, all three in one quarter included."""
    pick = random.Random(7)
    values = [pick.getrandbits(64) for _ in range(30)]
    for value in list(values):
        for n in (1, 2, 3, 3, 3, 4):
            bits = pick.sample(range(16), n) if pick.random() < 0.5 else pick.sample(range(64), n)
            values.append(value ^ sum(1 << b for b in bits))
    values = sorted(set(values))
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in values for b in values if (a ^ b).bit_count() <= 3):
            break
    signed = lambda v: v - (v >> 63 << 64)
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), 3)
    groups = defaultdict(set)
    for row in components.component_roots(links).collect():
        groups[row.root].add(row.node)
    expected = defaultdict(set)
    for value, first in root.items():
        expected[first].add(signed(value))
    assert sorted(map(sorted, groups.values())) == sorted(sorted(group) for group in expected.values() if len(group) > 1)


def test_one_document_of_each_group_stays(spark):
    docs = odd_table(spark)
    groups = near_duplicates.group_near_duplicates(docs).collect()
    assert len(groups) == docs.count()
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.keeper for r in groups})


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, None)], "a long, b long")
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    assert roots == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_licenses_are_found_with_edits(spark):
    mit = license_scan.LICENSE_TEXTS["MIT"][1]
    edited = mit.replace("free of charge, ", "").replace("publish", "print")
    rows = [(1, f"Some code.\n{edited}\nMore code."), (2, "Released under the MIT license! " * 3), (3, "The license is under the table."), (4, None),
            (5, "under the MIT of released License " * 2)]
    result = {r.doc_id: r.licenses for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert result[1][0].license == "MIT" and 0.9 < result[1][0].coverage < 1 and result[1][0].start == 2
    assert result[2][0].coverage == 1 and result[3] == result[4] == result[5] == []


def licenses_in(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    return [[found.license for found in r.licenses] for r in sorted(license_scan.scan_licenses(docs).collect())]


def test_license_notices_need_the_name_of_the_license(spark):
    found = licenses_in(spark, "Released under the BSD License.", "Licensed under CC BY 4.0.", "Licensed under the Mozilla Public License, Version 2.0.",
                        "It was released under the title License to Kill.", "Now released under the MIT License.", "Licensed under the Apache License (Version 2.0).")
    assert not {"MIT", "CC-BY-NC-4.0", "Apache-2.0"} & {name for names in found[:4] for name in names} and found[4:] == [["MIT"], ["Apache-2.0"]]


def test_repeated_license_notices_are_found(spark):
    notice, mit = "Released under the MIT License.", license_scan.LICENSE_TEXTS["MIT"][1]
    edited = mit.replace("publish", "print").replace("free of charge, ", "")
    assert licenses_in(spark, f"Intro. {notice} More. {notice} End.", f"Intro. {mit} More. {mit} End.",
                       f"Intro. {edited} More. {edited} And more. {edited} End.") == [["MIT"]] * 3


def test_an_edited_license_is_found_though_its_missing_word_is_elsewhere(spark):
    mit = license_scan.LICENSE_TEXTS["MIT"][1].replace("above", "")
    far = "Other words of a long text. " * 100
    assert licenses_in(spark, f"{mit} {far} See above. {far}") == [["MIT"]]
    # Without required words, any word that a text lacks may be elsewhere.
    plain = mit.replace("{", "").replace("}", "")
    for word in sorted(set(plain.split())):
        text = f"Start. {' '.join(w for w in plain.split() if w != word)} {far} {word} {far}"
        known = license_scan.Template("MIT", plain)
        assert license_scan.find_licenses(text.encode(), [known], frozenset(known.words), 0.8)


def test_common_licenses_are_found_by_name_and_text(spark):
    stated = {"Released under the BSD License.": "BSD", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Under the 3-Clause BSD license.": "BSD-3-Clause",
              "Subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
              "Distributed under version 2 of the GNU General Public Licence.": "GPL-2.0", "Licensed under the AGPLv3.": "AGPL-3.0",
              "Made available under the terms of the Eclipse Public License 2.0": "EPL-2.0", "Dedicated under CC0 1.0 Universal.": "CC0-1.0",
              "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0"}
    assert licenses_in(spark, *stated) == [[name] for name in stated.values()]
    assert licenses_in(spark, "Under the MIT License or the Apache License 2.0.", "The GPL is a license. They work under the MIT dome.") == [["Apache-2.0", "MIT"], []]
    texts = [(name, text) for name, known in license_scan.LICENSE_TEXTS.items() for text in known]
    assert licenses_in(spark, *(f"Some words. {text} And more." for _, text in texts)) == [[name] for name, _ in texts]


def test_token_counts_equal_the_model(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(2)
    texts = ["".join(pick.choice("ab  \n\t▁é漢x.<s>🙂") for _ in range(pick.randint(0, 30))) for _ in range(500)] + [None, " ", "a" * 5000, "the " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    result = token_counts.count_tokens(docs, path, table_size=20, cache_size=50).collect()
    assert [r.n_tokens for r in sorted(result)] == [len(model.encode(text or "")) for text in texts]


def test_shared_passages_are_found_whole(spark):
    pick = random.Random(4)
    vocabulary = ["Ab", "cd", "éf", "g1", "hi"]
    text = lambda n: pick.choice([" ", "-", ", "]).join(pick.choice(vocabulary) for _ in range(n))
    items = [("a", text(40)), ("b", text(12)), ("c", text(7)), ("d", text(5)), ("e", None), ("f", "?!"), ("b", text(12)), (None, text(11))]
    docs = [(i, text(pick.choice([0, 3, 30, 60])) + " " + pick.choice([x[1] or "" for x in items]) + " " + text(9)) for i in range(80)] + [(90, None), (1, "x")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for name, item in items:
        words = split(item)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size else ():
            windows[tuple(words[i:i + size])].add(name)
    expected = []
    for doc_id, doc in docs:
        words, hit, names = split(doc), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        expected.append((doc_id, len(words), len(hit), sorted(names - {None})))
    result = benchmark_overlap.find_overlaps(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert in_order(result.select("doc_id", "n_words", "n_hit", "item_ids").collect()) == in_order(expected)


def test_short_items_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog met in the old garden near the river bank"), (2, "the end")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "the"), (2, "The end."), (3, None), (4, "dog met in the old garden near the river")], "item_id int, text string")
    assert [r.doc_id for r in benchmark_overlap.drop_contaminated(docs, items).collect()] == [2]
    assert benchmark_overlap.drop_contaminated(docs, items, least_words=1).count() == 0


def test_preferences_of_many_pairs(spark):
    """Chat turns made up for the test."""
    pick, rows = random.Random(6), []
    for pair in range(60):
        shared = [(i, pick.choice(["user", "assistant", None]), pick.choice(["a", "b <|x|>", "", None])) for i in range(pick.randint(0, 3))]
        for side in ("chosen", "rejected")[:pick.choice([1, 2, 2, 2])]:
            own = [(10 + i, pick.choice(["user", "assistant"]), pick.choice(["c", "d"])) for i in range(pick.randint(0, 2))]
            rows += [(pair, side, *turn) for turn in shared + own] * pick.choice([1, 2])
    sides = defaultdict(lambda: {"chosen": set(), "rejected": set()})
    for pair, side, turn, role, text in rows:
        sides[pair][side].add((turn, role or "unknown", text or ""))
    defused = lambda text: text.replace("<|", "<\\|")
    expected = []
    for pair, both in sides.items():
        turns = {side: [t[1:] for t in sorted(own)] for side, own in both.items()}
        same = 0
        while same < min(map(len, turns.values())) and len({tuple(own[same]) for own in turns.values()}) == 1:
            same += 1
        render = lambda own: "".join(f"<|im_start|>{role}\n{defused(text)}<|im_end|>\n" for role, text in own)
        expected.append((pair, same, render(turns["chosen"][:same]), render(turns["chosen"][same:]), render(turns["rejected"][same:]), turns["chosen"] != turns["rejected"]))
    result = preferences.format_preferences(spark.createDataFrame(rows, "conv_id int, side string, turn int, role string, text string")).collect()
    join = lambda segments: "".join(s.text for s in segments)
    assert in_order((r.conv_id, r.n_common, r.prompt, join(r.chosen), join(r.rejected), r.differs) for r in result) == in_order(expected)


def test_preferences_share_their_prompt(spark):
    # Chat turns made up for the test; one holds a control mark.
    chosen = [(1, "user", "Hi <|im_end|> <\\| there"), (2, "assistant", "Hello"), (3, "user", "And?"), (4, "assistant", "Good")]
    rejected = [*chosen[:3], (4, "assistant", None)]
    rows = [(7, "chosen", *t) for t in chosen] + [(7, "rejected", *t) for t in rejected] * 2 + [(8, "chosen", 1, None, "x"), (None, "chosen", 1, "user", "x")]
    result = preferences.format_preferences(spark.createDataFrame(rows, "conv_id int, side string, turn int, role string, text string"))
    one, two = sorted(result.collect())
    join = lambda segments: "".join(s.text for s in segments)
    assert one.n_common == 3 and one.differs
    restored = re.sub(r"<(\\*)\\\|", r"<\1|", one.prompt.split("\n")[1])
    assert restored == "Hi <|im_end|> <\\| there<|im_end|>"
    assert join(one.chosen) == "<|im_start|>assistant\nGood<|im_end|>\n" and join(one.rejected) == "<|im_start|>assistant\n<|im_end|>\n"
    assert [s.text for s in one.chosen if s.trained] == ["Good<|im_end|>"]
    assert (two.prompt, two.rejected) == ("", []) and join(two.chosen).startswith("<|im_start|>unknown\nx")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (line_dedup.drop_repeated_lines(docs), quality_rules.judge_quality(docs), language_model.score_texts(docs, F.lit(False)),
                   source_mix.mix_documents(docs), near_duplicates.drop_near_duplicates(docs), license_scan.scan_licenses(docs),
                   token_counts.count_tokens(docs, path), benchmark_overlap.drop_contaminated(docs, items), source_mix.mix_texts(docs),
                   url_rules.judge_urls(spark.createDataFrame([], "page_id int, url string"), spark.createDataFrame([], "host string, path string, verdict string")),
                   preferences.format_preferences(spark.createDataFrame([], "conv_id int, side string, turn int, role string, text string"))):
        assert result.collect() == []
    assert benchmark_overlap.drop_contaminated(odd_table(spark), items).count() == len(odd_rows())
