"""Periodic runs, the prefix trie and the n-gram join, each against a plain version over small tables.

All texts and chat turns are made up for the tests.
"""

import hashlib
import random
import time
from collections import defaultdict

import numpy as np
import pytest

from tenantscope.llm import jaccard_join, periodic_runs, prefix_trie
from tests.llm.texts import SCHEMA, lower, odd_rows, odd_table


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def plain_runs(words, min_length, min_periods):
    """Every stretch that equals itself one period on, tried for every period."""
    runs = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(min_length, min_periods * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("min_length", "min_periods"), [(24, 3), (6, 3), (8, 2), (4, 2)])
def test_runs_of_texts_with_repeats(min_length, min_periods):
    pick = random.Random(min_length)
    for _ in range(300):
        words = []
        while len(words) < 60:
            unit = [pick.choice("abcd") for _ in range(pick.randint(1, 9))]
            words += (unit * 12)[:pick.randint(1, 50)] if pick.random() < 0.6 else unit
        found = periodic_runs.find_runs(" ".join(words).encode(), min_length, min_periods)
        runs = plain_runs(words, min_length, min_periods)
        cut = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run.values()) for run in found["runs"]] == runs
        assert found["collapsed"].split() == [word for i, word in enumerate(words) if i not in cut]


def test_runs_of_odd_rows(spark):
    rows = [*odd_rows(), (200, "so " * 40000 + "it é ends", "a", None, None, None, None)]
    result = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    plain = lambda text: plain_runs(text.split(), 24, 3) if len(text) < 5000 else None
    assert len(result) == len(rows)
    for (doc_id, text, *_), found in zip(in_order(rows), in_order(result), strict=True):
        assert found[0] == doc_id
        if plain(text or "") is not None:
            assert [tuple(run) for run in found[2]] == plain(text or "")
    long = next(r for r in result if r.doc_id == 200)
    assert [tuple(run) for run in long.runs] == [(0, 40000, 1)] and long.collapsed == "so it é ends"


def plain_trie(conversations):
    """Nodes by walking every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, nodes = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        own = members[path]
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = sum(saved[child] for child in children[path]) + (len(own) - 1) * (len(path[-1][1].split()) if path else 0)
        ends = sorted(conv_id for conv_id, length in own if length == len(path))
        nodes.append((min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own), len(ends), len(children[path]),
                      leaves[path], saved[path], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return nodes


def test_trie_of_branched_conversations(spark):
    pick = random.Random(9)
    texts = ["hello there", "and then?", "", None, "a longer reply of some words"]
    conversations = [(0, []), (1, []), (-70000, [("user", "hello there")])]
    for conv_id in range(2, 250):
        turns = list(pick.choice(conversations)[1])[:pick.randint(0, 40)]
        conversations.append((conv_id, turns + [(pick.choice(["user", None]), pick.choice(texts)) for _ in range(pick.randint(0, 3))]))
    conversations += [(1000 + i, [("user", "hello there")] * 70) for i in range(3)] + conversations[5:9]
    table = spark.createDataFrame([*conversations, (None, [("user", "x")]), (7, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    nodes, ends = prefix_trie.prefix_trie(table.repartition(3))
    joined = nodes.join(prefix_trie.digests_of_ends(ends, ids_at_once=16), "node", "left").fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"])
    assert in_order(joined.select("id", "depth", "parent_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()) \
        == in_order(plain_trie(conversations))
    assert {r.node for r in ends.filter("not shared").collect()}.isdisjoint(r.node for r in nodes.filter("n_convs > 1").collect())


def test_a_crowded_sketch_changes_no_result(spark, monkeypatch):
    conversations = [(i, [("user", str(i % 7)), ("assistant", str(i % 50))]) for i in range(200)]
    table = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", 64)
    nodes, _ = prefix_trie.prefix_trie(table)
    assert in_order(nodes.drop("node").collect()) == in_order(node[:-1] for node in plain_trie(conversations))


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 0), (1, 2, "a", "y", 1), (1, 2, "a", "y", 1), (None, 1, "a", "z", 2)]
    result = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in result] == [(1, [("", ""), ("a", "y"), ("a", "y"), ("b", "x")])]


def plain_groups(rows, size, percent):
    """Smallest id within reach of each text, by comparing all pairs."""
    sets = []
    for doc_id, text in rows:
        words = lower(text or "").split()
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()))
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for k, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(k)
    first = {}
    for i, (doc_id, _) in enumerate(sets):
        if doc_id is not None:
            first[find(i)] = min(first.get(find(i), doc_id), doc_id)
    return [(doc_id, len(grams), first.get(find(i)) if grams else doc_id) for i, (doc_id, grams) in enumerate(sets)]


def near_copies(n, seed):
    """Copies with words changed, so that many pairs lie about the threshold, between other texts."""
    pick = random.Random(seed)
    base = [[f"w{pick.randint(0, 300)}" for _ in range(pick.choice([7, 40, 90]))] for _ in range(8)]
    rows = []
    for i in range(n):
        words = list(pick.choice(base))
        for _ in range(pick.choice([0, 1, 1, 2, 3])):
            words[pick.randrange(len(words))] = pick.choice(["X", "y", f"new{i}"])
        rows.append((i, " ".join(words[pick.randint(0, 2):])))
    return rows


@pytest.mark.parametrize("grams_at_once", [1 << 22, 300])
def test_groups_of_similar_texts(spark, grams_at_once):
    rows = near_copies(250, seed=4)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    result = jaccard_join.group_similar_texts(table, words=3, percent=80, grams_at_once=grams_at_once)
    assert in_order(result.collect()) == in_order(plain_groups(rows, 3, 80))


def test_large_clusters_are_searched_quickly():
    """Copies of one made-up text with up to 12 words changed: many are similar to few or none of the others."""
    draw = random.Random(3)
    text, sets = [f"w{draw.randrange(5000)}" for _ in range(300)], []
    for _ in range(2000):
        words = list(text)
        for _ in range(draw.randrange(13)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(50)}"
        sets.append(jaccard_join.gram_set(" ".join(words).encode(), 5))
    began = time.process_time()
    links = jaccard_join.connecting_links(sets, [len(s) for s in sets], 80)
    assert time.process_time() - began < 12
    assert len(links) < len(sets) and len({b for _, b in links}) == len(links)
    for a, b in links[::50]:
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))


def test_groups_of_odd_rows(spark):
    result = jaccard_join.group_similar_texts(odd_table(spark), words=2, percent=50)
    assert in_order(result.collect()) == in_order(plain_groups([row[:2] for row in odd_rows()], 2, 50))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>"))
    for result in (periodic_runs.collapse_runs(docs), jaccard_join.group_similar_texts(docs), nodes, prefix_trie.digests_of_ends(ends)):
        assert result.collect() == []
