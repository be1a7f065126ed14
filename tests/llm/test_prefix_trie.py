import hashlib
import random
from collections import defaultdict

import pytest

from fleet_health.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, messages array<struct<role:string,text:string>>, depth string, parent string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, messages in conversations:
        turns = tuple((role or "", text or "") for role, text in messages or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [other for other in below if not any(len(x) == len(other) + 1 and x[:-1] == other for x in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        listed = ",".join(map(str, sorted(ends[node])))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below), len(childless), saved, hashlib.sha256(listed.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, conversations, **limits):
    rows = [(conv_id, messages, "x", "y") for conv_id, messages in conversations]
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), **limits).select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("rows_per_block", [1, 3, 1024])
def test_nodes_match_a_dictionary_of_prefixes(spark, rows_per_block):
    # Made-up chat turns over three texts, so that openings of every length repeat.
    draw = random.Random(rows_per_block)
    texts = ["hello there", "one", "two words more"]
    conversations = [(i, [("user", draw.choice(texts)) for _ in range(draw.randrange(5))]) for i in range(60)]
    conversations += [(100 + i, [("user", "hello there"), ("bot", "hi")]) for i in range(40)]
    assert found(spark, conversations, rows_per_block=rows_per_block) == brute_force(conversations)


def test_odd_conversations(spark):
    odd = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [("user", "w " * 50_000)]), (6, [("a", "x")] * 300), (6, [("a", "x")] * 300), (-7, [("ab", "c")]), (8, [("a", "bc")])]
    assert found(spark, odd, turns_per_block=100) == brute_force(odd)


def test_turnless_conversations_share_the_root(spark):
    assert found(spark, [(5, []), (3, None)]) == brute_force([(5, []), (3, None)])


def test_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, [("user", "x")])]) == []
