"""The trie of conversation starts against plain Python. All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from dockline.llm.trie import RadixNode, insert, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, out = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[k] for k in children[start]) or 1
        saved[start] = sum(saved[k] for k in children[start]) + ((len(members[start]) - 1) * len(start[-1][1]) if start else 0)
        ends = ",".join(str(c) for c in sorted(members[start]) if len(conversations[c]) == len(start))
        out.append((min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]),
                    len(children[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("range_rows", [3, 1000])
def test_trie_equals_plain_python(spark, range_rows):
    pick = random.Random(range_rows)
    rows, conversations = [], {}
    for conv in range(-3, 250):
        # A third hold the same turns, some go on from them, one is much longer.
        said = [("user", "hi"), ("bot", "hé")] if conv % 3 == 0 else [
            (pick.choice(["user", "bot", ""]), pick.choice(["", "a", "bb", "🙂c"])) for _ in range(pick.randrange(1, 6) if conv != 100 else 300)]
        said = [("user", "hi"), ("bot", "hé")] + said if conv % 7 == 0 else said
        conversations[conv] = tuple(said)
        rows += [(conv, i if i else None, role or None, text or None) for i, (role, text) in enumerate(said)]
    conversations[900] = conversations[70000] = ()
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 900, None]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA).selectExpr("*", "1 AS depth", "'x' AS path")
    assert Counter(map(tuple, prefix_trie(turns, ids, range_rows).collect())) == expected(conversations)


def test_repeated_turns_count_and_no_conversations_give_no_root(spark):
    turns = spark.createDataFrame([(1, 0, "user", "x"), (1, 0, "user", "x"), (2, 0, "user", "x")], SCHEMA)
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()} == {(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)}
    assert prefix_trie(turns.limit(0)).collect() == []


def test_nodes_grow_through_all_layouts():
    root, strings = RadixNode(b""), [bytes([b, 0, b]) for b in random.Random(1).sample(range(256), 256)]
    layouts = []
    for i, string in enumerate(strings):
        insert(root, string, i)
        layouts.append(root.layout)
    assert [layouts.index(size) for size in (4, 16, 48, 256)] == [0, 4, 16, 48]
    assert [root.child(s[0]).row for s in strings] == list(range(256)) and len(root.children()) == 256
