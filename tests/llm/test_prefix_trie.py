"""The prefix trie against one built turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

from logsift.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, place long, block long"


def expected(conversations):
    members, children = defaultdict(list), Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    saved, leaves = Counter(), Counter()
    for prefix, inside in members.items():
        for d in range(len(prefix) + 1):
            saved[prefix[:d]] += (len(inside) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            leaves[prefix[:d]] += children[prefix] == 0
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends(p).encode()).hexdigest())
        for p, m in members.items()
    )


def rows_of(conversations, start=0):
    return [(c, start + k, role or None, text or None, 1, 2) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def found(spark, rows, extra=()):
    listed = spark.createDataFrame([(c,) for c in extra], "conv_id long")
    return Counter(tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), listed).collect())


def made_up(n, draw):
    """Invented conversations with common beginnings, copies, prefixes of others, empty turns and none at all."""
    turns = [("user", "a"), ("assistant", "bé"), ("", "ccc"), ("user", ""), ("usera", "")]
    out = {k: draw.choices(turns, k=draw.randint(1, 5)) for k in range(n)}
    out |= {n + k: out[k] for k in range(0, n, 2)} | {2 * n + k: out[k][:1] for k in range(0, n, 3)}
    return out


def test_trie_equals_one_built_turn_by_turn(spark):
    conversations = made_up(40, random.Random(3))
    silent = {-5: [], 1000: [], 70_000: []}
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    assert found(spark, [*rows, (None, 0, "user", "lost", 1, 1)], silent) == expected(conversations | silent)


def test_long_conversations_are_hashed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 3)
    monkeypatch.setattr(trie, "IDS", 2)
    conversations = made_up(12, random.Random(4)) | {100: [("user", str(k % 7)) for k in range(50)], 101: [("user", str(k % 7)) for k in range(45)]}
    assert found(spark, rows_of(conversations, start=-4)) == expected(conversations)


def test_missing_turn_numbers_come_first_and_repeated_rows_count(spark):
    rows = [(1, 5, "user", "last", 0, 0), (1, None, "user", "first", 0, 0), (2, 0, "user", "first", 0, 0), (2, 0, "user", "first", 0, 0)]
    assert found(spark, rows) == expected({1: [("user", "first"), ("user", "last")], 2: [("user", "first")] * 2})


def test_without_conversations_there_is_no_node(spark):
    assert not found(spark, [])
    assert found(spark, [], [4]) == expected({4: []})
