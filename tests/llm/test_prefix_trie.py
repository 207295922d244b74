import hashlib
import random

import pytest

from rebill.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, prefix string"


def plain_nodes(conversations):
    """The same nodes from a dictionary of all prefixes."""
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns) == depth))
    rows = []
    for prefix, found in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        ends = ",".join(str(c) for c in sorted(c for c, here in found if here))
        rows.append((
            min(found)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(found),
            sum(len(p) == len(prefix) + 1 for p in under), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def nodes_of(spark, conversations, parts=5):
    df = spark.createDataFrame([(c, turns, "x", "y") for c, turns in conversations], SCHEMA).repartition(parts)
    return sorted(map(tuple, trie.prefix_trie(df).collect()), key=str)


# Made-up chats: many share a first turn, some repeat others, some have no turns.
def chats(count, seed):
    rng = random.Random(seed)
    said = [("user", "hello"), ("assistant", "how can I help?"), ("user", ""), (None, None), ("user", "\U0001f600 ok"), ("", "hello")]
    found = [(i, [said[0]] * (i % 3 > 0) + [rng.choice(said) for _ in range(rng.randrange(5))]) for i in range(count)]
    return found + [(count, None), (count + 1, []), (3, found[3][1]), (count + 2, [said[0]] * 300)]


@pytest.mark.parametrize("joined", ["true", "false"])
def test_trie_equals_all_prefixes(spark, joined):
    """Also where the conversations are dealt over many tasks."""
    rows = chats(120, 1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, joined)
    try:
        assert nodes_of(spark, rows) == plain_nodes(rows)
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("run_keys", [1, 2, 7])
def test_runs_of_any_length_give_the_same_trie(monkeypatch, run_keys):
    """Each run's nodes, with neighbours corrected, add up to the whole tree."""
    rows = sorted({(b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns or []), i) for i, turns in chats(80, 2)})
    entries = {}
    for key, conv_id in rows:
        entries.setdefault(key, []).append(conv_id)
    keys = sorted(entries)

    def sums(runs):
        total = {}
        for run in runs:
            tree, own = trie.RadixTree(), [trie.Entry(k, entries[k][0], [3] * (len(k) // trie.WIDTH)) for k in run]
            for entry in own:
                for conv_id in entries[entry.key][1:]:
                    entry.add(conv_id)
                tree.insert(entry)
            nodes = trie.turn_nodes(tree, (own[0], own[-1]))
            for row in nodes.itertuples():
                if row.prefix:
                    total.setdefault(row.prefix, [0] * 4)
                    total[row.prefix] = [a + b for a, b in zip(total[row.prefix], row[3:7])]
        batch = trie.pd.DataFrame([(a[-1], [3] * (len(a[-1]) // trie.WIDTH), b[0]) for a, b in zip(runs, runs[1:])], columns=["last_key", "last_sizes", "first_key"])
        for fix in trie._corrections(iter([batch])):
            for row in fix.itertuples():
                total[row.prefix] = [a + b for a, b in zip(total[row.prefix], row[2:])]
        return total

    whole = sums([keys])
    cut = sums([keys[i : i + run_keys] for i in range(0, len(keys), run_keys)])
    assert {p: cut[p] for p in whole} == whole


def test_children_move_to_larger_layouts():
    tree = trie.RadixTree()
    keys = [bytes([i, j]) * 8 for i in range(256) for j in (0, 1, 255)]
    for key in random.Random(3).sample(keys, len(keys)):
        tree.insert(trie.Entry(key, 1, [1]))
    assert type(tree.root.children) is trie.Direct
    assert sum(node.entry is not None for node, _, _ in tree.parents_first()) == len(keys)


def test_no_conversations(spark):
    assert nodes_of(spark, []) == []
    assert nodes_of(spark, [(None, [("user", "x")])]) == []
