"""The conversation trie against a plain one in a dictionary."""

from collections import defaultdict
from hashlib import sha256

from parley.llm.prefix_trie import prefix_trie, turn_lists

TURNS = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes from whole conversations, each a list of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        path = tuple(turns)
        ends[path].append(str(conv))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
    key = lambda row: tuple(-1 if x is None else x for x in row)
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
                    sha256(",".join(ends[p]).encode()).hexdigest()) for p, m in members.items()), key=key)


def nodes(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple(-1 if x is None else x for x in row))


def test_branches_copies_long_tails_and_missing_values(spark):
    """Made-up turns; conversation 9 has none, 70 and 71 share 20 turns and then go on alone."""
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "é"),
            (3, 0, "user", "hi"), (4, None, None, None), (4, 1, "user", ""), (5, 0, "", ""), (5, 1, "user", None), (6, 0, "use", "rhi"),
            (12, 0, "user", "hi"), (12, 1, "assistant", "hello")]
    for conv, n in ((70, 45), (71, 33), (72, 33)):
        rows += [(conv, t, "user", f"same {t}" if t < 20 else f"turn {t} of {min(conv, 71)}") for t in range(n)]
    frame = spark.createDataFrame([(*r, 1) for r in rows] + [(None, 0, "user", "nobody", 1)], TURNS)
    lists = turn_lists(frame).unionByName(spark.createDataFrame([(9, None)], "conv_id long, turns array<string>"))
    expected = defaultdict(list, {9: []})
    for conv, _, role, text in rows:
        expected[conv].append((role or "", text or ""))
    assert nodes(prefix_trie(lists)) == plain_trie(expected)


def test_many_ids_at_one_node_and_no_conversations(spark):
    same = spark.range(0, 60_000, 3).selectExpr("id as conv_id", "array(repeat('0', 40)) as turns")
    assert nodes(prefix_trie(same)) == [
        (0, 0, None, 20_000, 1, 1, 0, sha256(b"").hexdigest()),
        (0, 1, 0, 20_000, 0, 1, 0, sha256(",".join(map(str, range(0, 60_000, 3))).encode()).hexdigest())]
    assert prefix_trie(turn_lists(spark.createDataFrame([], TURNS))).count() == 0
