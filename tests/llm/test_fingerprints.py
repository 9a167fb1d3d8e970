"""SimHash fingerprints and their links against plain versions on made-up texts."""

import random
import re

import pytest
import xxhash

from quire.llm.fingerprints import link_fingerprints, near_pairs


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values):
    """Smallest index reachable over values at most two bits apart, by trying all pairs."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_texts_are_linked_as_by_all_pairs(docs):
    rng = random.Random(3)
    base = [" ".join(rng.choice("one two three four five six seven eight".split()) for _ in range(400)) for _ in range(6)]
    texts = [*base, *(b + " nine" for b in base), *(b.upper() for b in base), None, "", " \t\n", "a", "a b", "a b c", "É é e",
             "long " * 200_000]
    got = link_fingerprints(docs(texts)).orderBy("doc_id").collect()
    prints = [_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in got] == _groups(prints)


@pytest.mark.parametrize("most", [2, 1000])
def test_crowded_keys_keep_groups_connected(spark, most):
    """Dense clusters, met through their common values or pair by pair, give the same groups."""
    rng = random.Random(most)
    values = set()
    for centre in (0, rng.getrandbits(64), (1 << 64) - 1):
        for _ in range(60):
            values.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_pairs(spark.createDataFrame(list(zip(signed, range(len(values)))), "fingerprint long, first long"), most).collect()
    assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
    group, changed = list(range(len(values))), True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    assert group == _groups(values)


def test_repeated_rows_null_keys_and_empty_tables(spark, docs):
    twice = docs(["same words here", "same words here"]).union(docs(["same words here"]))
    assert [tuple(r)[::2] for r in link_fingerprints(twice).orderBy("doc_id").collect()] == [(0, 0), (0, 0), (1, 0)]
    nameless = spark.createDataFrame([(None, "x y z"), (4, "x y z"), (None, "other")], "doc_id long, text string")
    found = {(r["doc_id"], r["component_id"]) for r in link_fingerprints(nameless).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}
    assert link_fingerprints(twice.limit(0)).count() == 0
