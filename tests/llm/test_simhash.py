"""SimHash fingerprints and groups against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tripyard.llm.parts import text_parts
from tripyard.llm.simhash import meeting_pairs, near_fingerprints, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_match_all_pairs_on_odd_rows(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice("red Green blue ÉTÉ été one two three four five six".split()) + str(rng.randrange(30)) for _ in range(n))
    texts = [prose(200) for _ in range(25)]
    texts += [t.replace(t.split()[k], "Changed", 1) for k, t in enumerate(texts)] + texts[:3]
    texts += [None, "", " \n\t ", "a", "A  b", "a b c", "\x1c x\x85y Z W", "same same " * 40, prose(260_000)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4], (None, texts[0], None, None)], "doc_id long, text string, fingerprint string, region int")
    got = simhash_groups(table, size=4, radius=4).collect()
    prints = [plain_fingerprint(t, 4) for t in texts]
    groups = plain_groups(prints, 4)
    assert len(got) == len(texts) + 2
    assert len(set(groups)) < len(texts) - 5
    for r in got:
        i = 0 if r.doc_id is None else r.doc_id
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", groups[i])
    assert simhash_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 2, 4, 6])
def test_near_fingerprints_match_all_pairs(spark, radius):
    rng = random.Random(radius)
    prints = sorted({base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) & (1 << 64) - 1 for base in [rng.getrandbits(64) for _ in range(25)] for _ in range(6)})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    got = dict(map(tuple, near_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), radius).collect()))
    groups = plain_groups(prints, radius)
    together = {}
    for s, g in zip(signed, groups):
        together.setdefault(g, set()).add(s)
    assert got == {s: min(t) for t in together.values() if len(t) > 1 for s in t}


def test_variants_meet_alike_in_small_steps():
    rng = np.random.default_rng(5)
    found = np.unique(rng.integers(0, 1 << 12, 300, dtype=np.uint64))
    pairs = {}
    for at_once in (50, 1 << 30):
        edges = list(meeting_pairs(found, np.full(len(found), 1), 64, at_once))
        reached = {int(f): {int(f)} for f in found}
        for a, b in ((int(a), int(b)) for one, other in edges for a, b in zip(one, other)):
            assert (a ^ b).bit_count() <= 2
            if reached[a] is not reached[b]:
                reached[a] |= reached[b]
                for f in reached[b]:
                    reached[f] = reached[a]
        pairs[at_once] = {frozenset(r) for r in reached.values()}
    assert pairs[50] == pairs[1 << 30]


def test_parts_hold_every_window_once():
    text = b"one two  three\nfour five-and-a-very-long-word six seven eight nine ten "
    word = re.compile(rb"[^\x20\x09-\x0D]+")
    for size in (1, 5, 13, 1000):
        windows = []
        for part, repeated in text_parts(text, word, overlap=2, size=size):
            words = part.split()
            windows += [tuple(words[i - 2 : i + 1]) for i in range(max(2, repeated), len(words))]
        words = text.split()
        assert windows == [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    assert list(text_parts(b"", word, overlap=2)) == [(b"", 0)]
