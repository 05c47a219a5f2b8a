"""Importance resampling against a plain count of words and word runs."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tripyard.llm.resampling import resampled, span_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_short_and_long_ranges():
    rng = random.Random(1)
    words = [rng.randbytes(n) for n in (1, 2, 63, 64, 65, 127, 128, 129, 192, 193, 1000, 4097, 70_001)] + [bytes(200), b"a"]
    text = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    assert span_checksums(text, starts, ends).tolist() == [zlib.crc32(w) for w in words]
    overlapping = span_checksums(text, starts[:-1], ends[1:])
    assert overlapping.tolist() == [zlib.crc32(a + b) for a, b in zip(words, words[1:])]


def plain(rows, target, percent, longest, buckets=10_000):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    made = {i: features(t) for i, t in rows}
    s = Counter(f for i, _ in rows for f in made[i][1])
    t = Counter(f for text in target for f in features(text)[1])
    whole, aimed = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * aimed)))
    scored = {}
    for i, (words, found) in made.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    drawable = sorted((i for i in made if made[i][0] >= 20), key=lambda i: (-scored[i][2], i))
    ranks = {i: r for r, i in enumerate(drawable[: percent * len(drawable) // 100], 1)}
    return {i: (*values, ranks.get(i)) for i, values in scored.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_match_a_plain_count(spark, longest):
    rng = random.Random(longest)
    stock = ["red", "Green", "it's", "x-1", "ÉTÉ", "été", "日本語", "42", "blue_sky", "Z", "w" * 70]
    prose = lambda n: " ".join(rng.choice(stock) for _ in range(n))
    texts = [prose(rng.randrange(5, 60)) for _ in range(80)] + [None, "", "...", "Q" * 3_000_000, prose(350_000), "\x00a\x7fb\x80c"]
    target = [prose(40), "red red red", None, ""]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, 0, "b") for i, t in rows], "doc_id long, text string, rank int, bucket string").repartition(5)
    got = resampled(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, target, 30, longest)


def test_odd_and_missing_rows(spark):
    text = "one two three four five " * 5
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, text)], "doc_id long, text string")
    got = resampled(table, table.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4] and len(got) == 5
    assert resampled(table.limit(0), table, percent=50).count() == 0
