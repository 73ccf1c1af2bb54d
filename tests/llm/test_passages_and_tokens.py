import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from access_recon.llm import decontamination, jobs
from access_recon.llm.decontamination import find_passages, remove_contaminated
from access_recon.llm.token_files import TokenFile, WordEncoder, write_token_files
from rows import DOCS, odd_rows

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    lengths = {len(k) for k in windows}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in lengths:
                if len(w[i:i + n]) == n and (k := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[k]
        names = ",".join(sorted(str(x) for x in found if x is not None))
        yield doc, len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def made_up(rng):
    """Documents of few words, so that windows repeat and overlap, and items from them."""
    vocabulary = [f"w{i}é" if i % 5 == 0 else f"W{i}" for i in range(400)]
    docs = [(i, " ".join(rng.choices(vocabulary[:rng.choice((2, 400))], k=rng.choice((0, 1, 9, 10, 60, 400)))))
            for i in range(80)]
    items = [(100 + i, " ".join(docs[rng.randrange(80)][1].split()[a:a + rng.choice((1, 2, 7, 10, 11, 40))]))
             for i in range(60) for a in [rng.randrange(50)]]
    return docs + [(99, None), (99, ""), (None, "w1")], items + [(1, None), (2, ""), (2, "w3 w4"), (2, "w3 w4")]


def test_overlaps_match_brute_force(spark, scratch_dir):
    docs, items = made_up(random.Random(5))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for folder in (scratch_dir, SMALL):
        got = Counter(map(tuple, jobs.benchmark_overlaps(spark, folder).collect()))
        rows = [[tuple(r)[:2] for r in jobs.read(spark, folder, t).collect()] for t in ("documents", "benchmark")]
        assert got == Counter(brute_force(*rows))
        assert any(r[-1] for r in got) and not all(r[-1] for r in got)


def test_blocks_of_the_benchmark_find_the_same(spark):
    docs, items = made_up(random.Random(6))
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "matches_")
    items = spark.createDataFrame(items, "item_id long, text string")
    flat = lambda df: Counter((r.matches_, r.text, *sorted(map(str, r.matches))) for r in df.collect())
    assert flat(find_passages(docs, items)) == flat(find_passages(docs, items, block_words=50))


def test_longest_match_and_removal(spark):
    item = " ".join(f"q{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a b {' '.join(item.split()[4:20])} c", 5), (2, "clean q4 q5", 6)],
                                 "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    first, second = find_passages(docs, items).orderBy("doc_id").collect()
    assert [tuple(m) for m in first.matches] == [(7, 2, 4, 16)] and second.matches == []
    assert [tuple(r) for r in remove_contaminated(docs, items).collect()] == [(2, "clean q4 q5", 6)]
    assert find_passages(docs, items.limit(0)).where("size(matches) > 0").count() == 0
    assert find_passages(docs.limit(0), items).count() == 0


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_give_the_ids_of_the_whole_text(tokenizer_json):
    rng, tokenizer, encoder = random.Random(1), Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)
    pieces = [" ", " ", " ", "  ", "\n", "\t", " ", " ", "a", "The", "é", "'s", "12", ",", "#", "漢字",
              "<|endoftext|>", "\x1c", "\x00", "\x85", "᠎", "é", "don't"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_looked_up_once_for_many_texts(tokenizer_json):
    class Counted(WordEncoder):
        looked_up = 0

        def get(self, word):
            self.looked_up += 1
            return super().get(word)

    encoder = Counted(tokenizer_json)
    texts = ["", "one", " one two", "two  loose", *(f"one two three {i % 7}" for i in range(500))]
    assert encoder.encode_all(texts) == [encoder.ids(x).tobytes() for x in texts]
    assert encoder.looked_up == 10 and encoder.encode_all([]) == []


def test_token_files_give_back_every_text(spark, scratch_dir, tokenizer_json):
    spark.createDataFrame(odd_rows(), DOCS).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for folder in (scratch_dir, SMALL):
        want = Counter()
        for r in jobs.read(spark, folder, "documents").collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
            want[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        got = sorted(jobs.document_tokens(spark, folder).collect(), key=lambda r: r.start)
        assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
        ids = [-1 if r.doc_id is None else r.doc_id for r in got]
        assert ids == sorted(ids)
        assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])][:-1]


def test_sequences_are_read_in_place(spark, scratch_dir, tokenizer_json):
    docs = spark.createDataFrame([(1, "one two three " * 40), (2, None)], "doc_id long, text string").coalesce(1)
    parts = write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_json, end_id=2, sequence_length=16).collect()
    ids = []
    for p in sorted(parts, key=lambda p: p.part):
        file = TokenFile(f"{scratch_dir}/tokens/tokens-{p.part:06}.arrow")
        for i in range(-(-p.n_tokens // 16)):
            row, mask = file[i]
            assert len(row) == len(mask) == 16 and not row.flags.owndata
            ids += row[np.array(mask)].tolist()
    want = Tokenizer.from_str(tokenizer_json).encode("one two three " * 40, add_special_tokens=False).ids
    assert ids == want + [2, 2]


def test_no_documents_give_no_tokens(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert jobs.document_tokens(spark, scratch_dir).count() == 0


def test_search_takes_little_memory():
    texts = [" ".join(f"w{(i + j) % 5000}" for j in range(2000)) for i in range(1000)]
    batch = pa.record_batch([texts], ["text"])
    block = decontamination.TestSuffixes([(1, [b"w%d" % i for i in range(20, 40)])], 10)
    tracemalloc.start()
    found = [m for b in decontamination.search_batches(block, "found", True, iter([batch])) for m in b["found"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1000 and found[5] == [{"item_id": 1, "start": 15, "item_start": 0, "length": 20}]
    assert peak < 80e6
