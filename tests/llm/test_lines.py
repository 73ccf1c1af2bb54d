import random
import re
from collections import Counter

from access_recon.llm.line_dedup import drop_repeated_lines, possible_lines
from rows import DOCS, odd_rows


def within_one_letter(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(rows):
    numbers = lambda line: re.findall(r"\S*\d\S*", line)
    seen, stay, out = set(), [], []
    for doc, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            bare = line.strip(" ")
            gone = bare in seen or any(min(len(bare), len(e)) >= 5 and within_one_letter(bare, e)
                                       and numbers(bare) == numbers(e) for e in stay)
            if bare and not gone:
                stay.append(bare)
            if bare:
                seen.add(bare)
            if not gone:
                kept.append(line)
        out.append((doc, None if text is None else "\n".join(kept)))
    return Counter(out)


def test_lines_match_brute_force(spark):
    rng, rows = random.Random(2), []
    for i in range(150):
        lines = ["".join(rng.choices("ab 1", (9, 9, 3, 1), k=rng.choice((1, 4, 5, 6, 7, 8, 9, 10)))) + rng.choice(("", "", " ", " é"))
                 for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(lines)))
    long = " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopq'[i % 7]}" for i in range(3000))
    rows += [(200, long), (201, long[:5000] + "x" + long[5000:]), (202, long[1:]), (203, long[:-1] + "é"),
             (204, None), (205, ""), (206, "\n\n")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == brute_force(rows)


def test_filter_keeps_wanted_lines_and_few_others(spark):
    lines = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash_a")
    got = {r.id for r in possible_lines(lines, lines.where("id % 100 = 0").select("hash_a")).collect()}
    assert set(range(0, 20_000, 100)) <= got and len(got) < 220
    assert possible_lines(lines, lines.limit(0)).count() == 0


def test_only_misspelt_lines_go(spark):
    # Made-up lines from one template, some of them misspelt on purpose.
    lines = ["Born in Paris in 1950", "Born in Paris in 1960", "Born in Madrid in 1950", "Born in Pariss in 1950",
             "Contact us", "Contcat us", "Contat us", "Contt us"]
    got = drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [r.doc_id for r in got.where("lines_removed = 1").orderBy("doc_id").collect()] == [3, 6]


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame(odd_rows(), DOCS).withColumnRenamed("lang", "gone").withColumnRenamed("source", "hash")
    got = drop_repeated_lines(docs)
    assert got.count() == len(odd_rows()) and set(docs.columns) < set(got.columns)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
