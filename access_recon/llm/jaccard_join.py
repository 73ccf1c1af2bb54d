"""Near-duplicate documents: a Jaccard join of word shingles by token-combination prefixes.

Two sets with a Jaccard similarity of 3/4 or more miss at most a quarter of
either set. Shingles have one fixed order, rare ones first. A set is indexed
by a prefix so long that no such partner can miss all of its keys: single
shingles as long as they are rare, and pairs of shingles (of one hashed group)
where the prefix reaches frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from access_recon.llm.components import components
from access_recon.llm.tables import stored
from access_recon.llm.texts import as_bytes, map_texts, slices

SHINGLE_WORDS = 5
FREQUENT_FROM = 32          # documents
FREQUENT_SHINGLES = 1 << 18  # at most so many, the most frequent, are handled as pairs
FILTER_BITS = 24
TURNS = 3
HASHED_BYTES = 1 << 17     # hashed at a time
SETS_AT_ONCE = 500
GOLDEN, OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
POWER = np.uint64(0x5851F42D4C957F2D)
INVERSE_POWER = np.uint64(pow(int(POWER), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * GOLDEN
    return x ^ (x >> np.uint64(29))


def byte_codes() -> np.ndarray:
    """A number for each byte: none for ASCII white space, and A-Z count as a-z."""
    letters = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    codes = mixed(letters * OTHER + GOLDEN)
    codes[list(b" \t\n\v\f\r")] = 0
    return codes


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` start, and a hash of each.

    ``data`` are bytes that begin with white space. A word's hash is the sum of
    its bytes' codes, each times a power for its place in the word.
    """
    codes = byte_codes()
    blank = (codes == 0)[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + HASHED_BYTES)))
        begin, end = starts[first], starts[last] if last < len(starts) else len(data)
        up, down = np.full(end - begin, POWER), np.full(end - begin, INVERSE_POWER)
        up[0] = down[0] = 1
        places = starts[first:last] - begin
        sums = np.add.reduceat(codes[data[begin:end]] * np.cumprod(up), places)
        hashes[first:last] = mixed(sums * np.cumprod(down)[places])
        first = last
    return starts, hashes


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mixed(total + words[i:i + n])
    return total


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The set of each text's shingles, as sorted 64-bit hashes.

    Words lie between ASCII white space, A-Z in lower case. Fewer than five
    words are one shingle; no word gives an empty set.
    """
    for part in slices(iter([batch]), limit=HASHED_BYTES):
        texts = as_bytes(part["text"])
        starts, words = word_hashes(np.frombuffer(b" ".join([b"", *texts]), np.uint8))
        shingles, begin = runs(words, SHINGLE_WORDS), 0
        for end in np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])).tolist():
            if end - begin >= SHINGLE_WORDS:
                yield distinct(shingles[begin:end - SHINGLE_WORDS + 1])
            else:
                yield runs(words[begin:end], max(1, end - begin))
            begin = end


def set_id(tokens: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mixed(tokens * OTHER).sum(dtype=np.uint64).view(np.int64))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, then the shingles that several of the batch's sets hold."""
    names = ["doc_id", "n_shingles", "set_id", "shingle", "n_sets"]
    for batch in batches:
        sets = list(text_sets(batch))
        n = len(sets)
        ids = [set_id(s) if len(s) else None for s in sets]
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                               pa.array(ids, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        values, counts = values[counts > 1].view(np.int64), counts[counts > 1]
        empty = pa.nulls(len(values), pa.int64())
        yield pa.record_batch([empty, empty, empty, pa.array(values), pa.array(counts)], names)


def pair_keys(tokens: np.ndarray, size: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of frequent shingles: pairs inside groups, so many that ``needed`` - 1
    missing shingles can't break them all. Sizes of partners are at most one
    step of 4/3 apart, so a set is keyed for its own step and the next.

    With each key comes the number of missing shingles that can break all keys
    before it. A partner that lacks fewer is found without this key."""
    keys, spare = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    step = int(np.log(size) / np.log(4 / 3) + 1e-9)
    for s in (step, step + 1):
        group = (tokens * OTHER >> np.uint64(20)) % np.uint64(max(1, int((4 / 3) ** s) // 8))
        gain = np.ones(len(tokens), np.int64)
        gain[np.unique(group, return_index=True)[1]] = 0  # a group's first shingle makes no pair
        gain = np.cumsum(gain)
        end = int(np.searchsorted(gain, needed)) + 1
        order = np.argsort(group[:end], kind="stable")
        chosen, group = tokens[:end][order], group[:end][order]
        for apart in range(1, end):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            keys.append(mixed(chosen[:-apart][same] * GOLDEN + mixed(chosen[apart:][same]) + np.uint64(s)))
            spare.append(gain[order[apart:][same]] - 1)
    return np.concatenate(keys), np.concatenate(spare)


def prefix_keys(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """The keys of a set, how many of them are single shingles, and for each of the
    others the missing shingles from which on it is needed."""
    needed = len(tokens) // 4 + 1
    place = np.searchsorted(frequent, tokens)
    often = frequent[np.minimum(place, len(frequent) - 1)] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    rare = tokens[~often][:needed]
    if len(rare) == needed:
        return rare, needed, np.empty(0, np.int64)
    pairs, spare = pair_keys(tokens[often], len(tokens), needed - len(rare))
    return np.concatenate([rare, pairs]), len(rare), spare


def distinct_sets(batch: pa.RecordBatch) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Ids and shingles of the batch's different sets, a few hundred at a time."""
    seen: set[int] = set()
    sets = ((set_id(s), s) for s in text_sets(batch) if len(s))
    while part := list(islice(sets, SETS_AT_ONCE)):
        new = {i: s for i, s in part if i not in seen}
        seen.update(new)
        yield list(new.items())


def index(frequent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in distinct_sets(batch):
            keys = [prefix_keys(s, frequent) for _, s in sets]
            yield pa.record_batch([
                pa.array([i for i, _ in sets], pa.int64()), pa.array([len(s) for _, s in sets], pa.int32()),
                pa.array([single for _, single, _ in keys], pa.int32()),
                pa.array([k.view(np.int64) for k, _, _ in keys], pa.list_(pa.int64())),
                pa.array([spare for _, _, spare in keys], pa.list_(pa.int32()))],
                ["set_id", "n", "single", "keys", "spare"])


def wanted_sets(wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in distinct_sets(batch):
            sets = [(i, s) for i, s in sets if wanted[i % (1 << FILTER_BITS) // 32] >> i % 32 & 1]
            yield pa.record_batch([pa.array([i for i, _ in sets], pa.int64()),
                                   pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64()))],
                                  ["set_id", "tokens"])


def sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingles of the sets in ``ids`` (set_id), built again from the texts.

    Only ids that a filter of fixed size lets through leave their task.
    """
    slot = F.pmod("set_id", F.lit(1 << FILTER_BITS))
    words = (ids.select(slot.alias("slot")).groupBy((F.col("slot") / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toArrow())
    bits = np.zeros((1 << FILTER_BITS) // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    sets = map_texts(docs, partial(wanted_sets, bits), "set_id BIGINT, tokens ARRAY<BIGINT>")
    return stored(sets.dropDuplicates(["set_id"]), "shingle-sets")


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) of set ids that are near-duplicates.

    Hashing the texts again costs less than moving or keeping every set, so
    only the sets of these pairs are built. Spark compares them where it joins
    them, as batches of pairs with both sets would fill a task's memory."""
    pairs = stored(pairs, "pairs")
    sets = sets_of(docs, pairs.select("a").union(pairs.select("b")).toDF("set_id"))
    joined = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("tokens_a")), "a")
              .join(sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tokens_b")), "b"))
    # A similarity of 3/4: of both sizes together, 3/7 or more are in common.
    alike = F.expr("7 * size(array_intersect(tokens_a, tokens_b)) >= 3 * (size(tokens_a) + size(tokens_b))")
    return stored(joined.where(alike).select("a", "b"), "links")


def enough_frequent(of: str, other_n: str) -> str:
    """Whether the set ``of`` has so many frequent shingles that it can be linked to one
    of ``other_n`` shingles by those alone, even if it lacks as many as its key is for.

    If either of two sets has fewer, they are only linked if they share a single
    key or one for fewer missing shingles, too."""
    return f"7 * ({of}n - {of}single - {of}spare) >= 3 * ({of}n + {other_n})"


def shared_keys(indexed: DataFrame) -> DataFrame:
    """The keys that several sets hold, one row for each set and key.

    Keys of frequent shingles (those with ``spare``) are left out for sets that don't
    need them for a link to even the smallest set with that key. Edited copies of one
    text all share such keys; the more edits one has, the fewer it needs.
    """
    by_key = Window.partitionBy("key")
    keys = (indexed.select("set_id", "n", "single", "spare", F.posexplode("keys").alias("place", "key"))
            .select("set_id", "n", "single", "key", F.expr("get(spare, place - single)").alias("spare"))
            .withColumn("first", F.min("set_id").over(by_key)).withColumn("last", F.max("set_id").over(by_key))
            .withColumn("smallest", F.min("n").over(by_key)))
    return (keys.where("first < last").where(f"spare IS NULL OR {enough_frequent('', 'smallest')}")
            .drop("first", "last", "smallest"))


def keys_apart(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The keys that sets of several groups share, with the largest group of each.

    Of groups of one size that with the fewest rare shingles in a set counts as
    the largest: it is nearest to what all have in common."""
    grouped = (keys.join(groups, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "n", "single", "key", "spare", F.coalesce("component", "set_id").alias("group")))
    sizes = (grouped.groupBy("key", "group")
             .agg((-F.count("*")).alias("size"), F.min(F.struct("single", "n")).alias("core")))
    split = (sizes.groupBy("key").agg(F.min_by("group", F.struct("size", "core", "group")).alias("largest"),
                                      F.count("*").alias("groups")).where("groups > 1"))
    return stored(grouped.join(split.select("key", "largest"), "key"), "keys-apart")


def proposals(apart: DataFrame, turn: int) -> DataFrame:
    """For each set outside a key's largest group one partner inside: of its keys'
    candidates in this turn, the one it shares most keys with. The set with the fewest
    rare shingles comes first, as it is nearest to what all have in common; every other
    turn they are random."""
    rank = F.xxhash64("set_id", F.lit(turn)) if turn % 2 else F.struct("single", "n", "set_id")
    drawn = (apart.where("group = largest").groupBy("key")
             .agg(F.min_by("set_id", rank).alias("b")))
    return (apart.where("group <> largest").join(drawn, "key").groupBy("set_id", "single", "b")
            .agg(F.count("*").alias("shared")).where("shared * 5 >= single")
            .groupBy(F.col("set_id").alias("a")).agg(F.max_by("b", F.struct("shared", "b")).alias("b")))


def meetings(apart: DataFrame) -> DataFrame:
    """Sets x and y of different groups, once for each key by which they can be linked."""
    x, y = apart.where("group <> largest").alias("x"), apart.alias("y")
    return x.join(y, F.expr(
        "x.key = y.key AND x.group <> y.group AND (y.group = y.largest OR x.set_id < y.set_id) "
        "AND 4 * x.n >= 3 * y.n AND 4 * y.n >= 3 * x.n "
        f"AND (x.spare IS NULL OR {enough_frequent('x.', 'y.n')} AND {enough_frequent('y.', 'x.n')})"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; component_id is the smallest doc_id that
    links lead to. Null texts and texts without words have no shingles and no
    links. Repeated rows stay repeated; other columns are not read.

    Equal sets are one node. In a few turns every set proposes to one member of
    the largest group it shares keys with; that joins the large groups. Only
    sets that share a key and are still apart are then paired, counted and
    compared, so large groups never make all their pairs.
    """
    docs = docs.select("doc_id", "text")
    described = stored(map_texts(docs, describe, "doc_id BIGINT, n_shingles BIGINT, set_id BIGINT, shingle BIGINT, "
                                                 "n_sets BIGINT"), "shingle-counts")
    often = (described.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n_sets").alias("n"))
             .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
             .select("shingle").toArrow())
    frequent = np.sort(often["shingle"].to_numpy().view(np.uint64))

    indexed = map_texts(docs, partial(index, frequent), "set_id BIGINT, n INT, single INT, keys ARRAY<BIGINT>, "
                                                    "spare ARRAY<INT>")
    keys = stored(shared_keys(indexed.dropDuplicates(["set_id"])), "shared-keys")

    links = docs.sparkSession.createDataFrame([], "a BIGINT, b BIGINT")
    groups = links.toDF("node", "component")
    for turn in range(TURNS):
        links = links.union(verified(docs, proposals(keys_apart(keys, groups), turn)))
        groups = stored(components(links), "groups")
    apart = keys_apart(keys, groups)
    common = F.expr("ceil(3 * (x.n + y.n) / 7)")  # shingles that partners of these sizes share at least
    pairs = (meetings(apart)
             # Which of two sets is in the largest group differs from key to key.
             .groupBy(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"),
                      F.least(F.col("x.single") - F.col("x.n") + common,
                              F.col("y.single") - F.col("y.n") + common).alias("least"))
             .agg(F.count("*").alias("shared")).where("shared >= least").select("a", "b"))
    links = links.union(verified(docs, pairs))
    groups = stored(components(links), "groups")

    members = (described.where("shingle IS NULL").join(groups, F.col("set_id") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group")))
    smallest = members.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return (members.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))
